"""Host and path allowlists and blocklists, matched by hash prefix using only built-in Spark functions.

Each URL is expanded into *expressions*: a host suffix followed by a path prefix. A rule matches if and only if it
equals one of them, so matching is an equi-join for any list size and never needs a cross join. The join key is a
prefix of each expression's SHA-256, and candidate matches are confirmed by comparing the full digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm.frames import restore_input_columns, packed, with_derived_columns
from isohyet.operators.hot_keys import salted_join
from isohyet.operators.layout import BROADCAST_ROW_LIMIT
from isohyet.sources.workspace import ScratchFolder

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# URL parts that do not change the target page: userinfo, port, trailing dots, and empty or "." path segments.
_HOST_STRIP_PATTERN = r"(?s)^.*@|(?<!\.)\.*+(:[0-9]*+)?\z"
_REDUNDANT_SEGMENT_PATTERN = r"/\.?(?=/)"
_STEP_BACK = r"/\.\.(?=/)"
_FINAL_DOT_STEP = r"/\.\.?\z"
# Hex codes of letters, digits and ``-._~``, which are equivalent whether or not they are percent-encoded (RFC 3986).
_UNRESERVED_HEX_PATTERN = "(?i:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short, non-empty list of (action, host, path). Read long lists from files instead."""
    rule_structs = (F.struct(*map(F.lit, rule)) for rule in rules)
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("action", "host", "path")
    )


def split_url(url: Column | str = "url", normalise: bool = False) -> Column:
    """Parse a URL into a struct of ``host`` (after the first ``://``, ASCII-lowercased) and ``path``.

    Both are empty if the URL is null or has no ``://``. To prevent rule bypasses, ``normalise`` decodes unreserved
    characters, strips userinfo, port and trailing dots from the host, resolves empty, ``.`` and ``..`` path segments,
    and treats a missing path as ``/``. Other percent escapes, including malformed ones, are left unchanged.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if normalise:
        path = F.when((path == "") & (host != ""), "/").otherwise(
            _remove_dot_segments(_decode_unreserved(path))
        )
        host = F.regexp_replace(_decode_unreserved(host), _HOST_STRIP_PATTERN, "")
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    normalise: bool = False,
    prefix_bytes: int = PREFIX_BYTES,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` to rows with ``page_id`` and ``url``.

    A rule's ``action`` is allow or block. It matches its ``host`` and all subdomains if the URL's path starts with
    its ``path``. An empty host matches any host, and an empty or null path matches any path. The longest rule wins;
    ties go to the longer host, then to block. If no rule matches, ``rule`` is null and ``verdict`` is ``default``.

    Rules are deduplicated, and those with a null host or action are ignored. An unknown action, or a path that does
    not start with ``/``, raises ``ValueError``. Every row is classified regardless of URL length, duplicates or
    nulls; see ``split_url``. Up to ``broadcast_limit`` rules are broadcast; larger lists use a shuffle join.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"the default must be {ALLOW} or {BLOCK}, and a hash prefix 1 to 7 bytes long"
        )
    result_scratch = ScratchFolder(pages.sparkSession)
    address = F.concat("host", "path").alias("address")
    parsed_pages = with_derived_columns(
        packed(pages, "page_id", "url"), split_url("url", normalise), _host_path_columns
    )
    page_addresses = parsed_pages.select("given", "page_id", "host", "path", address)

    with ScratchFolder(pages.sparkSession) as scratch:
        prepared_rules = scratch.keep(_prepare_rules(rules, prefix_bytes))
        # A shape is (host label count, path length), so cardinality stays low regardless of the number of rules.
        rule_aggs = (
            F.count("*"),
            F.collect_set("shape"),
            F.min(F.when(~F.col("is_valid"), F.col("rule"))),
        )
        n_rules, shapes, invalid_rule = prepared_rules.agg(*rule_aggs).first()
        if invalid_rule is not None:
            raise ValueError(
                f"the rule {invalid_rule} has an unknown action, or its path does not start with a slash"
            )

        # Deduplicate addresses so each is looked up only once.
        addresses = page_addresses.groupBy("host", "path").count()
        digests = addresses.select(
            "host",
            "path",
            "count",
            F.explode(_candidate_digests(shapes)).alias("own_digest"),
        )
        expressions = digests.withColumns(
            {"prefix": _prefix("own_digest", prefix_bytes), "address": address}
        )
        rule_lookup = prepared_rules.select("prefix", "digest", "precedence")
        if n_rules <= broadcast_limit:
            prefix_matches = expressions.join(F.broadcast(rule_lookup), "prefix")
        else:
            prefix_matches = salted_join(
                scratch.keep(expressions), rule_lookup, ["prefix"], "address", scratch
            )
        matches_by_address = prefix_matches.where("own_digest = digest").groupBy(
            "host", "path", "count"
        )
        best_matches = matches_by_address.agg(F.max("precedence").alias("winner"))
        matched_addresses = result_scratch.keep(
            best_matches.select(address, "count", "winner.rule", "winner.action")
        )

    # Force a sort-merge join: matched addresses scale with the pages, but compress so well that they look small to Spark.
    pages_with_rules = salted_join(
        page_addresses,
        matched_addresses,
        ["address"],
        "page_id",
        result_scratch,
        "left",
        hint="merge",
    )
    verdict = F.coalesce("action", F.lit(default)).alias("verdict")
    return restore_input_columns(
        pages_with_rules.select("given", "host", "path", "rule", verdict)
    )


def _decode_unreserved(text: Column) -> Column:
    """Percent-decode only unreserved characters, by first escaping everything else that decoding would change."""
    escaped = F.regexp_replace(text, f"%(?!{_UNRESERVED_HEX_PATTERN})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _remove_dot_segments(path: Column) -> Column:
    """Remove empty and ``.`` segments, and resolve each ``..`` by dropping the preceding segment, if any."""

    def append_to_parent(acc: Column, subpath: Column) -> Column:
        last_segment = F.substring_index(acc, "/", -1)
        return F.concat(
            F.left(acc, F.length(acc) - F.length(last_segment) - 1), subpath
        )

    cleaned_path = F.regexp_replace(
        F.regexp_replace(path, _FINAL_DOT_STEP, "$0/"), _REDUNDANT_SEGMENT_PATTERN, ""
    )
    return F.aggregate(F.split(cleaned_path, _STEP_BACK), F.lit(""), append_to_parent)


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _host_path_columns(parts: Column) -> dict[str, Column]:
    return {"host": parts["host"], "path": parts["path"]}


def _digest(expression: Column | str) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _prefix(digest_col: str, prefix_bytes: int) -> Column:
    return F.conv(F.hex(F.substring(digest_col, 1, prefix_bytes)), 16, 10).cast("long")


def _prepare_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate the rules and add each one's digest, shape and ``precedence`` (highest wins)."""
    non_null_rules = rules.dropna(subset=["host", "action"]).select(
        "action", _ascii_lower("host").alias("host"), "path"
    )
    annotated_rules = (
        non_null_rules.fillna("")
        .distinct()
        .selectExpr(
            "concat(host, path) AS rule",
            "struct(length(rule) AS length, length(host) AS host_length, action, rule) AS precedence",
            "struct(IF(host = '', 0, size(split(host, '[.]'))) AS labels, length(path) AS chars) AS shape",
            f"action IN ('{ALLOW}', '{BLOCK}') AND left(path, 1) IN ('', '/') AND NOT contains(host, '/') AS is_valid",
        )
    )
    return annotated_rules.withColumn("digest", _digest("rule")).withColumn(
        "prefix", _prefix("digest", prefix_bytes)
    )


def _candidate_digests(shapes: Sequence[tuple[int, int]]) -> Column:
    """Return the digests of the row's expressions, limited to the shapes that occur in the rules."""
    shapes_sql = ", ".join(
        f"struct({n_labels}, {path_length})" for n_labels, path_length in sorted(shapes)
    )
    all_shapes = F.expr(
        f"CAST(array({shapes_sql}) AS ARRAY<STRUCT<labels: INT, chars: INT>>)"
    )

    def build_expression(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return F.concat(host_suffix, F.left("path", shape["chars"]))

    return F.transform(
        F.array_distinct(F.transform(all_shapes, build_expression)),
        lambda expression: _digest(expression),
    )
