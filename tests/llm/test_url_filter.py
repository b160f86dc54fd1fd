"""Tests for URL filtering against brute-force and SQL references. All URLs are synthetic."""

import random
import re
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from isohyet.llm import queries
from isohyet.llm.url_filter import classify_urls, create_rules_df, split_url
from isohyet.operators import hot_keys
from isohyet.sources.workspace import ScratchFolder
from tests.builders import make_df, read_table, collect_sorted_rows
from tests.compare import assert_same_table, run_sql

PAGES = "page_id long, url string"
RULES = "action string, host string, path string"
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.net/en/",
        "://",
        "://net/",
        "http://a.net",
        "http://a.net?x=/",
        "http://a.net#/en/",
    ],
    *[
        "HTTP://WWW.Example.NET/en/A",
        "http://example.net/EN/",
        "http://example.net/en",
        "http://İÉ.example.com/de/",
    ],
    *[
        "http://notexample.net/en/",
        "http://internet/",
        "http://a.net:80/",
        "http://a.net./",
        "http://.net/",
    ],
    *[
        "x?u=http://a.org/fr/://b.net/",
        "http://a\n.net/\n?\n",
        "http://" + "a." * 5000 + "net/" + "b/" * 50_000,
    ],
]


def reference_url_decision(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), action, rule_host + path_prefix)
        for action, rule_host, path_prefix in rules
        if (not rule_host or f".{host}".endswith(f".{rule_host}"))
        and path.startswith(path_prefix)
    ]
    *_, action, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, action


@pytest.mark.parametrize("options", [{}, {"prefix_bytes": 1, "broadcast_limit": 0}])
def test_classification_matches_brute_force_despite_prefix_collisions(
    spark, monkeypatch, options
):
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 20)
    rng = random.Random(0)
    labels = ["a", "b", "ab", "net"]
    hosts = [
        ".".join(parts) for size in (1, 2, 3) for parts in product(labels, repeat=size)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for size in range(4)
            for chars in product("xé/", repeat=size)
        ),
    ]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
        for _ in range(400)
    ]
    rules += [("block", "", "/xxx"), *queries.URL_RULES]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}?q" for _ in range(600)] + [
        "http://a.net/x"
    ] * 300
    urls += EDGE_CASE_URLS
    classified_df = classify_urls(
        make_df(spark, PAGES, list(enumerate(urls))),
        make_df(spark, RULES, rules * 2),
        **options,
    )
    expected = [
        (page_id, *reference_url_decision(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert (
        collect_sorted_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_query_matches_sql_and_uses_no_python_udfs(
    spark, small_data, tmp_path, monkeypatch
):
    pages = read_table(small_data, "pages") + [
        {"page_id": -1 - n, "url": url} for n, url in enumerate(EDGE_CASE_URLS)
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    captured_dfs = []
    original_keep = ScratchFolder.keep
    monkeypatch.setattr(
        ScratchFolder,
        "keep",
        lambda scratch, df: captured_dfs.append(df) or original_keep(scratch, df),
    )
    result = queries.url_filters(spark, str(tmp_path))
    assert_same_table(result, run_sql(queries.duckdb_sql("url_verdicts"), tmp_path))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*captured_dfs, result)
    )
    assert not re.findall(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop|html", plans
    )


def test_handles_ties_nulls_duplicates_and_column_name_collisions(spark):
    rules = [
        ("allow", "a.b", "/"),
        ("block", "b", "/xy"),
        ("allow", "C", None),
        ("block", "c", ""),
        (None, "d", ""),
    ]
    schema = f"{PAGES}, HOST string, given string, count string, address string"
    rows = [
        (1, "x://a.b/xy"),
        (1, "x://a.b/xy"),
        (None, "x://c"),
        (3, "x://d/"),
        (4, None),
    ]
    pages_df = make_df(spark, schema, [(*row, "old", "g", "c", "a") for row in rows])
    classified_df = classify_urls(
        pages_df, make_df(spark, RULES, [*rules, ("allow", None, "")]), default="block"
    )
    assert classified_df.columns == [
        "page_id",
        "url",
        "host",
        "given",
        "count",
        "address",
        "path",
        "rule",
        "verdict",
    ]
    assert collect_sorted_rows(
        classified_df, "page_id", "host", "rule", "verdict", "given || count || address"
    ) == [
        (None, "c", "c", "block", "gca"),
        *[(1, "a.b", "a.b/", "allow", "gca")] * 2,
        (3, "d", None, "block", "gca"),
        (4, "", None, "block", "gca"),
    ]


def test_normalisation_prevents_rule_bypass(spark):
    # The username and password are dummy values.
    urls = [
        "x://a.net",
        "x://a.net:443/",
        "x://A.NET../",
        "x://me:pw@a.net.:8/",
        "x://b.org//./ads/1",
        "x://a.net@b/",
    ]
    rules_df = create_rules_df(
        spark, [("block", "a.net", "/"), ("block", "b.org", "/ads/")]
    )
    classified_df = classify_urls(
        make_df(spark, PAGES, list(enumerate(urls))), rules_df, normalise=True
    )
    assert [
        verdict
        for _, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
    ] == ["block"] * 5 + ["allow"]


def test_percent_escapes_and_dot_segments_are_resolved_before_rule_matching(spark):
    urls = [
        "x://a.net/en/../ads",
        "x://a.net/en/%2e%2E/ads",
        "x://%41%2Enet/",
        "x://a.net/en/..",
        "x://a.net/en%2Fx",
    ]
    urls += ["x://a.net/%65n/", "x://a.net/" + "b/" * 2000 + "../" * 3000 + "en/%"]
    rules_df = create_rules_df(
        spark, [("block", "a.net", "/"), ("allow", "a.net", "/en/")]
    )
    classified_df = classify_urls(
        make_df(spark, PAGES, list(enumerate(urls))),
        rules_df,
        default="block",
        normalise=True,
    )
    assert [
        rule for _, rule in collect_sorted_rows(classified_df, "page_id", "rule")
    ] == ["a.net/"] * 5 + ["a.net/en/"] * 2


def plain_path(path: str) -> str:
    def decode_unreserved(escape: re.Match) -> str:
        char = chr(int(escape[1], 16))
        return char if re.fullmatch("[A-Za-z0-9._~-]", char) else escape[0]

    resolved = []
    segments = re.sub("%([0-9A-Fa-f]{2})", decode_unreserved, path).split("/")
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    return "/".join(["", *resolved, *[""] * (segments[-1] in ("", ".", ".."))])


def test_path_normalisation_matches_reference(spark):
    segments = ["", ".", "..", "...", "é+", "%2e%2E", "%252e", "..%", "%zz\n"]
    paths = [
        "/".join(["", *parts])
        for size in range(5)
        for parts in product(segments, repeat=size)
    ]
    paths += [f"/a%{code:02x}%{code:02X}" for code in range(256)]
    pages_df = make_df(
        spark, PAGES, [(-1, None), *enumerate(f"x://a{path}" for path in paths)]
    )
    actual = collect_sorted_rows(
        pages_df.select("page_id", split_url(normalise=True).path)
    )
    assert actual == [(-1, ""), *enumerate(map(plain_path, paths))]


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    pages_df = make_df(spark, PAGES, [(1, "x://a/")])
    assert collect_sorted_rows(
        classify_urls(pages_df, make_df(spark, RULES, [])), "rule", "verdict"
    ) == [(None, "allow")]
    assert (
        classify_urls(
            make_df(spark, PAGES, []), create_rules_df(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    for rule in [("deny", "a", "/"), ("block", "a", "x")]:
        with pytest.raises(ValueError, match="the rule a"):
            classify_urls(pages_df, create_rules_df(spark, [rule]))
