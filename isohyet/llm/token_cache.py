"""A persistent cache of token counts, computed once per distinct text and tokenizer version."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.encoding import ID_BYTES, Tokenizer
from isohyet.llm.frames import restore_input_columns, packed, to_utf8
from isohyet.operators.hot_keys import salted_join
from isohyet.sources.workspace import Folder, ScratchFolder

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``was_cached`` (whether the count was cached before this run).

    The cache is one Parquet directory per tokenizer version, keyed by the SHA-256 of the normalised content. Cache
    misses are deduplicated, tokenized and appended. Default normalisation only replaces null with an empty string
    and encodes as UTF-8, since anything more would change the count. If texts are cleaned before training, pass
    that step as ``normalise``: counts then apply to the cleaned text, and its variants share a cache entry.

    Duplicate rows and rows with a null id are all counted. Concurrent runs may append duplicate entries, which is
    harmless. Rows are joined to their counts, so set ``keep_text=False`` if only the counts are needed.
    """

    @F.arrow_udf("long")
    def token_count_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [len(ids) // ID_BYTES for ids in tokenizer.encode(bodies)], pa.int64()
        )

    spark = docs.sparkSession
    cache_path = f"{cache_dir}/version={tokenizer.version}"
    body = to_utf8(normalise(F.col("text")) if normalise else "text")
    packed_docs = packed(docs, "doc_id", "text", without=() if keep_text else ["text"])
    hashed_docs = packed_docs.select("doc_id", "given", body.alias("body")).withColumn(
        "digest", F.unhex(F.sha2("body", 256))
    )
    cache_exists = bool(Folder(spark, cache_path).names())
    cached_counts = (
        spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
        if cache_exists
        else spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    )

    with ScratchFolder(spark) as scratch:
        doc_digests = scratch.keep(
            hashed_docs.select(
                "doc_id",
                "given",
                "digest",
                F.length("body").cast("long").alias("n_bytes"),
            )
        )
        # Pick one representative document per distinct text to avoid shuffling all its duplicates to one task.
        representative_id = F.coalesce("doc_id", F.lit(0))
        distinct_digests = doc_digests.groupBy("digest").agg(
            F.min(representative_id).alias("holder"), F.count("*").alias("count")
        )
        cache_hits = scratch.keep(
            cached_counts.join(distinct_digests.drop("holder"), "digest").distinct()
        )
        cache_misses = scratch.keep(
            distinct_digests.join(cache_hits, "digest", "left_anti")
        )
        texts = hashed_docs.select("digest", representative_id.alias("holder"), "body")
        uncached_texts = texts.join(cache_misses, ["digest", "holder"]).distinct()
        new_counts = scratch.keep(
            uncached_texts.select(
                "digest", "count", token_count_udf("body").alias("n_tokens")
            )
        )
        if not new_counts.isEmpty():
            new_counts.drop("count").write.mode("append").parquet(cache_path)
        counts = cache_hits.withColumn("was_cached", F.lit(True)).unionByName(
            new_counts.withColumn("was_cached", F.lit(False))
        )
        docs_with_counts = salted_join(
            doc_digests, counts, ["digest"], "doc_id", scratch
        ).drop("digest", "doc_id")
        return restore_input_columns(ScratchFolder(spark).keep(docs_with_counts))
