"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. All but the last preserve their input columns. Null text is treated as empty, duplicate rows
get the same outcome as their document, and rows with a null ``doc_id`` are never compared with other rows. Every
stage accepts an empty table.
"""

import hashlib
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm import queries
from isohyet.llm.decontamination import flag_contaminated
from isohyet.llm.near_dedup import without_near_duplicates
from isohyet.llm.phrase_dedup import remove_repeated_phrases
from isohyet.sources.workspace import Folder, new_scratch_path, save, temporary_results


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = queries.fit_quality_model(docs, sf_dir).score(_nest_columns(docs))
    return _unnest_columns(
        scored.where(F.col("score") >= queries.MIN_QUALITY_SCORE), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest document id per cluster."""
    return without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become empty as a result."""
    deduped = remove_repeated_phrases(_nest_columns(docs))
    filtered = _unnest_columns(
        deduped.where("n_removed = 0 OR n_removed < n_words"), docs
    )
    return (
        filtered.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else filtered
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    flagged = flag_contaminated(
        _nest_columns(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return _unnest_columns(flagged.where("NOT contaminated"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences, returning one row per document chunk."""
    return queries.pack_sequences(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to a table under ``out_dir``.

    Rerunning with the same ``out_dir`` resumes the pipeline, skipping stages that completed on the same input files.
    Incomplete or stale tables are left in place, and the new table gets a numeric suffix. A stage's intermediate
    results are deleted as soon as its table is written.
    """
    output_folder = Folder(spark, out_dir or new_scratch_path(spark, "corpus"))
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        success_marker = f"_made-from-{hashlib.sha256(repr(sorted(docs.inputFiles())).encode()).hexdigest()[:16]}"
        candidates = chain([name], (f"{name}-{suffix}" for suffix in count(2)))
        table = next(
            table
            for table in candidates
            if output_folder.holds(f"{table}/{success_marker}")
            or not output_folder.holds(table)
        )
        if not output_folder.holds(table):
            with temporary_results(spark):
                save(stage(spark, docs, sf_dir), f"{output_folder.uri}/{table}")
            output_folder.claim(f"{table}/{success_marker}")
        docs = spark.read.parquet(f"{output_folder.uri}/{table}")
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that an operator's output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("given")
    )


def _unnest_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(
        *(
            "text" if name == "text" else df.given[name].alias(name)
            for name in docs.columns
        )
    )
