"""Text operators with their production settings, each taking a Spark session and a data directory.

The directory holds the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``. Models train on a fixed
split of the documents, and results flag the rest as ``held_out`` so that they can be used to evaluate accuracy.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm.decontamination import flag_contaminated
from isohyet.llm.encoding import Tokenizer
from isohyet.llm.frames import to_utf8
from isohyet.llm.infilling import Infilling
from isohyet.llm.language_id import fit_language_filters
from isohyet.llm.near_dedup import cluster_near_duplicates
from isohyet.llm.packing import pack_documents
from isohyet.llm.phrase_dedup import remove_repeated_phrases
from isohyet.llm.quality_rules import score_quality
from isohyet.llm.rule_ensemble import RuleEnsemble, fit_quality_classifier
from isohyet.llm.suffix_dedup import remove_repeated_bytes
from isohyet.llm.token_cache import count_tokens
from isohyet.llm.toxicity import fit_toxicity_classifier
from isohyet.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from isohyet.sources.workspace import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_ID = 1024, 2
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
MIN_QUALITY_SCORE, MIN_TOXICITY_SCORE = 0.3, 0.7

# The action, host and path of each URL rule.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Folds are (remainder, divisor): a document is held out if crc32(string(doc_id)) % divisor == remainder.
_QUALITY_FOLD = _LANGUAGE_FOLD = (0, 5)
_TOXICITY_FOLD = (1, 3)


def substring_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Remove 13-word phrases seen in earlier documents, and return word counts and a hash of each remaining text."""
    docs = remove_repeated_phrases(_read_texts(spark, data))
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's counts and ``kept`` flag, set if it is predicted good and neither short nor repetitive."""
    scored, _ = score_quality(_read_texts(spark, data), keep_text=False)
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    flag_cols = base_failed.alias("base_failed"), (
        ~base_failed & F.col("is_good")
    ).alias("kept")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, *flag_cols, "p_good")


def token_counts(
    spark: SparkSession, data: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the sequence limit. Set ``cache_dir`` to reuse counts."""
    cache_dir = cache_dir or new_scratch_path(spark, "token-counts")
    counts = count_tokens(
        _read_texts(spark, data),
        Tokenizer(spark, TOKENIZER_FILE),
        cache_dir,
        keep_text=False,
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def suffix_array_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier, and return byte and span counts and a hash of each remaining text."""
    docs = remove_repeated_bytes(_read_texts(spark, data)).withColumn(
        "n_bytes", F.length(to_utf8()).cast("long")
    )
    return docs.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def best_fit_packing(spark: SparkSession, data: str) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a training sequence."""
    return piece_manifest(pack_sequences(_read_texts(spark, data)))


def benchmark_decontamination(spark: SparkSession, data: str) -> DataFrame:
    """Flag documents that contain most of a benchmark item, in any order."""
    return flag_contaminated(
        _read_texts(spark, data), read_table(spark, data, "benchmark")
    ).drop("text")


def minhash_near_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its lowest document id."""
    return cluster_near_duplicates(_read_texts(spark, data)).drop("text")


def quality_classifier(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's predicted probability of good quality. Scores at or above the threshold predict 1."""
    docs = _read_texts(spark, data)
    return _select_predictions(
        fit_quality_model(docs, data).score(docs), _QUALITY_FOLD, MIN_QUALITY_SCORE
    )


def language_id(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's most likely language among those in the training set."""
    docs = read_table(spark, data, "documents").select(
        "doc_id", "text", "lang", _is_held_out(_LANGUAGE_FOLD)
    )
    filters = fit_language_filters(docs.where("NOT held_out"))
    return filters.identify(docs.drop("lang")).drop("text")


def toxicity(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's predicted toxicity score. Scores at or above the threshold predict 1."""
    docs = _read_texts(spark, data)
    model = fit_toxicity_classifier(
        docs, _read_training_labels(spark, data, "toxic", _TOXICITY_FOLD)
    )
    return _select_predictions(model.score(docs), _TOXICITY_FOLD, MIN_TOXICITY_SCORE)


def fill_in_middle(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the example and of the text restored from it."""
    infilling = Infilling()
    examples = infilling.transform(_read_texts(spark, data)).withColumn(
        "output_sha256", infilling.sha256("text", "pieces")
    )
    restored_hash = infilling.sha256("output", "restored_pieces").alias(
        "restored_sha256"
    )
    split_cols = F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars"
    return infilling.restore(examples.drop("text", "pieces")).select(
        "doc_id", *split_cols, "output_sha256", restored_hash
    )


def url_filters(spark: SparkSession, data: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and filter decision. Unmatched pages are allowed."""
    pages = read_table(spark, data, "pages").select("page_id", "url")
    return classify_urls(pages, create_rules_df(spark, URL_RULES)).drop("url")


def read_table(spark: SparkSession, data: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{table_name}.parquet")


def fit_quality_model(docs: DataFrame, data: str) -> RuleEnsemble:
    """Fit the quality classifier on ``docs`` using the labels in ``data``, excluding held-out documents."""
    return fit_quality_classifier(
        docs, _read_training_labels(docs.sparkSession, data, "quality", _QUALITY_FOLD)
    )


def pack_sequences(docs: DataFrame) -> DataFrame:
    return pack_documents(
        docs, Tokenizer(docs.sparkSession, TOKENIZER_FILE), SEQUENCE_TOKENS, END_ID
    )


def piece_manifest(chunks: DataFrame) -> DataFrame:
    """Return the packed chunks with their token ids replaced by a checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def duckdb_sql(query_name: str) -> str:
    """Load the DuckDB reference query that tests compare against. It reads views named after the tables."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _read_texts(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "documents").select("doc_id", "text")


def _is_held_out(fold: tuple[int, int]) -> Column:
    remainder, divisor = fold
    return (F.crc32(F.col("doc_id").cast("string")) % divisor == remainder).alias(
        "held_out"
    )


def _read_training_labels(
    spark: SparkSession, data: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data, "labels").select(
        "doc_id", F.col(label_col).alias("label"), _is_held_out(fold)
    )
    return labels.where("NOT held_out")


def _select_predictions(
    scored: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(fold), "score", predicted)
