"""Small test corpora. All text is synthetic, including the toxic and corrupted samples."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

SYLLABLES = {
    "aa": "ka to mi ra ne su ho ki".split(),
    "bb": "sch ung ver ein üch ber lich äu".split(),
    "cc": "при ло ва ни ско те да му".split(),
}


def generate_prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of pseudo-words. The output is deterministic for the given arguments."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 11 == 10) for index, word in enumerate(words))


def generate_low_quality_text(seed: int) -> str:
    """Generate text with one of three defects: symbol noise, repeated uppercase phrases or repeated words."""
    words = generate_prose(seed, 150).split()
    uppercase_words = [word.upper() + "!!" for word in words[:10]] * 15
    return " ".join(
        ([word + "###" for word in words], uppercase_words, sorted(words[:5] * 30))[
            seed % 3
        ]
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 34 ... !!",
    "no break spaces \x1c\x85 nul\x00byte",
    "日本語のテキスト 😀😀 é" * 12,
    "a" * 1000,
    "la " * 400,
    "<|endoftext|> between  <|endoftext|>\n\nlines 's",
    generate_prose(-1, 60_000),
]


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, "doc_id long, text string", list(rows))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id``, which must be unique, to a tuple of column values, or to a scalar for a single column."""
    rows = df.selectExpr("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def write_corpus(
    data_dir: Path,
    docs: list[dict],
    labels: list[dict] = (),
    benchmark: list[dict] = (),
) -> str:
    """Write the corpus tables to ``data_dir`` and return its path. Extra document columns are typed as strings."""
    base_columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    tables = {
        "documents": (
            docs,
            base_columns
            | {
                name: pa.string()
                for row in docs
                for name in row
                if name not in base_columns
            },
        ),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark, {"item_id": pa.int64(), "text": pa.string()}),
    }
    data_dir.mkdir(exist_ok=True)
    for name, (rows, columns) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
