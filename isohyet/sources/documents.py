"""Read and write ledgers and the catalog as JSON and CSV for consumers that do not use Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.keys import LEDGER_FOLDER, ledger_key
from isohyet.operators.catalog import build_nested_catalog
from isohyet.operators.ledger import DAY_LIST_COLUMNS
from isohyet.operators.settings import get_dataset_settings
from isohyet.schemas import SERIES_KEYS
from isohyet.sources.batches import BatchLog
from isohyet.sources.objects import ObjectFolder, list_objects, write_documents

LEDGER_DOCUMENT_SCHEMA = "written ARRAY<DATE>, missing ARRAY<DATE>"

CATALOG_CSV_SCHEMA = """
    dataset_id STRING, scene STRING, var_name STRING, edition STRING, units STRING, bbox STRING,
    resolution_deg DOUBLE, first_written DATE, last_written DATE, n_days BIGINT, n_gaps BIGINT,
    status STRING, location STRING
"""

# Standard CSV: leading and trailing whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_ledgers(
    ledgers: DataFrame, datasets: DataFrame, folder: ObjectFolder
) -> int:
    """Write one JSON document per ledger of a known dataset and return the document count."""
    enriched_df = ledgers.join(
        get_dataset_settings(datasets, "product", "edition"), "dataset_id"
    )
    json_text = F.expr(
        "to_json(struct(sort_array(written_days) AS written, sort_array(missing_days) AS missing))"
    )
    return write_documents(
        enriched_df.select(
            ledger_key().alias("object_key"), json_text.alias("json_text")
        ),
        folder,
    ).count()


def import_ledgers(
    datasets: DataFrame, folder: ObjectFolder, expected_series: DataFrame | None = None
) -> DataFrame:
    """Read every ledger document in the folder, parsing the series keys from its path.

    Any ``expected_series`` without a document is included with empty day lists. A malformed document fails
    the query, because treating it as empty would cause all its days to be fetched again.
    """
    settings_df = get_dataset_settings(datasets, "product", "edition")
    files = list_objects(
        datasets.selectExpr(
            f"concat_ws('/', product, edition, '{LEDGER_FOLDER}') AS prefix"
        ),
        folder,
    )
    key_pattern = rf"(?s)^([^/]+)/([^/]+)/{LEDGER_FOLDER}/(.+)/([^/]+)\.json\z"
    key_columns = (
        F.regexp_extract("object_key", key_pattern, group).alias(name)
        for group, name in enumerate(("product", "edition", "scene", "var_name"), 1)
    )
    day_lists = F.from_json("json_text", LEDGER_DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    ledgers = files.select(
        *key_columns, day_lists.alias("lists"), F.lit(True).alias("found")
    ).join(settings_df, ["product", "edition"])
    if expected_series is not None:
        ledgers = ledgers.join(
            expected_series.select(*SERIES_KEYS).join(settings_df, "dataset_id"),
            [*SERIES_KEYS, "product", "edition"],
            "full",
        )
    return ledgers.withColumn("object_key", ledger_key()).selectExpr(
        *SERIES_KEYS,
        "object_key",
        "found IS NOT NULL AS has_document",
        *(
            f"sort_array(coalesce(lists.{name.removesuffix('_days')}, array())) AS {name}"
            for name in DAY_LIST_COLUMNS
        ),
    )


class PublishedCatalog:
    """The catalog published as CSV and nested JSON. Republishing replaces both atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._editions = BatchLog(spark, root)

    def publish(self, catalog: DataFrame, datasets: DataFrame) -> None:
        """Write a new catalog version. The JSON is built from the written CSV to keep the two consistent."""
        with self._editions.batch() as batch:
            folder = self._folder(batch.number)
            catalog.sortWithinPartitions(*SERIES_KEYS).write.options(
                **_CSV_OPTIONS
            ).csv(f"{folder}/catalog.csv")
            build_nested_catalog(self._flat(folder), datasets).write.json(
                f"{folder}/catalog.json", ignoreNullFields=False
            )

    @property
    def location(self) -> str:
        """The folder of the latest committed version."""
        return self._folder(max(self._editions.committed()))

    def flat(self) -> DataFrame:
        return self._flat(self.location)

    def nested(self) -> DataFrame:
        """Read the nested catalog as JSON text, one document per row."""
        return self.spark.read.text(f"{self.location}/catalog.json")

    def _folder(self, version: int) -> str:
        return f"{self._editions.root}/edition-{version}"

    def _flat(self, folder: str) -> DataFrame:
        return self.spark.read.options(**_CSV_OPTIONS).csv(
            f"{folder}/catalog.csv", CATALOG_CSV_SCHEMA, multiLine=True
        )
