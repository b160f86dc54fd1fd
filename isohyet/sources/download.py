"""Download the files listed in a manifest from within Spark tasks."""

import hashlib
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from http.client import HTTPException, IncompleteRead
from typing import Self, TypeVar
from urllib.error import HTTPError, URLError

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet import schemas
from isohyet.operators.layout import repartition_for_parallelism, get_parallelism
from isohyet.sources.batches import BatchLog
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.tasks import Record, describe_error, map_records
from isohyet.sources.workspace import Folder, ManagedFolder

Result = TypeVar("Result")

# Takes a URL and an optional JSON body and yields the response in chunks. Raises FileNotFoundError if not found.
Transport = Callable[[str, str | None], Iterable[bytes]]

TIMEOUT_SECONDS = 180
CHUNK_BYTES = 1 << 20

# Default limit on concurrent requests per public server. Full cluster parallelism would overload it.
HTTP_WORKERS = 8

# HTTP statuses to retry in addition to server errors: Request Timeout and Too Many Requests.
RETRYABLE_STATUSES = (408, 429)

DOWNLOADS_SCHEMA = """
    file_id BIGINT, dataset_id STRING, url STRING, object_key STRING,
    outcome STRING, n_attempts INT, n_bytes BIGINT, error_text STRING
"""


def open_url(url: str, request_json: str | None = None) -> Iterator[bytes]:
    """Stream any URL that ``urllib`` supports, using POST if there is a JSON body. This is the default transport."""
    headers = {"Content-Type": "application/json"} if request_json else {}
    request = urllib.request.Request(
        url, request_json.encode() if request_json else None, headers
    )
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            remaining_bytes = int(response.headers.get("Content-Length", 0))
            while chunk := response.read(CHUNK_BYTES):
                remaining_bytes -= len(chunk)
                yield chunk
    except URLError as error:
        if getattr(error, "code", None) == 404 or isinstance(
            error.reason, FileNotFoundError
        ):
            raise FileNotFoundError(url) from error
        raise
    if remaining_bytes > 0:
        raise IncompleteRead(b"", remaining_bytes)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts and initial delay for retries with exponential backoff. The delay doubles on each retry.

    Retries timeouts, partial reads, throttling and server errors, and other HTTP errors only if ``after_refusals``.
    """

    attempts: int = 4
    first_wait: float = 10.0
    after_refusals: bool = False

    def run(self, action: Callable[[], Result]) -> Result:
        """Call ``action`` until it succeeds, raises a non-retryable error, or exhausts its attempts."""
        for attempt in range(self.attempts - 1):
            try:
                return action()
            except (OSError, HTTPException) as error:
                if not self._may_pass(error):
                    raise
                time.sleep(self.first_wait * 2**attempt)
        return action()

    def _may_pass(self, error: Exception) -> bool:
        if isinstance(error, HTTPError):
            return (
                self.after_refusals
                or 500 <= error.code < 600
                or error.code in RETRYABLE_STATUSES
            )
        return not isinstance(error, FileNotFoundError)


class RunDownloadFolder(ManagedFolder):
    """A new download folder for a single run. As a context manager, it is removed when the run succeeds.

    It is retained on failure or if ``keep`` is set. Until the log commits another batch, later runs find it through
    ``earlier`` and copy its files instead of downloading them again. A folder is only removed by its owner.
    """

    def __init__(self, log: BatchLog, keep: bool = False):
        parent = Folder(log.spark, f"{log.root}/downloads")
        prefix = f"after-{max(log.committed(), default=0)}-"
        super().__init__(log.spark, f"{parent.uri}/{prefix}")
        self._spark = log.spark
        self._keep = keep
        self._parent = parent
        self._prefix = prefix

    def files(self) -> ObjectFolder:
        return ObjectFolder(self._spark, self.uri)

    def earlier(self) -> list[ObjectFolder]:
        paths = (
            f"{self._parent.uri}/{name}"
            for name in self._parent.names()
            if name.startswith(self._prefix)
        )
        return [ObjectFolder(self._spark, path) for path in paths if path != self.uri]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if not (exc_type or self._keep):
            self.remove()


def repartition_by_service(
    df: DataFrame, key: str, service: Column, workers: int | None
) -> DataFrame:
    """Hash-partition each ``service``'s rows by ``key`` across its own ``workers`` tasks, or the whole cluster if None.

    A service whose rows have ``is_serial`` set gets a single task, because queue-based services penalize parallel
    requests. Disable speculative execution for these jobs.
    """
    n_partitions = max(get_parallelism(df), workers or 0)
    tagged_df = df.withColumns(
        {
            "service": service,
            "n_lanes": F.expr(f"IF(is_serial, 1, {workers or n_partitions})"),
        }
    )
    # There are only as many services as configured sources, so a single-partition window is cheap.
    cumulative_partitions = F.sum("n_lanes").over(
        Window.partitionBy(F.lit(0)).orderBy("service", "n_lanes")
    )
    services = (
        tagged_df.select("service", "n_lanes")
        .distinct()
        .withColumn("last_lane", cumulative_partitions)
    )
    partition_id = F.col("last_lane") - F.pmod(F.xxhash64(key), "n_lanes")
    joined_df = tagged_df.join(services, ["service", "n_lanes"])
    return joined_df.repartitionById(n_partitions, partition_id.cast("int")).select(
        *df.columns
    )


def download(
    manifest: DataFrame,
    folder: ObjectFolder,
    transport: Transport = open_url,
    retry: RetryPolicy = RetryPolicy(),
    workers: int | None = HTTP_WORKERS,
) -> DataFrame:
    """Lazily download each row's ``url`` (with its optional ``request_json``) to its ``object_key``.

    The ``outcome`` is ok, missing (not found at the source) or error. Files are written atomically and
    existing files are skipped, so a rerun or retried task resumes where the previous one stopped.
    Each host gets up to ``workers`` concurrent requests, or one if its rows have ``is_serial`` set.
    """

    def send_request(record: Record, attempt: int) -> Iterable[bytes]:
        return transport(record["url"], record.get("request_json"))

    return fetch_files(manifest, folder, send_request, lambda record: retry, workers)


def fetch_files(
    manifest: DataFrame,
    folder: ObjectFolder,
    send_request: Callable[[Record, int], Iterable[bytes]],
    get_retry_policy: Callable[[Record], RetryPolicy],
    workers: int | None,
    cache_folders: Sequence[ObjectFolder] = (),
) -> DataFrame:
    """Like :func:`download`, but copy from ``cache_folders`` or, on a miss, call ``send_request(record, attempt)``."""

    def restore_from_cache(key: str) -> int | None:
        for cache_folder in cache_folders if folder.size(key) is None else ():
            # The folder may be removed concurrently by a run that is just finishing.
            with suppress(OSError):
                if cache_folder.size(key) is not None:
                    return folder.put(key, cache_folder.pieces(key, CHUNK_BYTES))
        return folder.size(key)

    def fetch_file(record: Record) -> Iterator[Record]:
        result = {
            **record,
            "outcome": "ok",
            "n_attempts": 0,
            "n_bytes": restore_from_cache(record["object_key"]),
        }

        def attempt_download() -> int:
            result["n_attempts"] += 1
            return folder.put(
                record["object_key"], send_request(record, result["n_attempts"])
            )

        try:
            if result["n_bytes"] is None:
                result["n_bytes"] = get_retry_policy(record).run(attempt_download)
        except FileNotFoundError:
            result["outcome"] = "missing"
        except (OSError, HTTPException, ValueError) as error:
            result.update(outcome="error", error_text=describe_error(error))
        yield result

    host = F.expr("coalesce(try_parse_url(url, 'HOST'), '')")
    return map_records(
        repartition_by_service(manifest, "object_key", host, workers),
        fetch_file,
        DOWNLOADS_SCHEMA,
    )


def with_checksums(downloads: DataFrame, folder: ObjectFolder) -> DataFrame:
    """Read each successfully downloaded file to compute its ``n_bytes`` and ``sha256``."""

    def add_checksum(record: Record) -> Iterator[Record]:
        if record["outcome"] == "ok":
            digest = hashlib.sha256()
            for chunk in folder.pieces(record["object_key"], CHUNK_BYTES):
                digest.update(chunk)
            record |= {
                "n_bytes": folder.size(record["object_key"]),
                "sha256": digest.hexdigest(),
            }
        yield record

    return map_records(
        repartition_for_parallelism(downloads, "object_key"),
        add_checksum,
        f"{DOWNLOADS_SCHEMA}, sha256 STRING",
    )


def to_fetch_log(
    downloads: DataFrame, manifest: DataFrame, folder: ObjectFolder
) -> DataFrame:
    """Convert the downloads made for a single series' ``asked_days`` to fetch log rows with payloads.

    These rows are input to the load and have no ``got_days``, because a response's days are unknown until decoded.
    """
    requests = manifest.where("asked_days IS NOT NULL").select(
        "object_key", "scene", "var_name", "asked_days"
    )
    fetch_log_df = downloads.join(requests, "object_key").selectExpr(
        "*",
        "shiftrightunsigned(xxhash64(object_key), 1) AS fetch_id",
        "CASE outcome WHEN 'ok' THEN 200 WHEN 'missing' THEN 404 END AS http_status",
        f"{schemas.UTC_NOW_SQL} AS finished_at",
        "unix_seconds(current_timestamp()) AS run_id",
    )

    def add_payload(record: Record) -> Iterator[Record]:
        yield {
            **record,
            "payload": (
                folder.get(record["object_key"]) if record["outcome"] == "ok" else None
            ),
        }

    return map_records(
        repartition_for_parallelism(fetch_log_df, "fetch_id"),
        add_payload,
        schemas.GRANULE_FETCHES,
    )
