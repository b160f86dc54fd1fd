"""Decompress downloaded payloads into a staging directory, one file per download."""

import gzip
import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from isohyet.operators.fetches import IS_SUCCESS, IS_FAILED, IS_NOT_FOUND
from isohyet.operators.layout import repartition_for_parallelism
from isohyet.operators.settings import get_variable_lookup
from isohyet.schemas import VARIABLE_KEYS
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.tasks import Record, map_records

FILES_PER_FOLDER = 10_000

STAGED_SCHEMA = "fetch_id BIGINT, outcome STRING, n_bytes BIGINT, sha256 STRING, object_key STRING, reason STRING"


def decompress_payload(payload: bytes, gzipped: bool) -> bytes:
    """Remove at most one layer of compression.

    Uses gzip if ``gzipped`` is set. Otherwise, extracts the first ``.nc`` member if the payload is a zip archive.
    """
    if not payload:
        raise ValueError("empty payload")
    try:
        if gzipped:
            return gzip.decompress(payload)
        if not payload.startswith(b"PK"):
            return payload
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            members = [
                member
                for member in archive.infolist()
                if member.filename.endswith(".nc")
            ]
            if not members:
                raise ValueError("zip without a .nc member")
            return archive.read(members[0])
    except (
        OSError,
        EOFError,
        RuntimeError,
        zipfile.BadZipFile,
        zlib.error,
        lzma.LZMAError,
    ) as error:
        raise ValueError(f"cannot unwrap: {error}") from error


def stage_fetches(
    fetches: DataFrame,
    datasets: DataFrame,
    folder: ObjectFolder,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Classify each fetch and stage its payload when the result is evaluated. Columns in ``keep`` pass through.

    ``outcome`` is ok, missing, not_kept (successful response with no payload) or error (with a ``reason``).
    Staging is idempotent: already staged files are skipped, so duplicate rows, task retries and reruns are safe.
    """
    settings = get_variable_lookup(datasets).select(*VARIABLE_KEYS, "gzipped")
    classified = fetches.join(settings, VARIABLE_KEYS, "left").selectExpr(
        "fetch_id",
        *keep,
        "gzipped",
        f"CASE WHEN {IS_NOT_FOUND} THEN 'missing' WHEN {IS_FAILED} THEN 'error' ELSE 'not_kept' END AS outcome",
        f"IF({IS_FAILED}, concat_ws(' ', 'download failed:', http_status, error_text), NULL) AS reason",
        f"IF({IS_SUCCESS}, payload, NULL) AS payload",
    )

    def stage_fetch(fetch: Record) -> Iterator[Record]:
        payload = fetch.pop("payload")
        yield (
            fetch
            if payload is None
            else {
                **fetch,
                **_stage_payload(folder, fetch["fetch_id"], payload, fetch["gzipped"]),
            }
        )

    schema = StructType(
        [*StructType.fromDDL(STAGED_SCHEMA), *(fetches.schema[name] for name in keep)]
    )
    return map_records(repartition_for_parallelism(classified), stage_fetch, schema)


def _stage_payload(
    folder: ObjectFolder, fetch_id: int, payload: bytes, gzipped: bool
) -> Record:
    try:
        content = decompress_payload(payload, gzipped)
    except ValueError as error:
        return {"outcome": "error", "reason": str(error)}
    key = f"{fetch_id // FILES_PER_FOLDER}/{fetch_id}"
    if folder.size(key) != len(content):
        folder.put(key, content)
    return {
        "outcome": "ok",
        "n_bytes": len(content),
        "sha256": hashlib.sha256(content).hexdigest(),
        "object_key": key,
    }
