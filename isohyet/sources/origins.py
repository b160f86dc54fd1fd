"""Discover and download source files from upstream origins."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple, Self
from urllib.error import HTTPError

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.days import day_range
from isohyet.functions.geo import GLOBE, Box
from isohyet.functions.keys import MONTHLY_FILE_URLS, source_url
from isohyet.schemas import VARIABLE_KEYS
from isohyet.sources.download import (
    HTTP_WORKERS,
    RetryPolicy,
    Transport,
    fetch_files,
    open_url,
)
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.tables import Tables
from isohyet.sources.tasks import Record

_FILE_COLUMNS = [*VARIABLE_KEYS, "file_id", "url", "first_day", "final_day"]


class RetryPolicies(NamedTuple):
    """Retry policies by file type.

    Daily files are small, so even rejected requests are worth retrying. Other files are large and their
    downloads are often interrupted, so they get more attempts.
    """

    daily: RetryPolicy = RetryPolicy(attempts=4, after_refusals=True)
    other: RetryPolicy = RetryPolicy(attempts=7)

    def waiting(self, seconds: float) -> Self:
        """Return a copy with the initial retry delay set to ``seconds``."""
        return self._make(replace(policy, first_wait=seconds) for policy in self)

    def of(self, file: Record) -> RetryPolicy:
        return self.daily if file["is_daily"] else self.other


@dataclass(frozen=True)
class Origin:
    """A remote file source, downloaded with up to ``workers`` concurrent requests per host.

    ``listing`` enumerates the available files, in the format of the ``origin_files`` table. Without it, each
    variable is assumed to have one global file per day or month, at the URL derived from its settings.
    """

    listing: DataFrame | None = None
    workers: int | None = HTTP_WORKERS
    transport: Transport = open_url
    retries: RetryPolicies = RetryPolicies()

    def files(
        self, variables: DataFrame, first_day: date, final_day: date
    ) -> DataFrame:
        """Return the files for ``variables`` that overlap the date range, with their spatial ``extent``."""
        if self.listing is None:
            days = day_range(
                F.greatest("range_start", F.lit(first_day)),
                F.least("range_end", F.lit(final_day)),
            )
            daily_urls = variables.withColumn("obs_date", F.explode(days)).withColumn(
                "url", source_url()
            )
            date_aggs = exprs(
                "min(obs_date) AS first_day", "max(obs_date) AS final_day"
            )
            files = (
                daily_urls.dropna(subset="url")
                .groupBy(*VARIABLE_KEYS, "url")
                .agg(*date_aggs)
            )
            files_with_ids = files.withColumn(
                "file_id", F.shiftrightunsigned(F.xxhash64("dataset_id", "url"), 1)
            )
            return files_with_ids.select(
                *_FILE_COLUMNS, Box.fixed(GLOBE).as_struct().alias("extent")
            )
        is_monthly = F.col("source_kind").isin(*MONTHLY_FILE_URLS)
        content_name = F.when(is_monthly, F.col("source_file")).otherwise(
            F.col("var_name")
        )
        content_lookup = F.broadcast(
            variables.select(*VARIABLE_KEYS, content_name.alias("content_name"))
        )
        in_range = self.listing.where(
            (F.col("final_day") >= first_day) & (F.col("first_day") <= final_day)
        )
        matched_files = in_range.join(content_lookup, ["dataset_id", "content_name"])
        return matched_files.selectExpr(
            *_FILE_COLUMNS, "struct(west, south, east, north) AS extent"
        )

    def fetch(
        self,
        manifest: DataFrame,
        folder: ObjectFolder,
        previous_folders: Sequence[ObjectFolder] = (),
    ) -> DataFrame:
        """Download the files in ``manifest``. Downloads happen lazily, when the returned outcomes are evaluated."""
        transport = self.transport

        def send_request(file: Record, attempt: int) -> Iterable[bytes]:
            return transport(file["url"], None)

        return fetch_files(
            manifest,
            folder,
            send_request,
            self.retries.of,
            self.workers,
            previous_folders,
        )


@dataclass(frozen=True, kw_only=True)
class RecordedOrigin(Origin):
    """An offline origin that serves payloads from its listing and replays the responses recorded in ``answers``.

    Requests with no recorded response return the full file. By default there is no retry delay or concurrency limit.
    """

    answers: DataFrame

    @classmethod
    def of(cls, tables: Tables, workers: int | None = None) -> Self:
        return cls(
            tables.origin_files,
            workers,
            retries=RetryPolicies().waiting(0),
            answers=tables.origin_answers,
        )

    def fetch(
        self,
        manifest: DataFrame,
        folder: ObjectFolder,
        previous_folders: Sequence[ObjectFolder] = (),
    ) -> DataFrame:
        by_file = self.answers.where(
            F.col("attempt") <= max(policy.attempts for policy in self.retries)
        ).groupBy("file_id")
        responses = by_file.agg(
            F.expr("collect_set(struct(attempt, http_status, cut_after)) AS answers")
        )
        files = manifest.join(
            self.listing.select("file_id", "payload"), "file_id", "left"
        ).dropDuplicates(["file_id"])
        replay_manifest = files.join(responses, "file_id", "left")
        return fetch_files(
            replay_manifest,
            folder,
            _replay_response,
            self.retries.of,
            self.workers,
            previous_folders,
        )


def _replay_response(file: Record, attempt: int) -> Iterator[bytes]:
    response = next(
        (
            response
            for response in file["answers"] or ()
            if response["attempt"] == attempt
        ),
        {"http_status": 200},
    )
    status = response["http_status"]
    truncate_at = response.get("cut_after")
    if status is None:
        raise TimeoutError("the request timed out")
    if status == 404 or (status == 200 and file["payload"] is None):
        raise FileNotFoundError(file["url"])
    if status != 200:
        raise HTTPError(file["url"], status, "as recorded", None, None)
    yield file["payload"][:truncate_at]
    if truncate_at is not None:
        raise ConnectionResetError("the transfer was cut")
