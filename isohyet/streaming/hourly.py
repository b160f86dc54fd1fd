"""Aggregate a stream of hourly rows into daily values."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from isohyet.operators import daily
from isohyet.operators.cubes import AREA_BUCKET_SQL
from isohyet.operators.layout import collect_distinct_dates
from isohyet.operators.settings import get_variable_lookup
from isohyet.schemas import (
    CELL_KEYS,
    MIRROR_FIELD_KEYS,
    VARIABLE_KEYS,
    VARIABLE_DAY_KEYS,
)
from isohyet.sources.batches import BatchLog, Table
from isohyet.sources.workspace import ScratchFolder
from isohyet.streaming.landing import ROCKSDB_STATE_CONFIG, StreamJob

DAILY_VALUES = Table(
    "daily_values",
    "dataset_id STRING, var_name STRING, obs_date DATE, lat DOUBLE, lon DOUBLE, val FLOAT",
    day="obs_date",
)
_CELL_DAY_KEY = [*VARIABLE_DAY_KEYS, *CELL_KEYS]
_SLOT_COLUMNS = daily.FULL_DAY_SPAN.columns

# State is keyed by variable, month and spatial bucket. ``month`` is the start of the month in days since the Unix
# epoch, and ``needed`` is the bitmask of hour slots required to complete a day.
_STATE_KEY = [*VARIABLE_KEYS, "hourly_statistic", "month", "n_days", "needed", "area"]
# Per cell: a bitmask of emitted days (``released``). Per pending day: its index (cell * n_days + day), a bitmask of
# received slots (``seen``) and its hourly values.
_STATE_SCHEMA = "lats ARRAY<DOUBLE>, lons ARRAY<DOUBLE>, released ARRAY<INT>, open ARRAY<INT>, seen ARRAY<INT>, hours BINARY"
_COMPLETED_DAYS_SCHEMA = """
    dataset_id STRING, var_name STRING, hourly_statistic STRING,
    day INT, lat DOUBLE, lon DOUBLE, with_data INT, hours ARRAY<FLOAT>
"""


@dataclass(frozen=True)
class DailyAggregationJob(StreamJob):
    """Emits each cell's daily value once, as soon as all 24 hours have arrived, regardless of lateness.

    Incomplete days are buffered in Spark's state store. When a day is emitted, its hourly values are dropped and one
    bit is retained so that a duplicate hour cannot reopen it. A month is evicted once all its days are emitted.
    """

    log: BatchLog
    datasets: DataFrame
    settings = ROCKSDB_STATE_CONFIG

    def prepare(self, stream: DataFrame) -> DataFrame:
        variables = get_variable_lookup(self.datasets).where(
            "hourly_statistic IN ('max', 'mean', 'sum')"
        )
        required_mask_expr = f"{daily.STATISTIC_MASK_SQL} AS needed"
        rules = variables.selectExpr(
            *VARIABLE_KEYS,
            "hourly_field AS field_name",
            "hourly_statistic",
            required_mask_expr,
        )
        hourly_rows = daily.with_hour_slots(
            daily.select_mirror_rows(stream, "hourly")
        ).join(rules, MIRROR_FIELD_KEYS)
        samples = hourly_rows.where("getbit(needed, slot) = 1").selectExpr(
            "* EXCEPT (field_name, obs_date)",
            "unix_date(trunc(obs_date, 'MM')) AS month",
            "dayofmonth(last_day(obs_date)) AS n_days",
            "dayofmonth(obs_date) - 1 AS day",
            f"{AREA_BUCKET_SQL} AS area",
        )
        completed = samples.groupBy(*_STATE_KEY).applyInPandasWithState(
            _update_hourly_state,
            _COMPLETED_DAYS_SCHEMA,
            _STATE_SCHEMA,
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )
        with_slots = completed.selectExpr(
            "*",
            *(
                f"nanvl(hours[{slot}], NULL) AS {name}"
                for slot, name in enumerate(_SLOT_COLUMNS)
            ),
        )
        value_expr = f"{daily.STATISTIC_VALUE_SQL} AS val"
        return with_slots.selectExpr(
            *VARIABLE_KEYS,
            "date_from_unix_date(day) AS obs_date",
            *CELL_KEYS,
            value_expr,
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Append completed days, skipping duplicates caused by a replayed micro-batch or a month evicted from state."""
        with ScratchFolder(self.log.spark) as scratch:
            completed = scratch.keep(batch_df)
            if days := collect_distinct_dates(completed):
                existing = self.log.read(DAILY_VALUES, days=days)
                with self.log.batch(days) as batch:
                    batch.append(
                        {
                            DAILY_VALUES: completed.join(
                                existing, _CELL_DAY_KEY, "left_anti"
                            )
                        }
                    )

    def values(self) -> DataFrame:
        """Return the daily values emitted so far."""
        return self.log.read(DAILY_VALUES).drop("batch")

    def open_days(self, checkpoint: str) -> DataFrame:
        """Return the incomplete days in the state store at ``checkpoint``, with the number of hours received."""
        state_df = (
            self.log.spark.read.format("statestore")
            .load(str(checkpoint))
            .select("key.*", "value.groupState.*")
        )
        return state_df.selectExpr(
            "*", "inline(arrays_zip(open, seen)) AS (number, slots)"
        ).selectExpr(
            *VARIABLE_KEYS,
            "date_from_unix_date(month + number % n_days) AS obs_date",
            "lats[int(number DIV n_days)] AS lat",
            "lons[int(number DIV n_days)] AS lon",
            "bit_count(slots) AS n_hours",
        )


def _update_hourly_state(
    key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new hourly values into a key's state and emit newly completed days. State size per key is bounded."""
    key_fields = dict(zip(_STATE_KEY, key))
    n_days = int(key_fields["n_days"])
    required_mask = int(key_fields["needed"])
    lats, lons, emitted_masks, saved_idx, saved_masks, saved_hours = (
        state.get if state.exists else ([], [], [], [], [], b"")
    )
    cells = np.array(lats) + 1j * np.array(lons)
    day_bits = 1 << np.arange(n_days)
    emitted_idx = np.flatnonzero(np.array(emitted_masks, int)[:, None] & day_bits)
    seen_masks = np.zeros(len(cells) * n_days, int)
    hours = np.full((len(cells) * n_days, len(_SLOT_COLUMNS)), np.nan, np.float32)
    seen_masks[emitted_idx], seen_masks[saved_idx] = required_mask, saved_masks
    hours[saved_idx] = np.frombuffer(saved_hours, np.float32).reshape(
        -1, len(_SLOT_COLUMNS)
    )

    for chunk in chunks:
        cell_idx, unique_cells = pd.factorize(
            np.append(cells, chunk["lat"].to_numpy() + 1j * chunk["lon"].to_numpy())
        )
        cell_day_idx = cell_idx[len(cells) :] * n_days + chunk["day"].to_numpy()
        slots = chunk["slot"].to_numpy()
        cells = unique_cells
        n_added = len(unique_cells) * n_days - len(seen_masks)
        seen_masks = np.pad(seen_masks, (0, n_added))
        hours = np.pad(hours, ((0, n_added), (0, 0)), constant_values=np.nan)
        np.bitwise_or.at(seen_masks, cell_day_idx, 1 << slots)
        hours[cell_day_idx, slots] = chunk["val"].to_numpy()

    is_complete = seen_masks == required_mask
    if is_complete.all():
        state.remove()
    else:
        pending_idx = np.flatnonzero((seen_masks != 0) & ~is_complete)
        state_arrays = (
            cells.real,
            cells.imag,
            is_complete.reshape(-1, n_days) @ day_bits,
            pending_idx,
            seen_masks[pending_idx],
        )
        state.update(
            (
                *(values.tolist() for values in state_arrays),
                hours[pending_idx].tobytes(),
            )
        )

    if len(output_idx := np.setdiff1d(np.flatnonzero(is_complete), emitted_idx)):
        coords = cells[output_idx // n_days]
        values = hours[output_idx]
        columns = {
            name: key_fields[name] for name in (*VARIABLE_KEYS, "hourly_statistic")
        } | {"hours": list(values)}
        columns["with_data"] = ~np.isnan(values) @ (1 << np.arange(len(_SLOT_COLUMNS)))
        yield pd.DataFrame(
            columns
            | {
                "day": key_fields["month"] + output_idx % n_days,
                "lat": coords.real,
                "lon": coords.imag,
            }
        )
