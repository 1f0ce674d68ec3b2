"""Refresh runs and clocks. All timestamps are naive ``datetime`` values in UTC."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerlake.functions.times import time_literal

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time as a naive ``datetime``."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single refresh of the warehouse.

    Its input is the bronze rows loaded before ``loaded_before``, or all rows if that is ``None``.
    Every write is tagged with its `label`, so restarting the same run resumes it.
    """

    time: datetime
    loaded_before: datetime | None = None
    name: str | None = None

    @property
    def label(self) -> str:
        return self.name or f"run-{self.time:%Y%m%dT%H%M%S%f}"

    def sees(self) -> Column:
        """Return a predicate that matches the bronze rows in this run's input."""
        if self.loaded_before is None:
            return F.lit(True)
        return F.col("loaded_at") < time_literal(self.loaded_before)


def first_seen_at(runs: Sequence[Run]) -> Column:
    """Return the timestamp of the first run whose input includes a bronze row, or null if none."""
    return F.coalesce(*[F.when(run.sees(), time_literal(run.time)) for run in runs])


def build_runs(*times: datetime) -> tuple[Run, ...]:
    """Build runs at ``times``. Each reads rows loaded before it, except the last, which reads all."""
    *earlier_times, last_time = sorted(times)
    return (*[Run(time, loaded_before=time) for time in earlier_times], Run(last_time))


# Jobs default to a fixed clock and schedule so that their output is deterministic.
DEFAULT_TIME = datetime(2025, 5, 1)
DEFAULT_RUNS = build_runs(datetime(2025, 2, 1), datetime(2025, 3, 1), DEFAULT_TIME)
