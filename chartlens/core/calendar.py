"""Date sets that support lookbacks and as-of lookups without range joins."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _to_sql_date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in days)


class Calendar:
    """A sorted set of distinct dates.

    A table gains only one date per day regardless of its size, so its dates can be inlined in the query plan as
    literals. This enables partition pruning, and the same plan handles a single day or a multi-year backfill.
    """

    def __init__(self, days: Iterable[date]) -> None:
        self._days = sorted(set(days))

    @classmethod
    def of(cls, df: DataFrame, date_col: str = "snapshot_date") -> Calendar:
        """Build a calendar from the distinct non-null dates in ``date_col``."""
        return cls(
            row[0]
            for row in df.select(date_col).distinct().collect()
            if row[0] is not None
        )

    def __iter__(self) -> Iterator[date]:
        return iter(self._days)

    def __len__(self) -> int:
        return len(self._days)

    @property
    def first(self) -> Column:
        """The earliest date as a literal column, or null if the calendar is empty."""
        return F.lit(min(self._days, default=None)).cast("date")

    @property
    def last(self) -> Column:
        """The latest date as a literal column, or null if the calendar is empty."""
        return F.lit(max(self._days, default=None)).cast("date")

    def newest(self, count: int = 1, *, before: date | None = None) -> Calendar:
        """Return the latest ``count`` dates, optionally among those strictly earlier than ``before``."""
        return Calendar(
            [day for day in reversed(self._days) if before is None or day < before][
                :count
            ]
        )

    def contains(self, date_col: str = "snapshot_date") -> Column:
        """Return a predicate that checks whether ``date_col`` is in the calendar."""
        return (
            F.expr(f"{date_col} IN ({_to_sql_date_literals(self._days)})")
            if self._days
            else F.lit(False)
        )

    def repeat(self, df: DataFrame, output_col: str = "as_of") -> DataFrame:
        """Explode each row into one row per calendar date."""
        return df.withColumn(
            output_col,
            F.explode(
                F.expr(
                    f"CAST(array({_to_sql_date_literals(self._days)}) AS array<date>)"
                )
            ),
        )

    def spread(
        self, df: DataFrame, start_col: str, end_col: str, output_col: str = "as_of"
    ) -> DataFrame:
        """Explode each row into one row per calendar date in its inclusive range. A null bound is open-ended."""
        start = F.greatest(start_col, self.first)
        end = F.least(end_col, self.last)
        return (
            df.filter(start <= end)
            .withColumn(output_col, F.explode(F.sequence(start, end)))
            .filter(self.contains(output_col))
        )

    def in_force(self, snapshot_dates: Calendar) -> Calendar:
        """Return the snapshot dates that are the latest on or before at least one calendar date."""
        return Calendar(self._served_by(snapshot_dates))

    def carry_forward(self, df: DataFrame, snapshot_dates: Calendar) -> DataFrame:
        """Forward-fill snapshots: each calendar date (``as_of``) gets the latest snapshot on or before it."""
        days_by_snapshot = self._served_by(snapshot_dates)
        map_entries = ", ".join(
            f"{_to_sql_date_literals([snapshot])}, array({_to_sql_date_literals(days)})"
            for snapshot, days in days_by_snapshot.items()
        )
        return df.withColumn(
            "as_of",
            F.expr(
                f"explode(CAST(map({map_entries}) AS map<date, array<date>>)[snapshot_date])"
            ),
        )

    def _served_by(self, snapshot_dates: Calendar) -> dict[date, list[date]]:
        days_by_snapshot: dict[date, list[date]] = {}
        for day in self._days:
            if index := bisect_right(snapshot_dates._days, day):
                days_by_snapshot.setdefault(snapshot_dates._days[index - 1], []).append(
                    day
                )
        return days_by_snapshot
