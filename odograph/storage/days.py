"""Track the days affected by a batch for partition pruning."""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AffectedDays:
    """The epoch days covered by any row of ``df``, from its ``first`` to its ``last`` date or timestamp column.

    Collects one row per distinct start day, so driver memory is bounded by the number of calendar days.
    """

    def __init__(
        self, df: DataFrame, first: str = "point_date", last: str = "point_date"
    ):
        spans = sorted(
            df.groupBy(_to_epoch_day(first)).agg(F.max(_to_epoch_day(last))).collect()
        )
        self._firsts = [day for day, _ in spans]
        self._reached = list(accumulate((day for _, day in spans), max))

    def __contains__(self, day: int) -> bool:
        num_started = bisect_right(self._firsts, day)
        return num_started > 0 and day <= self._reached[num_started - 1]

    def overlap(self, first: str = "point_date", last: str = "point_date") -> Column:
        """Build a predicate for rows that overlap the overall date range, so Spark can skip Parquet row groups."""
        if not self._firsts:
            return F.lit(False)
        min_date, max_date = (
            F.date_from_unix_date(F.lit(day))
            for day in (self._firsts[0], self._reached[-1])
        )
        return (F.col(first).cast("date") <= max_date) & (
            F.col(last).cast("date") >= min_date
        )


def _to_epoch_day(col_name: str) -> Column:
    return F.unix_date(F.col(col_name).cast("date"))
