"""Approximate top-k grid cells by point count over an unbounded stream, using bounded state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odograph.functions import alias_columns
from odograph.functions.geo import position
from odograph.functions.grid import CELL, cell
from odograph.sources.cleaning import clean_points
from odograph.streaming.job import StreamJob

_SUMMARY_SCHEMA = (
    "cell_y int, cell_x int, counter long, discount long, total_points long"
)


class BusiestCells(StreamJob):
    """Track heavy hitters with a mergeable Misra-Gries summary (Agarwal et al., 2012).

    Each batch's exact counts are added to the summary. The top ``counters`` entries are retained and decremented by
    the next largest count. Estimates add back the cumulative decrement (``discount``), so they never undercount, and
    they overcount by at most ``total_points / counters``.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        listed: int = 50,
        counters: int = 10_000,
    ):
        super().__init__(spark, job_dir)
        self.listed = listed
        self.counters = counters
        self.summary = self._table("summary", _SUMMARY_SCHEMA)

    def transform(self, points: DataFrame) -> DataFrame:
        return clean_points(points).select(*alias_columns(cell(position())))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_summary = self.summary.read()
        total_decrement, total_points = previous_summary.select(
            "discount", "total_points"
        ).first() or (0, 0)
        combined_df = batch_df.withColumn("counter", F.lit(1)).union(
            previous_summary.select(*CELL, "counter")
        )
        top_counters = _get_top_counters(
            combined_df.groupBy(*CELL).agg(F.sum("counter").alias("counter")),
            self.counters + 1,
        )

        is_retained = F.col("rank_no") <= self.counters
        decrement = F.max(F.when(is_retained, 0).otherwise(F.col("counter"))).over(
            Window.partitionBy()
        )
        updated_summary = top_counters.withColumns(
            {
                "counter": F.col("counter") - decrement,
                "discount": decrement + total_decrement,
                "total_points": F.lit(total_points + batch_df.count()),
            }
        )
        self.summary.replace(batch_id, updated_summary.where(is_retained))

    def result(self) -> DataFrame:
        top_cells = _get_top_counters(self.summary.read(), self.listed)
        return top_cells.selectExpr(
            "rank_no", *CELL, "counter + discount AS approx_points", "total_points"
        )


def _get_top_counters(counters: DataFrame, limit: int) -> DataFrame:
    """Return the largest counters with their ``rank_no``. Windows over the result process at most ``limit`` rows."""
    sort_cols = (F.desc("counter"), *CELL)
    return (
        counters.orderBy(*sort_cols)
        .limit(limit)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*sort_cols)))
    )
