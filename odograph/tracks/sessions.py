"""Gap-based sessionization of each user's points. Sessions approximate trips when there are no diary labels.

Points in a tumbling window as long as the session gap always belong to the same session. Each window is therefore
pre-aggregated into one *span*, leaving at most 72 spans per user and day to assign to sessions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from odograph.functions import is_not_true
from odograph.functions.clock import MINUTE, period_index, seconds_between
from odograph.functions.geo import COORDINATES, Position, great_circle_km, position
from odograph.sources.cleaning import FIX_COLUMNS
from odograph.tracks.fixes import USER_DAY_KEY, build_fix_series

SESSION_GAP_S = 20 * MINUTE
SESSION_COLUMNS = ("user_id", "session_no", "first_at", "last_at", "fixes", "path_km")


def sessionize(points: DataFrame) -> DataFrame:
    """Return one row of ``SESSION_COLUMNS`` per session, numbered per user in time order."""
    return sessionize_with_endpoints(points).select(*SESSION_COLUMNS)


def sessionize_with_endpoints(points: DataFrame) -> DataFrame:
    """Return ``SESSION_COLUMNS`` plus each session's ``origin_`` and ``destination_`` coordinates."""
    fixes = (
        build_fix_series(points, USER_DAY_KEY)
        .with_neighbours(FIX_COLUMNS, previous=-1, next=1)
        .rows()
    )
    previous_in_session = (
        seconds_between("previous_recorded_at", "recorded_at") <= SESSION_GAP_S
    )
    next_in_session = (
        seconds_between("recorded_at", "next_recorded_at") <= SESSION_GAP_S
    )
    # These columns are null except at session and day boundaries.
    endpoint_columns = {
        f"{endpoint}_{name}": F.when(is_not_true(is_interior), F.col(name))
        for endpoint, is_interior in (
            ("origin", previous_in_session),
            ("destination", next_in_session),
        )
        for name in COORDINATES
    }
    spans = aggregate_spans(
        fixes,
        F.count("*").alias("fixes"),
        F.sum(
            F.when(
                next_in_session, great_circle_km(position(), position("next_"))
            ).otherwise(0.0)
        ).alias("path_km"),
        *(F.max(column).alias(name) for name, column in endpoint_columns.items()),
    )
    return merge_spans(
        _add_cross_midnight_steps(spans),
        *(F.sum(name).alias(name) for name in ("fixes", "path_km")),
        *(
            F.min_by(f"origin_{name}", "first_at").alias(f"origin_{name}")
            for name in COORDINATES
        ),
        *(
            F.max_by(f"destination_{name}", "last_at").alias(f"destination_{name}")
            for name in COORDINATES
        ),
    )


def aggregate_spans(points: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate points into single-session spans with ``user_id``, ``first_at``, ``last_at`` and ``aggregates``."""
    by_period = points.groupBy(
        "user_id", period_index("recorded_at", SESSION_GAP_S).alias("period")
    )
    spans = by_period.agg(
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
        *aggregates,
    )
    return spans.drop("period")


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge spans, which may overlap, into numbered sessions."""
    window = _span_window()
    previous_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens",
        F.when(
            seconds_between(previous_max_end, "first_at") <= SESSION_GAP_S, 0
        ).otherwise(1),
    )
    by_session = flagged_spans.withColumn(
        "session_no", F.sum("opens").over(window)
    ).groupBy("user_id", "session_no")
    return by_session.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *aggregates,
    )


def _add_cross_midnight_steps(spans: DataFrame) -> DataFrame:
    """Add the distance across midnight to each day's last span, since neighbouring fixes are only found within a day."""
    next_in_session = (
        seconds_between("last_at", F.lead("first_at").over(_span_window()))
        <= SESSION_GAP_S
    )
    next_origin = Position(
        *(F.lead(coordinate).over(_span_window()) for coordinate in position("origin_"))
    )
    step_km = F.when(
        next_in_session, great_circle_km(position("destination_"), next_origin)
    )
    return spans.withColumn("path_km", F.col("path_km") + F.zeroifnull(step_km))


def _span_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("first_at", "last_at")
