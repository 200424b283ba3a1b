"""Predict the destination of a session that has just started, based on the user's own history.

The model stores each user's most frequent destination per context, such as leaving a given cell on a weekday morning.
Specific contexts are predictive but sparse, while general ones always apply, so every context that matches a new
session votes for its destination, weighted by how reliably it has led there.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import is_weekend
from odograph.functions.geo import position
from odograph.functions.grid import cell_name
from odograph.storage.scratch import materialize

TEST_SHARE_DIVISOR = 5

_CONTEXT_COLUMNS = ("origin", "is_weekend", "part_of_day")
_CONTEXT_LEVELS = (
    _CONTEXT_COLUMNS,
    ("origin", "is_weekend"),
    ("origin",),
    ("part_of_day",),
    (),
)


def fit_destination_model(sessions: DataFrame) -> DataFrame:
    """Return the top destination (``favourite``) per user and ``situation``, with its ``weight`` in thousandths."""
    counts = (
        _explode_contexts(sessions)
        .groupBy("user_id", "situation", "destination")
        .count()
    )
    return counts.groupBy("user_id", "situation").agg(
        F.expr("min(struct(-count, destination)).destination AS favourite"),
        F.expr("1000 * max(count) DIV (sum(count) + 1) AS weight"),
    )


def predict_destinations(model: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return ``predicted_destination`` per ``user_id`` and ``session_no``, using only ``first_at`` and ``origin``."""
    votes = _explode_contexts(sessions).join(model, ["user_id", "situation"])
    vote_totals = votes.groupBy("user_id", "session_no", "favourite").agg(
        F.sum("weight").alias("weight")
    )
    top_destination = F.expr(
        "min(struct(-weight, favourite)).favourite AS predicted_destination"
    )
    return vote_totals.groupBy("user_id", "session_no").agg(top_destination)


def next_destination(sessions: DataFrame) -> DataFrame:
    """Train on each user's earlier sessions from ``sessionize_with_endpoints`` and predict the last fifth."""
    session_count = F.count("*").over(Window.partitionBy("user_id"))
    examples = materialize(
        sessions.select(
            "user_id",
            "session_no",
            "first_at",
            cell_name(position("origin_")).alias("origin"),
            cell_name(position("destination_")).alias("destination"),
            (
                F.col("session_no")
                > session_count - F.floor(session_count / TEST_SHARE_DIVISOR)
            ).alias("is_test"),
        )
    )
    model = fit_destination_model(examples.where("NOT is_test"))
    predictions = predict_destinations(
        model, examples.where("is_test").drop("destination")
    )
    return examples.join(predictions, ["user_id", "session_no"], "left").drop(
        "first_at"
    )


def _explode_contexts(sessions: DataFrame) -> DataFrame:
    """Explode each session into one row per context level. The ``situation`` key uses '*' for ignored columns."""
    hour = F.hour("first_at")
    part_of_day = (
        F.when(hour < 11, "morning").when(hour < 15, "midday").otherwise("evening")
    )
    session_features = sessions.withColumns(
        {"is_weekend": is_weekend("first_at"), "part_of_day": part_of_day}
    )
    context_keys = (
        F.concat_ws(
            " ",
            *(
                F.col(name).cast("string") if name in level_cols else F.lit("*")
                for name in _CONTEXT_COLUMNS
            )
        )
        for level_cols in _CONTEXT_LEVELS
    )
    return session_features.withColumn("situation", F.explode(F.array(*context_keys)))
