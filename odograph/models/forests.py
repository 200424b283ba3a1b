"""Deterministic random forest models that can be saved and loaded."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOWN_MODES = ("walk", "bike", "bus", "car", "taxi", "subway", "train", "airplane")
REST = "rest"
ACTIVITIES = (*KNOWN_MODES, REST)
TEST_USER_SUFFIXES = ("1", "4", "7")

_FOREST_PARAMS = {
    "labelCol": "target",
    "numTrees": 24,
    "maxDepth": 8,
    "minInstancesPerNode": 3,
    "seed": 7,
}
_MIN_PARTITIONS = 8
_EXAMPLES_PER_PARTITION = 250_000


def is_test_user() -> Column:
    """Return whether the user is in the test set. Splitting by user ensures accuracy is measured on unseen users."""
    return F.substring("user_id", -1, 1).isin(*TEST_USER_SUFFIXES)


def mode_index(label_col: str) -> Column:
    """Return the index of a label in ``KNOWN_MODES``, or -1 if absent."""
    return F.array_position(F.lit(list(KNOWN_MODES)), F.col(label_col)) - 1


def activity_index(label_col: str) -> Column:
    """Return the index of a label in ``ACTIVITIES``, or -1 if absent. Matches ``mode_index`` for transport modes."""
    return F.array_position(F.lit(list(ACTIVITIES)), F.col(label_col)) - 1


def activity_label(index: Column) -> Column:
    """Return the label for an activity index; the inverse of ``activity_index``."""
    return F.get(F.lit(list(ACTIVITIES)), index.cast("int"))


def repartition_deterministically(
    examples: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort ``row_count`` rows by ``key_cols``, regardless of their original layout.

    Spark ML draws random numbers per partition and row, so a seed alone doesn't make training reproducible.
    """
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(row_count / _EXAMPLES_PER_PARTITION)
    )
    return examples.repartition(num_partitions, *key_cols).sortWithinPartitions(
        *key_cols
    )


@dataclass(frozen=True)
class Forest:
    """Wraps a fitted pipeline. If the training set was empty, the pipeline is ``None`` and predictions are null."""

    pipeline: PipelineModel | None

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory. Does nothing if there is no fitted pipeline."""
        if self.pipeline is not None:
            self.pipeline.save(path)

    @classmethod
    def _fit(
        cls,
        estimator: Predictor,
        examples: DataFrame,
        key_cols: Sequence[str],
        feature_cols: Sequence[str],
    ) -> Self:
        row_count = examples.count()
        if row_count == 0:
            return cls(None)
        train_df = repartition_deterministically(
            examples.withColumns(_prepare_features(feature_cols)), row_count, key_cols
        ).select(*feature_cols, "target")
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        try:
            return cls(Pipeline(stages=[assembler, estimator]).fit(train_df.persist()))
        finally:
            train_df.unpersist()

    def _score(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(
            df.withColumns(_prepare_features(self.pipeline.stages[0].getInputCols()))
        )


class ModeClassifier(Forest):
    """Random forest classifier for the ``ACTIVITIES`` present in its training data."""

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        key_cols: Sequence[str],
        feature_cols: Sequence[str],
        label_col: str,
    ) -> Self:
        """Fit a model of ``label_col`` on ``feature_cols``. ``key_cols`` only determine partitioning and row order."""
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(ACTIVITIES)}}
        target = (
            activity_index(label_col)
            .cast("double")
            .alias("target", metadata=label_metadata)
        )
        return cls._fit(
            RandomForestClassifier(**_FOREST_PARAMS),
            examples.select("*", target),
            key_cols,
            feature_cols,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and ``chances``, the probability of each activity."""
        if self.pipeline is None:
            return df.selectExpr(
                "*",
                "string(NULL) AS predicted_label",
                "cast(NULL AS array<double>) AS chances",
            )
        output_cols = {
            "predicted_label": activity_label(F.col("prediction")),
            "chances": vector_to_array("probability"),
        }
        return (
            self._score(df).withColumns(output_cols).select(*df.columns, *output_cols)
        )


class ForestRegressor(Forest):
    """Random forest regressor for targets of moderate magnitude, such as log-transformed values."""

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        key_cols: Sequence[str],
        feature_cols: Sequence[str],
        target: Column,
    ) -> Self:
        """Fit a model of ``target`` on ``feature_cols``. ``key_cols`` only determine partitioning and row order."""
        # Quantize to multiples of a power of two so that floating-point sums are exact in any partition order.
        quantized = examples.withColumn("target", F.round(target * 256) / 256)
        return cls._fit(
            RandomForestRegressor(featureSubsetStrategy="0.7", **_FOREST_PARAMS),
            quantized,
            key_cols,
            feature_cols,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        if self.pipeline is None:
            return df.selectExpr("*", "double(NULL) AS prediction")
        return self._score(df).select(*df.columns, "prediction")


def _prepare_features(feature_cols: Sequence[str]) -> dict[str, Column]:
    """Fill null features with -1 and cast to single precision, which masks rounding noise from summation order."""
    return {name: F.expr(f"coalesce(float({name}), -1F)") for name in feature_cols}
