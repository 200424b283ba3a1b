"""Split historical data into batches to replay it into a table or stream in arrival order."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 3

_QUANTILE_ACCURACY = 100


def batch_no(
    df: DataFrame, arrival: Column, num_batches: int = DEFAULT_BATCHES
) -> Column:
    """Return a zero-based batch number that splits ``df`` into roughly equal batches by the numeric ``arrival``."""
    quantiles = [i / num_batches for i in range(num_batches)]
    boundaries = (
        df.agg(F.percentile_approx(arrival, quantiles, _QUANTILE_ACCURACY)).first()[0]
        or []
    )
    return reduce(
        add, ((arrival > boundary).cast("int") for boundary in boundaries[1:]), F.lit(0)
    )


def split_into_batches(
    df: DataFrame, arrival: Column, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` DataFrames in arrival order."""
    batch_number = batch_no(df, arrival, num_batches)
    return [df.where(batch_number == i) for i in range(num_batches)]
