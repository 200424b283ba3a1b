"""Running small NumPy functions (*kernels*) inside tasks, for recurrences that window functions cannot express.

Spark partitions and sorts the rows. A kernel holds its groups in memory, so callers must bound the group size.
Keys must not be null.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import odograph

# Serialize kernels by value with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(odograph)

Arrays = dict[str, np.ndarray]

ROW_NO = "row_no"

_ROWS_PER_CALL = 30_000


def apply_to_batches(
    df: DataFrame, kernel: Callable[[Arrays], Arrays], schema: str, at_least: int = 1
) -> DataFrame:
    """Apply ``kernel`` to the rows in their existing order and return its ``schema`` columns.

    Each call receives enough whole Arrow batches to reach ``at_least`` rows, or the rest of the partition.
    """
    result_schema = _build_result_schema(df, (), schema)
    arrow_schema = to_arrow_schema(result_schema)

    def run_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, at_least):
            yield pa.record_batch(
                kernel(_to_numpy_arrays(table, ())), schema=arrow_schema
            )

    return df.mapInArrow(run_kernel, result_schema)


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Callable[[Arrays], Arrays],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group, sorted by ``order_by``, and return the keys and its ``schema`` columns."""
    result_schema = _build_result_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(result_schema)

    def run_kernel(group: pa.Table) -> pa.Table:
        result = kernel(
            _to_numpy_arrays(
                group.sort_by([(name, "ascending") for name in order_by]), keys
            )
        )
        row_count = len(next(iter(result.values())))
        return pa.table(
            {key: pa.repeat(group[key][0], row_count) for key in keys} | result,
            schema=arrow_schema,
        )

    return df.groupBy(*keys).applyInArrow(run_kernel, result_schema)


def apply_to_many_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Callable[[Arrays], tuple[np.ndarray, Arrays]],
    schema: str,
) -> DataFrame:
    """Like ``apply_to_groups``, but batches groups so small that per-call overhead would dominate.

    The kernel receives several complete groups, concatenated, with ``ROW_NO`` starting at 1 in each. It returns the
    indices of the input rows that supply the output keys, and the result arrays.
    """
    result_schema = _build_result_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(result_schema)

    def run_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _rebatch_by_group(batches):
            source_indices, result = kernel(_to_numpy_arrays(groups, keys))
            key_columns = {key: groups[key].take(source_indices) for key in keys}
            yield from pa.table(key_columns | result, schema=arrow_schema).to_batches()

    numbered = df.withColumn(
        ROW_NO, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered.sortWithinPartitions(*keys, *order_by).mapInArrow(
        run_kernel, result_schema
    )


def seconds(timestamps: np.ndarray) -> np.ndarray:
    """Convert timestamps to whole seconds since the Unix epoch."""
    return timestamps.astype("datetime64[s]").astype(np.int64)


def unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Convert positions to x, y, z rows on the unit sphere, where chord length increases with great-circle distance."""
    latitude = np.radians(latitude)
    longitude = np.radians(longitude)
    cos_latitude = np.cos(latitude)
    return np.column_stack(
        [
            cos_latitude * np.cos(longitude),
            cos_latitude * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def squared_chords(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances between ``unit_vectors``."""
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


def _build_result_schema(df: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    ).toNullable()


def _to_numpy_arrays(table: pa.Table, keys: Sequence[str]) -> Arrays:
    return {
        name: table[name].to_numpy() for name in table.column_names if name not in keys
    }


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], at_least: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= at_least:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch the input into tables of about ``_ROWS_PER_CALL`` rows, splitting only at group boundaries."""
    buffer, row_count = [], 0
    for batch in batches:
        group_starts = np.flatnonzero(batch[ROW_NO].to_numpy() == 1)
        if row_count >= _ROWS_PER_CALL and group_starts.size:
            yield pa.Table.from_batches([*buffer, batch.slice(0, group_starts[0])])
            buffer = [batch.slice(group_starts[0])]
            row_count = len(batch) - group_starts[0]
        else:
            buffer.append(batch)
            row_count += len(batch)
    if row_count:
        yield pa.Table.from_batches(buffer)
