"""Running NumPy over texts inside tasks, a small slice of an Arrow batch at a time.

Slices keep a kernel's temporary arrays in the processor's cache, and its memory at a multiple of the longest text.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import odograph

# Kernels travel inside their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(odograph)

Columns = Mapping[str, pa.Array | np.ndarray | list]

SLICE_BYTES = 2**16


def map_slices(
    rows: DataFrame,
    by: str,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """The rows that ``kernel`` makes of each slice, which has about ``size`` bytes in the column ``by``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch[by], size):
                yield pa.record_batch(dict(kernel(batch[part])), schema=arrow_schema)

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame, keys: list[str], kernel: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """The rows that ``kernel`` makes of each group. Callers pass only groups whose size they have bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.table(dict(kernel(group)), schema=arrow_schema)

    return rows.groupBy(*keys).applyInArrow(run, schema)


def map_cogroups(
    rows: DataFrame,
    others: DataFrame,
    keys: list[str],
    kernel: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, for a kernel that also takes the ``others`` with the group's keys."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table, other_group: pa.Table) -> pa.Table:
        return pa.table(dict(kernel(group, other_group)), schema=arrow_schema)

    return rows.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(run, schema)


def make_text_udf(
    kernel: Callable[..., pa.Array | np.ndarray | list], result_type: str
) -> Callable[..., Column]:
    """A column function from a kernel that gives one value per row. Its first argument is the text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(kernel(*(column[part] for column in columns)), arrow_type)
            for part in iter_slices(columns[0])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(run, result_type)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without nulls, and the bounds: value ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flat_bytes``, for a column of arrays of numbers."""
    return (
        pc.list_flatten(lists).to_numpy(),
        np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())],
    )


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes."""
    slice_no = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // size
    )
    starts = np.flatnonzero(np.diff(slice_no, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )
