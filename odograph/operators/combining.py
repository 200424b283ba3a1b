"""Map-side combining of rows within Arrow batches, before the shuffle.

Streaming joins and deduplication have no map-side step, so every input row adds state store overhead. These
functions are stateless, so they can run upstream of those operators in a streaming query. Keys must not be null.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema


def collect_consecutive_rows(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Merge consecutive rows with equal ``keys``, collecting their other columns into the array ``output_column``.

    Unlike ``collect_list``, this needs no shuffle or state, and the Arrow batch size bounds the array length. A key
    may appear in several output rows.
    """
    nested = df.select(
        *keys,
        F.struct(*(column for column in df.columns if column not in keys)).alias(
            output_column
        )
    )
    result_schema = nested.withColumn(
        output_column, F.array(output_column)
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(result_schema)

    def collect_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = np.any(
                [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys], axis=0
            )
            offsets = np.flatnonzero(np.r_[True, key_changed, True])
            runs = pa.ListArray.from_arrays(offsets, batch[output_column])
            yield pa.record_batch(
                [*(batch[key].take(offsets[:-1]) for key in keys), runs],
                schema=arrow_schema,
            )

    return nested.mapInArrow(collect_runs, result_schema)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch. Duplicates across batches are kept."""

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())
