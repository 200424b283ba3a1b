"""Column expressions for time, distance and grids, using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [col.alias(name) for name, col in columns.items()]


def is_not_true(condition: Column) -> Column:
    """Return whether a condition is false or null, matching the rows that filtering on it would drop."""
    return ~condition.eqNullSafe(True)
