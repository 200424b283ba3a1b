"""Read and write CSV directories, preserving strings exactly, including whitespace and quotes."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from odograph.limits import get_task_rows

_VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Readers strip a BOM at the start of a file. Setting it as the comment character forces quoting when it starts a row.
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CsvFolder:
    """A directory of CSV part files written by ``write_csv``."""

    path: str
    schema: StructType
    header: bool

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the CSV files back into a DataFrame."""
        # Without multiLine, the reader would skip whitespace-only rows.
        reader = spark.read.schema(self.schema).options(
            header=self.header, multiLine=True, lineSep="\n", **_VERBATIM_CSV_OPTIONS
        )
        # Override nullValue so quoted empty strings aren't read as null. Unquoted empty fields are still null.
        return reader.csv(self.path, nullValue=uuid.uuid4().hex)


def write_csv(df: DataFrame, path: str, header: bool = True) -> CsvFolder:
    """Write ``df`` as CSV part files, preserving row order. If ``path`` exists, fail without modifying it.

    Strings may contain newlines, so the files are not splittable. Each is capped at the row limit for one task.
    """
    writer = df.write.mode("errorifexists").option(
        "maxRecordsPerFile", get_task_rows(df.sparkSession)
    )
    writer.options(
        header=header, comment=_BYTE_ORDER_MARK, **_VERBATIM_CSV_OPTIONS
    ).csv(path)
    return CsvFolder(path, df.schema, header)
