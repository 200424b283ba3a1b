"""Helpers for running the reference SQL in DuckDB and comparing rows regardless of order."""

import contextlib
import io
import math
import re
from collections.abc import Iterable, Sequence
from itertools import repeat
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, Row

from odograph.definitions import load_sql
from odograph.sources.tables import SCHEMAS, table_path

# Math libraries differ in the last bit of a sine, and acos amplifies that error to 0.2 m over short distances.
ARC_COSINE_TOLERANCE_KM = 2e-4

# Matches columns derived from those distances. Coordinates and hours are unaffected.
_DISTANCE_DERIVED_COLUMN_PATTERN = re.compile(
    r"(km|kmh|distance_share|speed_ratio|total_before|total_after)$"
)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


class Result(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list[Row]


def collect_result(df: DataFrame) -> Result:
    return Result(df.dtypes, df.collect())


def run_reference_sql(name: str, data_dir: str) -> Result:
    """Run the reference query ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        relation = connection.sql(load_sql(name))
        spark_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type))
            for duckdb_type in relation.types
        ]
        row_factory = Row(*relation.columns)
        return Result(
            list(zip(relation.columns, spark_types)),
            [row_factory(*row) for row in relation.fetchall()],
        )


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float | Sequence[float] = 1e-8
) -> None:
    """Assert multiset equality of rows. Doubles may differ by their column's tolerance or a relative 1e-9."""
    tolerances = tolerance if isinstance(tolerance, Sequence) else repeat(tolerance)

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    def values_match(a, b, abs_tol: float) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)
        return a == b

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(values_match, a, e, tolerances))
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}, such as {mismatches[:1]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def assert_matches_reference_sql(result: Result, name: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the reference query ``name``."""
    expected = run_reference_sql(name, data_dir)
    assert (
        result.dtypes == expected.dtypes
    ), f"{result.dtypes} instead of {expected.dtypes}"
    distance_tolerance = ARC_COSINE_TOLERANCE_KM if "acos(" in load_sql(name) else 1e-8
    tolerances = [
        distance_tolerance if _DISTANCE_DERIVED_COLUMN_PATTERN.search(column) else 1e-8
        for column, _ in expected.dtypes
    ]
    assert_same_rows(result.rows, expected.rows, tolerances)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()
