"""Test data builders. All users, positions and files are synthetic, and times are offsets in seconds from ``START``."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from odograph.sources.tables import SCHEMAS, table_path
from odograph.trips.labelling import Trips

# A Friday.
START = datetime(2023, 3, 10)

# Length of one degree of arc on a great circle.
KM_PER_DEGREE = 111.19492664455873

# Two points so close that the cosine of their central angle rounds to more than 1.
UNDEFINED_STEP = ((77.680081, 119.197971), (77.680081, 119.197972))

TRACK_PREAMBLE = (
    "Logger export",
    "WGS 84",
    "Altitude in feet",
    "Reserved",
    "0,2,255,Track,0,0,2,8421376",
    "0",
)
DIARY_HEADER = "Start Time\tEnd Time\tTransportation Mode"


def at(offset_s: int | None) -> datetime | None:
    return None if offset_s is None else START + timedelta(seconds=offset_s)


def point(
    offset_s,
    latitude,
    longitude,
    user="010",
    trajectory="1",
    altitude_ft=100.0,
    delay_s=5,
) -> tuple:
    return (
        user,
        trajectory,
        at(offset_s),
        latitude,
        longitude,
        altitude_ft,
        at((offset_s or 0) + delay_s),
    )


def label(label_id, start, end, mode="walk", user="010", delay_s=60) -> tuple:
    return label_id, user, at(start), at(end), mode, at((start or 0) + delay_s)


def upsert(edit_id, label_id, edited, start, end, mode="walk", user="010") -> tuple:
    return edit_id, label_id, "upsert", user, at(start), at(end), mode, at(edited)


def delete(edit_id, label_id, edited, kind="delete") -> tuple:
    return edit_id, label_id, kind, None, None, None, None, at(edited)


def zone(zone_id, vertices, name="zone") -> tuple:
    return zone_id, name, "district", vertices


def box(south, west, north, east) -> list[tuple]:
    return [(south, west), (south, east), (north, east), (north, west)]


def stop(stop_id, latitude, longitude, kind="bus") -> tuple:
    return stop_id, "stop", kind, latitude, longitude


def track_line(offset_s, latitude, longitude) -> str:
    return f"{latitude},{longitude},0,100,44995.5,{at(offset_s):%Y-%m-%d,%H:%M:%S}"


def diary_line(start, end, mode) -> str:
    return f"{at(start):%Y/%m/%d %H:%M:%S}\t{at(end):%Y/%m/%d %H:%M:%S}\t{mode}"


def archive_file(path, lines, line_ending="\r\n", arrival=0) -> tuple:
    return path, at(arrival), "".join(line + line_ending for line in lines)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def trips(
    spark: SparkSession,
    points: Iterable[tuple],
    labels: Iterable[tuple],
    *point_columns: str,
) -> Trips:
    return Trips.of(
        make_df(spark, "gps_points", points),
        make_df(spark, "trip_labels", labels),
        *point_columns,
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def write_tree(root_dir: Path, files: Iterable[tuple]) -> str:
    for path, _, text in files:
        target = root_dir / path.replace("\\", "/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode())
    return str(root_dir)
