"""Parsers for an archive's two text formats and the keys encoded in its file paths.

* ``USER/Trajectory/NAME.plt``: a preamble, then one comma-separated fix per line.
* ``USER/labels.txt``: a header, then one tab-separated diary entry per line.

Parsing never fails: malformed fields become null. The readers use the parsed columns to drop invalid lines, and
the quarantine uses them to assign rejection reasons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.operators.columns import with_columns_no_pushdown

# File names and layouts. Field indices are zero-based.
TRACK_SUFFIX = ".plt"
TRACK_PREAMBLE_LINES = 6
TRACK_FIELDS = 7
LATITUDE_FIELD = 0
LONGITUDE_FIELD = 1
DATE_FIELD = 5
TIME_FIELD = 6
DIARY_NAME = "labels.txt"
DIARY_FIELDS = 3
START_FIELD, END_FIELD, MODE_FIELD = 0, 1, 2

# Path suffix patterns, matched after normalizing backslashes to forward slashes.
_TRACK_USER_PATTERN = r"(?:^|/)([0-9]+)/Trajectory/[0-9]+\.plt\z"
_TRAJECTORY_ID_PATTERN = r"/Trajectory/([0-9]+)\.plt\z"
_DIARY_USER_PATTERN = r"(?:^|/)([0-9]+)/labels\.txt\z"

_NUMBER_PATTERN = (
    r"^\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)


def extract_track_user() -> Column:
    """Extract the user id from a track file's ``file_path``; empty for any other path."""
    return _extract_path_key(_TRACK_USER_PATTERN)


def extract_trajectory_id() -> Column:
    """Extract the trajectory id from ``file_path``, even outside a user directory; empty if there is none."""
    return _extract_path_key(_TRAJECTORY_ID_PATTERN)


def extract_diary_user() -> Column:
    """Extract the user id from a diary's ``file_path``; empty for any other path."""
    return _extract_path_key(_DIARY_USER_PATTERN)


def extract_path_keys() -> dict[str, Column]:
    """Derive ``file_kind``, ``user_id`` and ``trajectory_id`` from any ``file_path``."""
    track_user = extract_track_user()
    diary_user = extract_diary_user()
    return {
        "file_kind": F.when(track_user != "", "track")
        .when(diary_user != "", "labels")
        .otherwise("other"),
        "user_id": F.concat(track_user, diary_user),
        "trajectory_id": extract_trajectory_id(),
    }


def parse_track_lines(lines: DataFrame) -> DataFrame:
    """Add ``field_count``, ``recorded_at``, ``latitude`` and ``longitude``. Other fields are ignored."""
    raw_fields = lines.withColumn("fields", _split_fields(",")).withColumns(
        {
            "recorded_at": F.concat(
                _get_field(DATE_FIELD), F.lit(" "), _get_field(TIME_FIELD)
            ),
            "latitude": _get_field(LATITUDE_FIELD),
            "longitude": _get_field(LONGITUDE_FIELD),
        }
    )
    parsed = with_columns_no_pushdown(
        raw_fields,
        field_count=F.size("fields"),
        recorded_at=_parse_timestamp("recorded_at", date_mark="-"),
        latitude=_parse_number("latitude"),
        longitude=_parse_number("longitude"),
    )
    return parsed.drop("fields")


def parse_diary_lines(lines: DataFrame) -> DataFrame:
    """Add ``field_count``, ``start_time``, ``end_time`` and ``label``."""
    raw_fields = lines.withColumn("fields", _split_fields("\t")).withColumns(
        {
            "start_time": _get_field(START_FIELD),
            "end_time": _get_field(END_FIELD),
            "label": _get_field(MODE_FIELD),
        }
    )
    parsed = with_columns_no_pushdown(
        raw_fields,
        field_count=F.size("fields"),
        start_time=_parse_timestamp("start_time", date_mark="/"),
        end_time=_parse_timestamp("end_time", date_mark="/"),
        label=F.col("label"),
    )
    return parsed.drop("fields")


def _extract_path_key(pattern: str) -> Column:
    path_suffix = F.substring_index(
        F.replace(F.col("file_path"), F.lit("\\"), F.lit("/")), "/", -3
    )
    return F.regexp_extract(path_suffix, pattern, 1)


def _split_fields(separator: str) -> Column:
    """Split ``line_text`` into CSV fields, retaining quotes. Only lines with a quote use the slower regex."""
    line = F.col("line_text")
    field_pattern = f'("(?:[^"]++|"")*+"|[^{separator}]*+){separator}'
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, separator))


def _get_field(index: int) -> Column:
    """Return the unquoted value of ``fields[index]``, or null if the line has too few fields."""
    raw = F.get("fields", index)
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw.like('"%"'), unquoted).otherwise(raw)


def _parse_number(column: str) -> Column:
    """Parse a decimal number. A cast alone would also accept words like 'NaN', type suffixes and hexadecimal."""
    return F.when(
        F.col(column).rlike(_NUMBER_PATTERN), F.col(column).try_cast("double")
    )


def _parse_timestamp(column: str, date_mark: str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` with ``date_mark`` as the date separator; null if invalid."""
    text = F.col(column)
    pattern = rf"^(?!0000)\d{{4}}{date_mark}\d\d{date_mark}\d\d \d\d:\d\d:\d\d\z"
    iso_text = (
        text if date_mark == "-" else F.replace(text, F.lit(date_mark), F.lit("-"))
    )
    return F.when(text.rlike(pattern), iso_text.try_cast("timestamp_ntz"))
