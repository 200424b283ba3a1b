"""Point-in-polygon joins between positions and zones, using ray casting.

A position is inside a zone if an eastward ray from it crosses an odd number of edges. Only edges at the position's
latitude can be crossed, so zones are split into thin *strips* that each store their own few edges, and positions
are matched to strips with an equi-join. Large zones get coarser strips, which bounds the rows per zone.

Most of a strip is usually a single longitude range with no edges, called its *core*. The containment result is
constant across the core, so it is computed once per strip instead of once per position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.geo import COORDINATES, Position, is_valid_position, position
from odograph.operators.skew import with_join_hint
from odograph.storage.scratch import materialize_with_metrics

# Strips per degree of latitude. A zone uses the finest scale at which it spans at most _STRIP_SPAN strips.
_SCALES = (1024, 64, 4)
_STRIP_SPAN = 512
_STRIP_ASPECT_RATIO = 64

# Padding on both sides of an edge, so that rounding cannot leave a gap between two edges that share a vertex.
_TOLERANCE_DEGREES = 1e-9

_BYTES_PER_STRIP = 128
_BYTES_PER_EDGE = 96


def filter_valid_zones(zones: DataFrame) -> DataFrame:
    """Return the zones that have at least three vertices, all with valid coordinates."""
    vertices_valid = F.forall(
        "ring",
        lambda vertex: is_valid_position(
            Position(vertex["latitude"], vertex["longitude"])
        ),
    )
    return zones.where((F.size("ring") >= 3) & vertices_valid)


class ZoneIndex:
    """A spatial index of all valid zones' strips, materialized and measured once so it is broadcast only if small."""

    def __init__(self, zones: DataFrame):
        strips, metrics = materialize_with_metrics(
            _strips(filter_valid_zones(zones)),
            size_bytes=F.sum(_BYTES_PER_STRIP + _BYTES_PER_EDGE * F.size("_edges")),
            **{
                f"scale_{scale}": F.count_if(F.col("_scale") == scale)
                for scale in _SCALES
            },
        )
        self._scales = [scale for scale in _SCALES if metrics[f"scale_{scale}"]]
        self._strips = with_join_hint(strips.drop("_scale"), metrics["size_bytes"])

    def locate(self, df: DataFrame) -> DataFrame:
        """Return one row, with ``zone_id``, per input row and zone containing its ``latitude`` and ``longitude``."""
        scaled = df.withColumn(
            "_scale", F.explode(F.lit(self._scales).cast("array<int>"))
        )
        keyed = scaled.withColumn(
            "_strip", _strip_key(_strip_y("latitude"), _strip_x("longitude"))
        )
        candidates = keyed.join(self._strips, "_strip").where(
            "_west <= longitude AND longitude <= _east"
        )
        in_core = F.expr("_core_west < longitude AND longitude < _core_east")
        is_inside = F.when(in_core, F.col("_core_is_inside")).otherwise(
            _has_odd_crossings(position())
        )
        return candidates.where(is_inside).select(*df.columns, "zone_id")


def _strips(zones: DataFrame) -> DataFrame:
    """Return one row per zone and ``_strip``, with its ``_edges``, their ``_west`` and ``_east`` bounds, and its core."""
    edges_by_strip = _explode_edges_to_strips(zones).groupBy(
        "zone_id", "_scale", "_strip_y"
    )
    strips = edges_by_strip.agg(
        F.min("west").alias("_west"),
        F.max("east").alias("_east"),
        F.collect_list("edge").alias("_edges"),
        F.collect_list(F.struct("west", "east")).alias("extents"),
    )
    midpoint = Position(
        F.expr("(_strip_y + 0.5D) / _scale"), F.expr("(_west + _east) / 2")
    )
    with_core = strips.withColumns(
        {
            "_core_west": F.array_max(
                F.filter(
                    "extents", lambda extent: extent["west"] <= midpoint.longitude
                )["east"]
            ),
            "_core_east": F.array_min(
                F.filter(
                    "extents", lambda extent: extent["east"] >= midpoint.longitude
                )["west"]
            ),
            "_core_is_inside": _has_odd_crossings(midpoint),
        }
    ).drop("extents")
    exploded = with_core.withColumn(
        "_strip_x", F.explode(F.sequence(_strip_x("_west"), _strip_x("_east")))
    )
    return exploded.withColumn(
        "_strip", _strip_key(F.col("_strip_y"), F.col("_strip_x"))
    ).drop("_strip_y", "_strip_x")


def _explode_edges_to_strips(zones: DataFrame) -> DataFrame:
    """Return one row per ``edge`` and latitude band it crosses, with its ``west`` and ``east`` bounds in that band."""

    def make_edge(a: Column, b: Column) -> Column:
        return F.struct(F.least(a, b).alias("south"), F.greatest(a, b).alias("north"))

    extent = F.greatest(
        *(
            F.array_max(f"ring.{name}") - F.array_min(f"ring.{name}")
            for name in COORDINATES
        )
    )
    candidate_scales = (
        F.when(extent * scale <= _STRIP_SPAN, scale) for scale in _SCALES[:-1]
    )
    next_vertices = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    strip_indices = F.sequence(
        _strip_y("edge.south.latitude"), _strip_y("edge.north.latitude")
    )
    edges = (
        zones.withColumn("_scale", F.coalesce(*candidate_scales, F.lit(_SCALES[-1])))
        .select(
            "zone_id",
            "_scale",
            F.explode(F.zip_with("ring", next_vertices, make_edge)).alias("edge"),
        )
        .withColumn("_strip_y", F.explode(strip_indices))
    )
    clipped = {
        "south": F.expr("greatest(edge.south.latitude, _strip_y / _scale)"),
        "north": F.expr("least(edge.north.latitude, (_strip_y + 1) / _scale)"),
    }
    longitudes = [
        F.coalesce(
            _crossing_longitude(F.col("edge"), clipped[end]), f"edge.{end}.longitude"
        )
        for end in clipped
    ]
    return edges.withColumns(
        {
            "west": F.least(*longitudes) - _TOLERANCE_DEGREES,
            "east": F.greatest(*longitudes) + _TOLERANCE_DEGREES,
        }
    )


def _has_odd_crossings(point: Position) -> Column:
    """Check whether an eastward ray from ``point`` crosses an odd number of the ``_edges``."""

    def is_crossed(edge: Column) -> Column:
        spans_latitude = (edge["south"]["latitude"] <= point.latitude) & (
            point.latitude < edge["north"]["latitude"]
        )
        return spans_latitude & (
            _crossing_longitude(edge, point.latitude) > point.longitude
        )

    return F.size(F.filter("_edges", is_crossed)) % 2 == 1


def _crossing_longitude(edge: Column, latitude: Column) -> Column:
    """Return the longitude at which an edge crosses a latitude, or null if the edge is horizontal."""
    south, north = (
        Position(edge[end]["latitude"], edge[end]["longitude"])
        for end in ("south", "north")
    )
    delta_lon = north.longitude - south.longitude
    delta_lat = north.latitude - south.latitude
    return south.longitude + F.try_divide(
        (latitude - south.latitude) * delta_lon, delta_lat
    )


def _strip_y(latitude: str) -> Column:
    return F.expr(f"floor({latitude} * _scale)")


def _strip_x(longitude: str) -> Column:
    return F.expr(f"floor({longitude} * _scale / {_STRIP_ASPECT_RATIO})")


def _strip_key(y: Column, x: Column) -> Column:
    """Pack the scale and both strip indices into one bigint, the fastest join key type."""
    return (F.col("_scale").cast("long") * 2**20 + y) * 2**20 + x
