"""Export trips as GeoJSON LineString features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.trips.labelling import TRIP, Trips
from odograph.trips.segments import trip_vertices

_VERTICES_PER_CHUNK = 10_000
_PROPERTIES_SCHEMA = "properties struct<label_id: long, user_id: string, label: string>"


def serialize_trip_features(trips: Trips) -> DataFrame:
    """Serialize each trip with at least two vertices as a GeoJSON Feature.

    The format requires each feature on one line. Coordinates are sorted and serialized in chunks, so the task that
    builds that line only has to concatenate the chunks.
    """

    def collect_sorted(order_col: str, value: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct(order_col, value.alias("value"))))[
            "value"
        ]

    vertex = F.concat(F.lit("["), "longitude", F.lit(","), "latitude", F.lit("]"))
    chunks = (
        trip_vertices(trips)
        .rows()
        .groupBy(
            *TRIP, F.floor(F.col("vertex_no") / _VERTICES_PER_CHUNK).alias("chunk_no")
        )
        .agg(
            F.count("*").alias("vertices"),
            F.array_join(collect_sorted("vertex_no", vertex), ",").alias("text"),
        )
    )
    lines = chunks.groupBy(*TRIP).agg(
        F.sum("vertices").alias("vertices"),
        F.array_join(collect_sorted("chunk_no", F.col("text")), ",").alias("text"),
    )
    feature = F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(F.struct("label_id", "user_id", "label")),
        F.lit(',"geometry":{"type":"LineString","coordinates":['),
        "text",
        F.lit("]}}"),
    )
    return lines.where("vertices >= 2").select(feature.alias("geojson"))


def export_trip_lines(trips: Trips, path: str) -> None:
    """Write the trip features to a new directory as newline-delimited GeoJSON."""
    serialize_trip_features(trips).write.text(path)


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read exported features with their properties and vertex counts."""
    coordinates = F.substring_index("geojson", ":", -1)
    vertex_count = (
        F.octet_length(coordinates)
        - F.octet_length(F.replace(coordinates, F.lit("[")))
        - 1
    )
    features = (
        spark.read.text(path)
        .toDF("geojson")
        .withColumn("feature", F.from_json("geojson", _PROPERTIES_SCHEMA))
    )
    return features.select(
        "feature.properties.*", vertex_count.cast("long").alias("vertices"), "geojson"
    )
