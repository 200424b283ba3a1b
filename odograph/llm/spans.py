"""Column functions for text spans: arrays of ``struct<start, stop>`` holding zero-based, half-open intervals."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS_TYPE = "array<struct<start:int,stop:int>>"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating and reading ``value`` only once however many elements reference it."""
    return F.transform(F.array(value), func)[0]


def span(start: Column, stop: Column) -> Column:
    """Build a span struct."""
    return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def gathered() -> Column:
    """Aggregate the ``start`` and ``stop`` columns into an unordered array of spans."""
    return F.collect_list(span(F.col("start"), F.col("stop")))


def coalesce_empty(spans: Column) -> Column:
    """Replace null with an empty array of spans."""
    return F.coalesce(spans, F.array().cast(_SPANS_TYPE))


def merge_adjacent(spans: Column) -> Column:
    """Sort disjoint spans and merge adjacent ones."""
    return let(spans, lambda items: _from_boundaries(items["start"], items["stop"]))


def complement(spans: Column, length: Column) -> Column:
    """Return the maximal spans in ``[0, length)`` not covered by the disjoint ``spans``, in sorted order."""
    return let(
        coalesce_empty(spans),
        lambda items: _from_boundaries(
            F.array_append(items["stop"], 0), F.array_append(items["start"], length)
        ),
    )


def extend_and_merge(spans: Column, padding: int) -> Column:
    """Extend each stop of the sorted ``spans`` by ``padding``, then merge overlapping or adjacent spans."""

    def merge(items: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(items, index - 1)["stop"] + padding
                < F.get(items, index)["start"],
                F.lit(True),
            )

        first_spans = F.filter(items, lambda _, index: has_gap_before(index))
        last_spans = F.filter(items, lambda _, index: has_gap_before(index + 1))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["stop"] + padding),
        )

    return let(spans, merge)


def total_length(spans: Column) -> Column:
    """Return the number of positions covered by disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, item: acc + item["stop"] - item["start"],
    )


def excerpts(data: Column, spans: Column) -> Column:
    """Extract the ``start`` and ``bytes`` of each span from a binary value."""

    def extract_span(buffer: Column, item: Column) -> Column:
        content = F.substring(buffer, item["start"] + 1, item["stop"] - item["start"])
        return F.struct(item["start"].alias("start"), content.alias("bytes"))

    return let(
        data, lambda buffer: F.transform(spans, lambda item: extract_span(buffer, item))
    )


def without(data: Column, spans: Column) -> Column:
    """Remove the given spans from a binary value."""
    # Casts between binary and string preserve every byte, and only strings can be concatenated in linear time.
    pieces = excerpts(data, complement(spans, F.length(data)))["bytes"].cast(
        "array<string>"
    )
    return F.array_join(pieces, "").cast("binary")


def _from_boundaries(raw_starts: Column, raw_stops: Column) -> Column:
    starts = F.array_except(raw_starts, raw_stops)
    stops = F.array_except(raw_stops, raw_starts)
    return F.zip_with(F.sort_array(starts), F.sort_array(stops), span)
