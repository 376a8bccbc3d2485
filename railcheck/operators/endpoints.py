"""Segment endpoints and the exact-point connectivity built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import usable_line, zero_safe
from ..functions.sql_text import usable_line_sql


def segment_endpoints(segments: DataFrame, *more: str) -> DataFrame:
    """First and last vertex of every usable segment, as kind 'start' / 'end'; ``more`` names further columns to keep.

    Both rows come from one scan: ``inline`` over a two-element array is the
    rows of a ``UNION ALL`` without reading the table twice.
    """
    geom = F.col("geom")
    return (segments.where(usable_line(geom))
            .select("segment_id", *more, F.inline(F.array(
                F.struct(F.lit("start").alias("kind"), geom[0].alias("pt")),
                F.struct(F.lit("end").alias("kind"), F.element_at(geom, -1).alias("pt"))))))


def with_point_key(endpoints: DataFrame) -> DataFrame:
    """Add ``klon``/``klat``: the point with -0.0 turned into 0.0, for exact joins."""
    return endpoints.withColumn("klon", zero_safe(F.col("pt.lon"))).withColumn("klat", zero_safe(F.col("pt.lat")))


def point_occupancy(endpoints: DataFrame) -> DataFrame:
    """Per exact point: how many endpoints, and the least and greatest segment there.

    A hot junction (many endpoints on one point) is combined map-side.
    """
    return (with_point_key(endpoints).groupBy("klon", "klat")
            .agg(F.count(F.lit(1)).alias("n_endpoints"),
                 F.min("segment_id").alias("min_segment"),
                 F.max("segment_id").alias("max_segment")))


def dangling_endpoints(segments: DataFrame) -> DataFrame:
    """Endpoints whose exact point holds no endpoint of another segment."""
    ends = with_point_key(segment_endpoints(segments))
    occupancy = point_occupancy(segment_endpoints(segments))
    return (ends.join(occupancy, ["klon", "klat"])
            .where(F.col("min_segment") == F.col("max_segment"))
            .select("segment_id", "kind", "pt"))


_USABLE = usable_line_sql("geom")

#: Endpoints of usable segments, in plain SQL.
SEGMENT_ENDPOINTS_SQL = f"""
SELECT segment_id, 'start' AS kind, geom[1] AS pt FROM track_segments WHERE {_USABLE}
UNION ALL
SELECT segment_id, 'end' AS kind, geom[len(geom)] AS pt FROM track_segments WHERE {_USABLE}
"""

#: Endpoints that share their point with no other segment, in plain SQL.
DANGLING_ENDPOINTS_SQL = f"""
WITH e AS ({SEGMENT_ENDPOINTS_SQL})
SELECT a.segment_id, a.kind, a.pt FROM e a
WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.segment_id <> a.segment_id
                  AND b.pt.lon + 0.0 = a.pt.lon + 0.0 AND b.pt.lat + 0.0 = a.pt.lat + 0.0)
"""
