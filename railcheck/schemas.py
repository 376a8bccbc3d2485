"""Declared schemas of the stored and raw tables."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])
LINE = T.ArrayType(POINT)
GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("parts", T.ArrayType(LINE)),
])
TAGS = T.MapType(T.StringType(), T.StringType())

SEGMENTS = T.StructType([
    T.StructField("segment_id", T.LongType()),
    T.StructField("osm_id", T.LongType()),
    T.StructField("railway_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("geom", LINE),
])

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("osm_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("geom", POINT),
])

FEATURES = T.StructType([
    T.StructField("element_type", T.StringType()),
    T.StructField("osm_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("tags", TAGS),
    T.StructField("geometry", GEOMETRY),
])

NODES = T.StructType([
    T.StructField("osm_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("tags", TAGS),
])

WAYS = T.StructType([
    T.StructField("osm_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("node_ids", T.ArrayType(T.LongType())),
    T.StructField("tags", TAGS),
])

AREAS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("rings", T.ArrayType(LINE)),
])

STATION_TAGS = T.StructType([
    T.StructField("osm_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("tags", TAGS),
])

#: Stored table name -> declared schema.
TABLES = {
    "track_segments": SEGMENTS,
    "rail_stations": STATIONS,
    "station_tags": STATION_TAGS,
    "osm_features": FEATURES,
    "osm_nodes": NODES,
    "osm_ways": WAYS,
    "search_areas": AREAS,
}
