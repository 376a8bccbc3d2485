"""Validation of the stored tables: geometry defects, completeness, duplicate stations."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import valid_point, zero_safe

#: A string that is empty or holds only white space (any Unicode space).
BLANK_PATTERN = r"(?U)^\s*$"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def invalid_segment_geometries(segments: DataFrame) -> DataFrame:
    """One row per segment and defect: null, empty, single_vertex, non_finite,
    out_of_range or repeated_vertex (each at most once per segment)."""
    g = F.col("geom")
    n = F.size(g)
    non_finite = F.exists(g, lambda p: p.isNull() | ~_finite(p["lon"]) | ~_finite(p["lat"]))
    out_of_range = F.exists(g, lambda p: p.isNotNull() & (
        (_finite(p["lon"]) & (F.abs(p["lon"]) > 180.0)) | (_finite(p["lat"]) & (F.abs(p["lat"]) > 90.0))))
    heads = F.slice(g, 1, F.greatest(n - 1, F.lit(1)))
    tails = F.slice(g, 2, F.greatest(n - 1, F.lit(1)))
    repeated = F.exists(F.zip_with(heads, tails, lambda a, b: a.isNotNull() & b.isNotNull()
                                   & (zero_safe(a["lon"]) == zero_safe(b["lon"]))
                                   & (zero_safe(a["lat"]) == zero_safe(b["lat"]))), lambda x: x)
    issues = F.array(
        F.when(g.isNull(), F.lit("null")),
        F.when(g.isNotNull() & (n == 0), F.lit("empty")),
        F.when(g.isNotNull() & (n == 1), F.lit("single_vertex")),
        F.when(g.isNotNull() & non_finite, F.lit("non_finite")),
        F.when(g.isNotNull() & out_of_range, F.lit("out_of_range")),
        F.when(g.isNotNull() & (n >= 2) & repeated, F.lit("repeated_vertex")))
    return (segments.select("segment_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")))


def _blank(c: Column) -> Column:
    return F.coalesce(c.rlike(BLANK_PATTERN), F.lit(False))


def _completeness(df: DataFrame, table: str, columns: dict) -> DataFrame:
    """One pass over ``df``: NULL and blank counts per listed column, then unpivot."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for name, kind in columns.items():
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__null"))
        if kind == "string":
            aggs.append(F.count_if(_blank(c)).alias(f"{name}__blank"))
        elif kind == "line":
            aggs.append(F.count_if(c.isNotNull() & (F.size(c) == 0)).alias(f"{name}__blank"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{name}__blank"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"{name}__null").alias("null_count"),
                              F.col(f"{name}__blank").cast("long").alias("blank_count")) for name in columns])
    return wide.select(F.lit(table).alias("table_name"), F.inline(rows), "row_count").select(
        "table_name", "column_name", "row_count", "null_count", "blank_count")


def attribute_completeness(segments: DataFrame, stations: DataFrame) -> DataFrame:
    """Missing and blank values per stored table and column."""
    seg = _completeness(segments, "segments", {"osm_id": "long", "railway_type": "string",
                                               "name": "string", "geom": "line"})
    st = _completeness(stations, "stations", {"osm_id": "long", "name": "string", "geom": "point"})
    return seg.unionByName(st)


#: Stations of one point that are compared with all others there in one task.
_BLOCK = 1000


def name_key(name: str | None) -> str | None:
    """Station name compared loosely: trimmed, NFC-normalised, case-folded."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name.strip()).casefold()


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key, na_action="ignore")


def duplicate_stations(stations: DataFrame) -> DataFrame:
    """Pairs of valid stations at exactly the same position, with whether their names agree.

    Name keys are computed once per station, for shared positions only.  Many
    stations on one point (say, placeholder positions) are split into blocks
    of about ``_BLOCK``; each block meets all stations of the point in a task
    of its own.
    """
    pts = (stations.where(valid_point(F.col("geom")))
           .select("station_id", "name", zero_safe(F.col("geom.lon")).alias("klon"),
                   zero_safe(F.col("geom.lat")).alias("klat")))
    shared = (pts.groupBy("klon", "klat").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("klon", "klat", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks")))
    keyed = pts.join(shared, ["klon", "klat"]).withColumn("name_key", _name_key("name"))
    a = keyed.select("klon", "klat", F.pmod(F.xxhash64("station_id"), F.col("blocks")).cast("int").alias("block"),
                     F.col("station_id").alias("station_a"), F.col("name").alias("name_a"), F.col("name_key").alias("key_a"))
    b = keyed.select("klon", "klat", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                     F.col("station_id").alias("station_b"), F.col("name").alias("name_b"), F.col("name_key").alias("key_b"))
    pairs = a.join(b, ["klon", "klat", "block"]).where(F.col("station_a") < F.col("station_b"))
    same = F.coalesce(F.col("key_a") == F.col("key_b"), F.lit(False))
    return pairs.select("station_a", "station_b", "name_a", "name_b", same.alias("same_name"))


#: Stations sharing an exact position, in plain SQL (names compared with NFC and lower case).
DUPLICATE_STATIONS_SQL = """
WITH s AS (SELECT station_id, name, geom.lon + 0.0 AS x, geom.lat + 0.0 AS y FROM rail_stations
           WHERE geom IS NOT NULL AND isfinite(geom.lon) AND isfinite(geom.lat)
             AND abs(geom.lon) <= 180 AND abs(geom.lat) <= 90)
SELECT a.station_id AS station_a, b.station_id AS station_b, a.name AS name_a, b.name AS name_b,
       coalesce(a.name IS NOT NULL AND b.name IS NOT NULL
                AND replace(lower(nfc_normalize(trim(a.name))), 'ß', 'ss') = replace(lower(nfc_normalize(trim(b.name))), 'ß', 'ss'), false) AS same_name
FROM s a JOIN s b ON a.x = b.x AND a.y = b.y AND a.station_id < b.station_id
"""

#: Missing and blank values per table and column, in plain SQL.
ATTRIBUTE_COMPLETENESS_SQL = """
SELECT 'segments' AS table_name, c.column_name, c.row_count, c.null_count, c.blank_count FROM (
  SELECT unnest([
    {'column_name': 'osm_id', 'row_count': count(*), 'null_count': count(*) FILTER (WHERE osm_id IS NULL), 'blank_count': 0},
    {'column_name': 'railway_type', 'row_count': count(*), 'null_count': count(*) FILTER (WHERE railway_type IS NULL),
     'blank_count': count(*) FILTER (WHERE regexp_full_match(railway_type, '\\s*'))},
    {'column_name': 'name', 'row_count': count(*), 'null_count': count(*) FILTER (WHERE name IS NULL),
     'blank_count': count(*) FILTER (WHERE regexp_full_match(name, '\\s*'))},
    {'column_name': 'geom', 'row_count': count(*), 'null_count': count(*) FILTER (WHERE geom IS NULL),
     'blank_count': count(*) FILTER (WHERE len(geom) = 0)}]) AS c FROM track_segments)
UNION ALL
SELECT 'stations' AS table_name, c.column_name, c.row_count, c.null_count, c.blank_count FROM (
  SELECT unnest([
    {'column_name': 'osm_id', 'row_count': count(*), 'null_count': count(*) FILTER (WHERE osm_id IS NULL), 'blank_count': 0},
    {'column_name': 'name', 'row_count': count(*), 'null_count': count(*) FILTER (WHERE name IS NULL),
     'blank_count': count(*) FILTER (WHERE regexp_full_match(name, '\\s*'))},
    {'column_name': 'geom', 'row_count': count(*), 'null_count': count(*) FILTER (WHERE geom IS NULL),
     'blank_count': 0}]) AS c FROM rail_stations)
"""

#: Geometry defects per segment, in plain SQL.
INVALID_SEGMENT_GEOMETRIES_SQL = """
WITH s AS (SELECT segment_id, geom FROM track_segments),
i AS (
  SELECT segment_id, 'null' AS issue FROM s WHERE geom IS NULL
  UNION ALL SELECT segment_id, 'empty' FROM s WHERE geom IS NOT NULL AND len(geom) = 0
  UNION ALL SELECT segment_id, 'single_vertex' FROM s WHERE geom IS NOT NULL AND len(geom) = 1
  UNION ALL SELECT segment_id, 'non_finite' FROM s WHERE geom IS NOT NULL AND len(list_filter(geom, lambda p:
      p IS NULL OR p.lon IS NULL OR p.lat IS NULL OR NOT isfinite(p.lon) OR NOT isfinite(p.lat))) > 0
  UNION ALL SELECT segment_id, 'out_of_range' FROM s WHERE geom IS NOT NULL AND len(list_filter(geom, lambda p:
      p IS NOT NULL AND ((isfinite(p.lon) AND abs(p.lon) > 180) OR (isfinite(p.lat) AND abs(p.lat) > 90)))) > 0
  UNION ALL SELECT segment_id, 'repeated_vertex' FROM s WHERE geom IS NOT NULL AND len(geom) >= 2 AND
      len(list_filter(list_zip(geom[1:len(geom) - 1], geom[2:]), lambda e:
          e[1].lon = e[2].lon AND e[1].lat = e[2].lat)) > 0
)
SELECT segment_id, issue FROM i
"""
