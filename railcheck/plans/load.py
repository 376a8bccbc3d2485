"""Load jobs: raw OSM extract to the stored segments and stations tables."""

from __future__ import annotations

import os
from typing import Optional, Tuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import clean_line, valid_lon_lat
from ..operators import areas as area_ops
from ..operators import ingest
from ..operators.ids import assign_ids
from ..operators.report import load_counts
from ..sources import sinks
from ..sources.geojson import read_geojson
from ..sources.osm import read_nodes, read_raw_features, read_ways
from ..sources.osm_xml import read_xml_nodes, read_xml_ways
from ..sources.tables import read_areas, table_path
from ..session import cut_lineage, output_dir

DEFAULT_PLACE = "Region Mittelland"


def load_network(features: DataFrame, areas: Optional[DataFrame] = None,
                 place: Optional[str] = None) -> Tuple[DataFrame, DataFrame]:
    """Segments and stations from raw features, optionally for one named area.

    The latest railway rows pass the area filter (whole features, unclipped)
    and are stored once; the track and station projections both read them.
    """
    latest = ingest.latest_railway_features(features)
    if areas is not None and place is not None:
        latest = area_ops.features_in_area(latest, areas, place)
    latest = cut_lineage(latest)
    return ingest.segments_of(latest), ingest.stations_of(latest)


def _write_and_count(spark: SparkSession, segments: DataFrame, stations: DataFrame, out: str) -> DataFrame:
    sinks.write_network(segments, stations, out)
    seg = spark.read.parquet(os.path.join(out, "track_segments.parquet"))
    st = spark.read.parquet(os.path.join(out, "rail_stations.parquet"))
    return load_counts([("segments", seg), ("stations", st)])


def run_load_network(spark: SparkSession, extract_dir: str, out: str,
                     place: str = DEFAULT_PLACE) -> DataFrame:
    """Standalone load for one area: writes both tables, returns their row counts."""
    features = read_raw_features(spark, table_path(extract_dir, "osm_features"))
    segments, stations = load_network(features, read_areas(spark, extract_dir), place)
    return _write_and_count(spark, segments, stations, out)


def load_geojson(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load GeoJSON files with one feature per line; returns all loaded segments and stations.

    Both tables are replaced below ``out``.  Besides their own columns they
    name the element type, and segments the part of the feature they come from.
    """
    latest = cut_lineage(ingest.latest_railway_features(read_geojson(spark, path)))
    sinks.write_network(ingest.segments_of(latest, "element_type", "part_index"), ingest.stations_of(latest, "element_type"), out)
    segments = spark.read.parquet(os.path.join(out, "track_segments.parquet"))
    stations = spark.read.parquet(os.path.join(out, "rail_stations.parquet"))
    columns = ["table_name", "element_type", "osm_id", "part_index", "railway_type", "name", "geom"]
    return segments.withColumn("table_name", F.lit("segments")).select(columns).unionByName(stations.select(
        F.lit("stations").alias("table_name"), "element_type", "osm_id", F.lit(0).alias("part_index"),
        F.lit(None).cast("string").alias("railway_type"), "name",
        F.when(F.col("geom").isNotNull(), F.array("geom")).alias("geom")))


def load_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the default area from the extract in ``data_dir`` below the shared folder."""
    return run_load_network(spark, data_dir, output_dir(spark, "load_network", data_dir), DEFAULT_PLACE)


def network_from_ways(nodes: DataFrame, ways: DataFrame) -> Tuple[DataFrame, DataFrame, DataFrame]:
    """Segments, stations and the ways dropped for missing nodes, from raw nodes and ways."""
    tracks = ingest.assemble_ways(nodes, ways, ingest.tag("railway").isin(ingest.TRACK_VALUES))
    seg = assign_ids(tracks, [F.col("osm_id")], "segment_id")
    line = F.col("geometry.parts")[0]
    segments = seg.select("segment_id", "osm_id", ingest.tag("railway").alias("railway_type"),
                          ingest.tag("name").alias("name"), clean_line(line).alias("geom"))
    st = ingest.latest_where(nodes, ["osm_id"], ingest.tag("railway").isin(ingest.STATION_VALUES))
    st = assign_ids(st, [F.col("osm_id")], "station_id")
    point = F.struct(F.col("lon").alias("lon"), F.col("lat").alias("lat"))
    stations = st.select("station_id", "osm_id", ingest.tag("name").alias("name"),
                         F.when(valid_lon_lat(F.col("lon"), F.col("lat")), point).alias("geom"))
    dropped = (ingest.unresolved_way_refs(nodes, ways).groupBy("way_id")
               .agg(F.count(F.lit(1)).alias("missing_refs")))
    return segments, stations, dropped


def run_load_network_from_ways(spark: SparkSession, extract_dir: str, out: str) -> DataFrame:
    """Standalone load from nodes and ways; also writes the dropped-way report."""
    nodes = read_nodes(spark, table_path(extract_dir, "osm_nodes"))
    ways = read_ways(spark, table_path(extract_dir, "osm_ways"))
    segments, stations, dropped = network_from_ways(nodes, ways)
    sinks.write_table(dropped, os.path.join(out, "dropped_ways.parquet"))
    return _write_and_count(spark, segments, stations, out)


def load_osm_xml(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load OSM XML files with nodes and ways; returns all loaded segments and stations.

    Both tables are replaced below ``out``.  The files are parsed once.
    """
    nodes, ways = cut_lineage(read_xml_nodes(spark, path)), cut_lineage(read_xml_ways(spark, path))
    segments, stations, _ = network_from_ways(nodes, ways)
    sinks.write_network(segments, stations, out)
    segments = spark.read.parquet(os.path.join(out, "track_segments.parquet"))
    stations = spark.read.parquet(os.path.join(out, "rail_stations.parquet"))
    return segments.select(F.lit("segments").alias("table_name"), "osm_id", "railway_type", "name", "geom").unionByName(
        stations.select(F.lit("stations").alias("table_name"), "osm_id", F.lit(None).cast("string").alias("railway_type"),
                        "name", F.when(F.col("geom").isNotNull(), F.array("geom")).alias("geom")))


def load_network_from_ways_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_load_network_from_ways(spark, data_dir, output_dir(spark, "load_network_from_ways", data_dir))
