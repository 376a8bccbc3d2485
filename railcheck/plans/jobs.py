"""Ready-to-run jobs over a data folder: each takes ``(spark, data_dir)``.

A data folder holds the stored tables as ``<name>.parquet``
(``track_segments``, ``rail_stations``, ``osm_features``, ``osm_nodes``,
``osm_ways``, ``search_areas``).  Each job reads what it needs with the
declared schemas and returns a lazy DataFrame; nothing is collected.
Jobs that write (loads, exports, merges, streams) put their tables below
the session's shared folder (see :func:`railcheck.session.output_dir`).
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (area_reports, areas, bridges, cleaning, components, history, ingest, junctions, lines, mending, near_duplicates,
                         predict, validation)
from ..operators import duplicates as dup
from ..operators import endpoints as ends
from ..operators import gaps as gap_ops
from ..operators import measure, nearest, radius, report
from ..schemas import STATIONS
from ..session import cut_lineage, output_dir
from ..sources import osm, sinks
from ..sources.tables import read_areas, read_segments, read_stations, read_table, table_path
from .load import DEFAULT_PLACE

#: The past state that today's network is compared with.
COMPARED_WITH = datetime(2024, 1, 1, tzinfo=timezone.utc)


# --- measurements -----------------------------------------------------------

def segment_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure.segment_lengths(read_segments(spark, data_dir))


def length_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure.length_by_type(read_segments(spark, data_dir))


def short_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure.short_segments(read_segments(spark, data_dir), 5.0)


def length_by_route_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure.length_by_route_name(read_segments(spark, data_dir))


def segments_per_osm_element(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure.segments_per_osm_element(read_segments(spark, data_dir))


def approx_distinct_osm_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure.approx_distinct_osm_ids(read_segments(spark, data_dir))


def ranked_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.ranked_lengths(measure.length_by_type(read_segments(spark, data_dir)))


# --- endpoints and gaps -----------------------------------------------------

def segment_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ends.segment_endpoints(read_segments(spark, data_dir))


def dangling_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ends.dangling_endpoints(read_segments(spark, data_dir))


def endpoint_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.endpoint_gaps(read_segments(spark, data_dir), 5.0)


def ranked_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.ranked_gaps(gap_ops.endpoint_gaps(read_segments(spark, data_dir), 5.0))


def gap_counts_by_type_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.gap_counts_by_type_pair(read_segments(spark, data_dir), 5.0)


def gap_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.gap_hotspots(read_segments(spark, data_dir), 5.0)


def gap_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.gap_chains(read_segments(spark, data_dir), 5.0)


def gap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.gap_changes(_raw_features(spark, data_dir), COMPARED_WITH, 5.0)


def component_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    return bridges.component_bridges(read_segments(spark, data_dir), 5.0)


def missed_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    return junctions.missed_junctions(read_segments(spark, data_dir), 5.0)


def track_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    return junctions.track_crossings(read_segments(spark, data_dir))


def gauge_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return junctions.gauge_breaks(_raw_features(spark, data_dir))


# --- duplicates -------------------------------------------------------------

def duplicate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return dup.duplicate_segments(read_segments(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return dup.duplicate_groups(read_segments(spark, data_dir))


def deduplicated_length_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return dup.deduplicated_length_by_type(read_segments(spark, data_dir))


# --- stations ---------------------------------------------------------------

def nearest_track_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest.nearest_track_distance(read_stations(spark, data_dir), read_segments(spark, data_dir))


def far_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest.far_stations(nearest_track_distance(spark, data_dir), 50.0)


def ranked_station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.ranked_station_distances(nearest_track_distance(spark, data_dir))


def station_nearest_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest.station_nearest_segment(read_stations(spark, data_dir), read_segments(spark, data_dir))


def station_track_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest.station_track_type_mismatch(read_stations(spark, data_dir), read_table(spark, data_dir, "station_tags"),
                                               read_segments(spark, data_dir))


def station_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest.station_distance_quantiles(nearest_track_distance(spark, data_dir))


# --- summaries --------------------------------------------------------------

def qa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = read_segments(spark, data_dir)
    stations = read_stations(spark, data_dir)
    return report.qa_summary(gap_ops.endpoint_gap_count(segments, 5.0), dup.duplicate_pair_count(segments),
                             radius.far_station_count(stations, segments, 50.0))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.load_counts([("segments", read_segments(spark, data_dir)),
                               ("stations", read_stations(spark, data_dir))])


# --- validation and structure ---------------------------------------------

def invalid_segment_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect list per segment, written as a quarantine dataset and read back."""
    defects = validation.invalid_segment_geometries(read_segments(spark, data_dir))
    path = os.path.join(output_dir(spark, "quarantine", data_dir), "invalid_segment_geometries")
    sinks.write_table(defects, path)
    return spark.read.parquet(path)


def swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.swapped_coordinates(read_segments(spark, data_dir), read_stations(spark, data_dir),
                                        read_areas(spark, data_dir))


def clean_track_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tracks fit for use, and those left out with their reason; returns the former."""
    judged = cut_lineage(cleaning.judge_tracks(read_segments(spark, data_dir)))
    out = output_dir(spark, "clean_tracks", data_dir)
    sinks.write_table(judged.where("reason IS NOT NULL"), os.path.join(out, "quarantine.parquet"))
    sinks.write_table(cleaning.clean_tracks(judged), os.path.join(out, "track_segments.parquet"))
    return read_segments(spark, out)


def mend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mended tracks, those left out with their reason, and a log of every change; returns the first.

    Swapped coordinates are put right before the tracks are cleaned, and gaps are closed last.
    """
    segments = read_segments(spark, data_dir)
    swapped = cut_lineage(cleaning.swapped_coordinates(segments, spark.createDataFrame([], STATIONS), read_areas(spark, data_dir))
                          .select(F.col("id").alias("segment_id"), F.col("geom").alias("_geom")))
    judged = cut_lineage(cleaning.judge_tracks(segments.join(swapped, "segment_id", "left")
                                               .withColumn("geom", F.coalesce("_geom", "geom")).select(*segments.columns)))
    tracks = cleaning.clean_tracks(judged)
    moves = cut_lineage(mending.end_moves(tracks))
    out = output_dir(spark, "mended_tracks", data_dir)
    sinks.write_table(judged.where("reason IS NOT NULL"), os.path.join(out, "quarantine.parquet"))
    log = swapped.select("segment_id", F.lit("coordinates swapped back").alias("change")).unionByName(
        moves.withColumn("change", F.concat(F.col("kind"), F.lit(" moved"))), allowMissingColumns=True)
    sinks.write_table(log.drop("kind"), os.path.join(out, "changes.parquet"))
    sinks.write_table(mending.with_moved_ends(tracks, moves), os.path.join(out, "track_segments.parquet"))
    return read_segments(spark, out)


def continuous_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines from junction to junction or dead end, merged from the clean tracks."""
    return lines.continuous_lines(cut_lineage(cleaning.clean_tracks(cleaning.judge_tracks(read_segments(spark, data_dir)))))


def stations_along_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.stations_along_lines(read_stations(spark, data_dir), cut_lineage(continuous_lines(spark, data_dir)))


def attribute_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.attribute_completeness(read_segments(spark, data_dir), read_stations(spark, data_dir))


def duplicate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.duplicate_stations(read_stations(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return components.network_components(read_segments(spark, data_dir))


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return components.component_summary(read_segments(spark, data_dir))


# --- raw extract and ingest -------------------------------------------------

def _raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return osm.read_raw_features(spark, table_path(data_dir, "osm_features"))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return osm.read_features(spark, table_path(data_dir, "osm_features"))


def railway_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.railway_track_features(_raw_features(spark, data_dir))


def station_point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.station_point_features(_raw_features(spark, data_dir))


def explode_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.explode_track_lines(_raw_features(spark, data_dir))


def features_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.features_to_segments(_raw_features(spark, data_dir))


def features_to_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.features_to_stations(_raw_features(spark, data_dir))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows with their reason, written as a quarantine dataset and read back."""
    rejects = ingest.load_rejects(_raw_features(spark, data_dir))
    path = os.path.join(output_dir(spark, "quarantine", data_dir), "load_rejects")
    sinks.write_table(rejects, path)
    return spark.read.parquet(path)


def assemble_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.assemble_ways(osm.read_nodes(spark, table_path(data_dir, "osm_nodes")),
                                osm.read_ways(spark, table_path(data_dir, "osm_ways")))


def unresolved_way_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.unresolved_way_refs(osm.read_nodes(spark, table_path(data_dir, "osm_nodes")),
                                      osm.read_ways(spark, table_path(data_dir, "osm_ways")))


# --- areas ------------------------------------------------------------------

def features_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.features_in_area(_raw_features(spark, data_dir), read_areas(spark, data_dir), DEFAULT_PLACE)


def length_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_reports.length_by_area(read_segments(spark, data_dir), read_areas(spark, data_dir))


def far_stations_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_reports.far_stations_by_area(read_stations(spark, data_dir), read_segments(spark, data_dir),
                                             read_areas(spark, data_dir))


def qa_summary_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_reports.qa_summary_by_area(read_segments(spark, data_dir), read_stations(spark, data_dir),
                                           read_areas(spark, data_dir))


# --- suggestions, near duplicates, feature store -----------------------------

def predict_railway_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict.predict_railway_type(read_segments(spark, data_dir))


def near_duplicate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates.near_duplicate_segments(read_segments(spark, data_dir), 1.0)
