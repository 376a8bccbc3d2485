"""Gaps of the network at a past date compared with today's.

The feature table is read as an edit history.  Ends of tracks that did not
change between the two states are one row with two marks, so the search for
close ends runs once and unchanged parts of the network cost nothing extra.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import point_key
from .endpoints import segment_endpoints
from .gaps import DEFAULT_GAP_M, close_endpoints
from .ingest import explode_track_lines, latest_railway_features, to_segments


def _track_ends(features: DataFrame) -> DataFrame:
    """Ends of the tracks of a feature table's newest versions, named by element and part."""
    lines = to_segments(explode_track_lines(latest_railway_features(features)))
    named = lines.select(F.struct("element_type", "osm_id", "part_index").alias("segment_id"), F.col("_geom").alias("geom"))
    return segment_endpoints(named).select("segment_id", "kind", point_key(F.col("pt")).alias("pt"))


def gap_changes(features: DataFrame, since: datetime, threshold_m: float = DEFAULT_GAP_M) -> DataFrame:
    """Gaps that were fixed since a date, are still open, or are new, with their distances then and now.

    The network of that date has the highest version of each element among the
    rows edited until then; rows without a time count only for today's.
    """
    past = _track_ends(features.where(F.col("edited_at") <= F.lit(since)))
    ends = (past.withColumn("then", F.lit(True)).withColumn("now", F.lit(False))
            .unionByName(_track_ends(features).withColumn("then", F.lit(False)).withColumn("now", F.lit(True)))
            .groupBy("segment_id", "kind", "pt").agg(F.max("then").alias("then"), F.max("now").alias("now")))
    pairs = close_endpoints(ends, threshold_m, ["then", "now"])
    found = pairs.groupBy("segment_a", "kind_a", "segment_b", "kind_b").agg(*[
        F.max(F.when(F.col(f"{when}_a") & F.col(f"{when}_b"), F.col("distance_m"))).alias(f"{when}_m") for when in ("then", "now")])
    status = F.when(F.col("now_m").isNull(), "fixed").when(F.col("then_m").isNull(), "new").otherwise("open")
    names = [c for side in "ab" for c in (*[F.col(f"segment_{side}.{k}").alias(f"{k}_{side}") for k in ("element_type", "osm_id", "part_index")],
                                          F.col(f"kind_{side}"))]
    # An end of one time can lie near an end of the other.
    return found.where("then_m IS NOT NULL OR now_m IS NOT NULL").select(*names, status.alias("status"), "then_m", "now_m")
