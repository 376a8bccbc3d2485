"""The shortest gap between every two connected pieces of the network.

All ends on one exact point belong to one piece, so the search runs on
distinct points with their least end.  A stack of copies or a busy junction
beside a gap is one point there, not many pairs of ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import network_components
from .endpoints import segment_endpoints, with_point_key
from .gaps import DEFAULT_GAP_M, close_point_pairs, distinct_points
from .ids import assign_ids
from .measure import with_length

#: Gaps whose lengths differ by less than this share count as equally short.
TIED = 1e-6


def component_bridges(segments: DataFrame, threshold_m: float = DEFAULT_GAP_M) -> DataFrame:
    """For two connected pieces with gaps between them, the shortest gap, ranked by the track that closing it reconnects.

    ``reconnected_m`` is the length of the shorter piece.  Of equally short
    gaps the least ends count.  Each pair is judged as if no other gap were
    closed.
    """
    pieces = cut_lineage(network_components(segments))
    lengths = (pieces.join(with_length(segments, ()).select("segment_id", "length_m"), "segment_id")
               .groupBy("component_id").agg(F.coalesce(F.sum("length_m"), F.lit(0.0)).alias("length_m")))
    ends = cut_lineage(with_point_key(segment_endpoints(segments)))
    points = ends.groupBy("klon", "klat").agg(F.min(F.struct("segment_id", "kind")).alias("end"))
    points = points.withColumn("segment_id", F.col("end.segment_id")).join(pieces, "segment_id")
    gaps = close_point_pairs(cut_lineage(distinct_points(ends)), threshold_m)
    for side in "ab":
        gaps = gaps.join(points.select(F.col("klon").alias(f"{side}lon"), F.col("klat").alias(f"{side}lat"),
                                       F.col("end").alias(f"end_{side}"), F.col("component_id").alias(f"piece_{side}")),
                         [f"{side}lon", f"{side}lat"])
    between = cut_lineage(gaps.where("piece_a <> piece_b").select(
        F.least("piece_a", "piece_b").alias("component_a"), F.greatest("piece_a", "piece_b").alias("component_b"),
        F.struct(F.least("end_a", "end_b").alias("a"), F.greatest("end_a", "end_b").alias("b")).alias("ends"), "distance_m"))
    pair = ["component_a", "component_b"]
    least = between.groupBy(*pair).agg(F.min("distance_m").alias("least_m"))
    shortest = (between.join(least, pair).where(F.col("distance_m") <= F.col("least_m") * (1 + TIED))
                .groupBy(*pair).agg(F.min(F.struct("ends", "distance_m")).alias("gap")))
    for side in "ab":
        shortest = shortest.join(lengths.select(F.col("component_id").alias(f"component_{side}"), F.col("length_m").alias(f"length_{side}")),
                                 f"component_{side}")
    bridges = shortest.select(*pair, F.col("gap.ends.a.segment_id").alias("segment_a"), F.col("gap.ends.a.kind").alias("kind_a"),
                              F.col("gap.ends.b.segment_id").alias("segment_b"), F.col("gap.ends.b.kind").alias("kind_b"),
                              F.col("gap.distance_m").alias("distance_m"), F.least("length_a", "length_b").alias("reconnected_m"))
    ranked = assign_ids(bridges, [F.col("reconnected_m").desc(), F.col("component_a"), F.col("component_b")], "position")
    return ranked.select("position", *bridges.columns)
