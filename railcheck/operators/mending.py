"""Closing of digitising gaps: loose track ends joined to the end on which a train could run on.

Only points that hold a single end enter the search for close pairs, so busy
junctions and stacks of copies cost nothing there.  Whether another track
passes through an end without ending there is looked up only for ends that
have a partner.  Parallel tracks end beside each other but face the same way,
so the change of direction keeps them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geodesy import Vec, dot, ecef, unit_vector
from ..functions.geometry import point_key
from ..session import cut_lineage
from .endpoints import point_occupancy, segment_endpoints, with_point_key
from .gaps import DEFAULT_GAP_M, close_endpoints


def _outward(end: Column, inner: Column) -> Vec:
    """Level direction in which a track leaves through its end."""
    step = tuple(a - b for a, b in zip(ecef(end["lon"], end["lat"]), ecef(inner["lon"], inner["lat"])))
    up = unit_vector(end["lon"], end["lat"])
    rise = dot(step, up)
    return tuple(a - rise * b for a, b in zip(step, up))


def end_moves(tracks: DataFrame, threshold_m: float = DEFAULT_GAP_M) -> DataFrame:
    """``segment_id, kind, pt, to_segment, to_kind, to`` for every track end that closes a gap by moving to ``to``.

    An end is loose if no other vertex of any track lies exactly there.  Two
    loose ends of different tracks match within ``threshold_m`` (inclusive) if
    the direction changes by less than 90 degrees from one track to the other.
    Ends that are each other's nearest match are joined, and that of the
    greater id moves.  Of matches equally near within a micrometre the least
    id counts, then 'end' before 'start'.

    ``tracks`` have unique ids, two vertices or more, and no vertex twice in a row.
    """
    ends = with_point_key(segment_endpoints(tracks.withColumns({"second": F.col("geom")[1], "last_but_one": F.element_at("geom", -2)}),
                                            "second", "last_but_one"))
    single = point_occupancy(ends).where("n_endpoints = 1").select("klon", "klat")
    inner = F.when(F.col("kind") == "start", F.col("second")).otherwise(F.col("last_but_one"))
    ends = ends.join(single, ["klon", "klat"]).select("segment_id", "kind", "pt", F.array(*_outward(F.col("pt"), inner)).alias("out"))
    turn = F.aggregate(F.zip_with("out_a", "out_b", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    pairs = cut_lineage(close_endpoints(ends, threshold_m, ["out"]).where(turn < 0).drop("out_a", "out_b"))

    points = pairs.select(F.explode(F.array(point_key(F.col("pa")), point_key(F.col("pb")))).alias("key")).distinct()
    vertices = tracks.select(F.explode("geom").alias("p")).select(point_key(F.col("p")).alias("key"))
    passed = vertices.join(points, "key").groupBy("key").count().where("count > 1").select("key")
    for side in "ab":
        pairs = pairs.join(passed.withColumnRenamed("key", f"key_{side}"), point_key(F.col(f"p{side}")) == F.col(f"key_{side}"), "left_anti")

    def end(side: str) -> list[Column]:
        return [F.col(f"{name}_{side}").alias(name) for name in ("segment", "kind")] + [F.col(f"p{side}").alias("pt")]

    both = pairs.select("distance_m", F.inline(F.array(*[F.struct(F.struct(*end(x)).alias("own"), F.struct(*end(y)).alias("other")) for x, y in ("ab", "ba")])))
    own = Window.partitionBy("own.segment", "own.kind")
    nearest = (both.withColumn("least", F.min("distance_m").over(own)).where("distance_m <= least + 1e-6")
               .groupBy("own").agg(F.min("other").alias("other")))
    back = nearest.select(F.col("own").alias("other"), F.col("other").alias("own"))
    return (nearest.join(back, ["own", "other"]).where("own.segment > other.segment")
            .select(F.col("own.segment").alias("segment_id"), "own.kind", "own.pt",
                    F.col("other.segment").alias("to_segment"), F.col("other.kind").alias("to_kind"), F.col("other.pt").alias("to")))


def with_moved_ends(tracks: DataFrame, moves: DataFrame) -> DataFrame:
    """``tracks`` with the ends of :func:`end_moves` at their new points."""
    def new(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("to")))

    moved = moves.groupBy("segment_id").agg(new("start").alias("_start"), new("end").alias("_end"))
    n = F.size("geom")
    geom = F.transform("geom", lambda p, i: F.when(i == 0, F.coalesce("_start", p)).when(i == n - 1, F.coalesce("_end", p)).otherwise(p))
    return (tracks.join(moved, "segment_id", "left")
            .withColumn("geom", F.when(F.col("_start").isNull() & F.col("_end").isNull(), F.col("geom")).otherwise(geom)).drop("_start", "_end"))
