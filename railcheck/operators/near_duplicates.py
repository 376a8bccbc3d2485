"""Near-identical segments: pairs within a Hausdorff distance of ``tolerance_m``.

Plan
----
1. Each usable line (two distinct vertices or more) gets its Earth-centred
   bounding box and the largest bulge of its edges (an arc rises above its
   chord by at most length^2 / 8R).
2. Two lines within Hausdorff distance t have boxes within t plus both
   bulges in every coordinate.  Blocking joins the box's low corner on a grid
   (one side exploded over the cells its reach touches), then the six box
   coordinates are compared exactly.  Lines that are only near one another
   somewhere (parallel tracks 4 m apart, crossing lines) fail here.
   Cells double in size with each level of reach, so a line touches at most
   eight, however long its edges are.  The line of larger bulge finds the
   other on the grid of its own level, where only lines of a similar extent
   are listed.
3. The surviving pairs get the exact Hausdorff distance from an
   Arrow-batched pandas UDF (:mod:`railcheck.functions.hausdorff`), which
   stops as soon as a pair is known to exceed the tolerance.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geodesy import MEAN_RADIUS, ecef
from ..functions.geometry import distinct_vertex_count_at_least_two, lat_values, lon_values, usable_line
from ..functions.hausdorff import hausdorff_m

DEFAULT_TOLERANCE_M = 1.0


def _hausdorff_udf(cap: float):
    @F.pandas_udf(T.DoubleType())
    def hausdorff(ax: pd.Series, ay: pd.Series, bx: pd.Series, by: pd.Series) -> pd.Series:
        return pd.Series([hausdorff_m(a, b, c, d, cap) for a, b, c, d in zip(ax, ay, bx, by)])
    return hausdorff


def _boxes(segments: DataFrame) -> DataFrame:
    geom = F.col("geom")

    def place(p):
        x, y, z = ecef(p["lon"], p["lat"])
        return F.struct(x.alias("x"), y.alias("y"), z.alias("z"))

    lines = segments.where(usable_line(geom) & distinct_vertex_count_at_least_two(geom))
    placed = lines.select("segment_id", "geom", F.transform(geom, place).alias("xyz"))
    n = F.size("xyz")
    edge2 = F.zip_with(F.slice("xyz", 1, n - 1), F.slice("xyz", 2, n - 1),
                       lambda a, b: (a["x"] - b["x"]) ** 2 + (a["y"] - b["y"]) ** 2 + (a["z"] - b["z"]) ** 2)
    def field(axis: str):
        return lambda p: p[axis]

    cols = []
    for axis in ("x", "y", "z"):
        vals = F.transform("xyz", field(axis))
        cols += [F.array_min(vals).alias(f"lo_{axis}"), F.array_max(vals).alias(f"hi_{axis}")]
    return placed.select("segment_id", lon_values(geom).alias("lons"), lat_values(geom).alias("lats"), *cols,
                         (F.array_max(edge2) / F.lit(8.0 * MEAN_RADIUS) * 1.01 + 0.001).alias("bulge"))


def near_duplicate_segments(segments: DataFrame, tolerance_m: float = DEFAULT_TOLERANCE_M) -> DataFrame:
    """``segment_a < segment_b`` pairs whose Hausdorff distance is at most ``tolerance_m``."""
    finest = max(8.0 * tolerance_m, 2.0)
    reach, level = F.col("reach"), F.col("level")
    extent = F.greatest(*[F.col(f"hi_{k}") - F.col(f"lo_{k}") for k in ("x", "y", "z")])
    boxes = (_boxes(segments).withColumn("reach", F.lit(tolerance_m + 0.01) + F.col("bulge") * 2.0)
             .withColumn("level", F.greatest(F.lit(0), F.ceil(F.log2(reach * 2.0 / finest)).cast("int"))))
    # At most one row for each doubling of the reach up to the size of the Earth.
    levels = boxes.groupBy(level.alias("grid")).agg(F.min(extent - reach * 2.0).alias("least_extent"))

    def cell(value, grid):
        return F.floor(value / (F.lit(finest) * F.pow(F.lit(2.0), grid)))

    def rng(axis):
        return F.sequence(cell(F.col(f"lo_{axis}") - reach, level), cell(F.col(f"lo_{axis}") + reach, level))

    probe = (boxes.select("*", F.explode(rng("x")).alias("gx"))
             .select("*", F.explode(rng("y")).alias("gy"))
             .select("*", F.explode(rng("z")).alias("gz")))
    a = probe.select(*[F.col(c).alias(f"a_{c}") for c in boxes.columns], level.alias("grid"), "gx", "gy", "gz")
    listed = boxes.join(F.broadcast(levels), (F.col("grid") >= level) & (extent >= F.col("least_extent")))
    b = listed.select(*[F.col(c).alias(f"b_{c}") for c in boxes.columns], "grid",
                      *[cell(F.col(f"lo_{k}"), F.col("grid")).alias(f"g{k}") for k in ("x", "y", "z")])
    pairs = a.join(b, ["grid", "gx", "gy", "gz"]).where(F.col("a_segment_id") != F.col("b_segment_id"))
    slack = F.lit(tolerance_m + 0.01) + F.col("a_bulge") + F.col("b_bulge")
    close = None
    for side in ("lo", "hi"):
        for axis in ("x", "y", "z"):
            cond = F.abs(F.col(f"a_{side}_{axis}") - F.col(f"b_{side}_{axis}")) <= slack
            close = cond if close is None else close & cond
    cand = pairs.where(close).select(
        F.least("a_segment_id", "b_segment_id").alias("segment_a"),
        F.greatest("a_segment_id", "b_segment_id").alias("segment_b"),
        F.when(F.col("a_segment_id") < F.col("b_segment_id"), F.col("a_lons")).otherwise(F.col("b_lons")).alias("ax"),
        F.when(F.col("a_segment_id") < F.col("b_segment_id"), F.col("a_lats")).otherwise(F.col("b_lats")).alias("ay"),
        F.when(F.col("a_segment_id") < F.col("b_segment_id"), F.col("b_lons")).otherwise(F.col("a_lons")).alias("bx"),
        F.when(F.col("a_segment_id") < F.col("b_segment_id"), F.col("b_lats")).otherwise(F.col("a_lats")).alias("by"))
    cand = cand.dropDuplicates(["segment_a", "segment_b"])
    cap = tolerance_m + 0.01
    scored = cand.select("segment_a", "segment_b",
                         _hausdorff_udf(cap)("ax", "ay", "bx", "by").alias("hausdorff_m"))
    return scored.where(F.col("hausdorff_m") <= F.lit(float(tolerance_m)))

