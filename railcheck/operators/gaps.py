"""Gap detection: endpoints of different segments that nearly, but not exactly, meet.

Plan
----
1. Endpoints are reduced to **distinct exact points** with a map-side
   combined ``groupBy``.  Many endpoints on one junction (or on a stack of
   copied segments) therefore cost one row, and coincident endpoints, which
   are never gaps, never meet in a join.
2. Distinct points are placed in a cubic grid in Earth-centred coordinates
   with cells of 8 x threshold.  A chord is never longer than the surface
   distance, so no pair within the threshold is lost; poles and the
   antimeridian need no special case.  One side of the join is exploded to
   every cell its +-(threshold + 1 mm) box touches (about two on average),
   the other keeps its home cell, so each ordered point pair meets once and
   the join is a plain equi-join on three integers.
3. The exact ellipsoidal distance filters the candidates, and each close
   point pair is expanded back to its endpoints with two equi-joins on the
   exact point.  That expansion is the finding itself, not join overhead.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geodesy import ecef, with_distance
from ..functions.geometry import point_wkt
from ..functions.sql_text import distance_sql, point_wkt_sql, usable_line_sql
from ..session import cut_lineage
from .components import connected_components
from .endpoints import segment_endpoints, with_point_key

DEFAULT_GAP_M = 5.0


def distinct_points(endpoints: DataFrame) -> DataFrame:
    """The distinct exact points of endpoints, with Earth-centred coordinates."""
    keyed = with_point_key(endpoints)
    points = keyed.select("klon", "klat").distinct()
    x, y, z = ecef(F.col("klon"), F.col("klat"))
    return points.select("klon", "klat", x.alias("x"), y.alias("y"), z.alias("z"))


def _cell_range(value: Column, reach: float, cell: float) -> Column:
    return F.sequence(F.floor((value - F.lit(reach)) / F.lit(cell)),
                      F.floor((value + F.lit(reach)) / F.lit(cell)))


def close_point_pairs(points: DataFrame, threshold_m: float) -> DataFrame:
    """Unordered pairs of distinct points within ``threshold_m`` (inclusive).

    ``points`` has ``klon, klat, x, y, z``.  Output: ``alon, alat, blon,
    blat, distance_m`` with (alon, alat) < (blon, blat).
    """
    cell = max(8.0 * threshold_m, 1.0)
    reach = threshold_m + 0.001
    probe = points.select(
        F.col("klon").alias("alon"), F.col("klat").alias("alat"),
        F.explode(_cell_range(F.col("x"), reach, cell)).alias("cx"), "x", "y", "z"
    ).select("*", F.explode(_cell_range(F.col("y"), reach, cell)).alias("cy")
             ).select("*", F.explode(_cell_range(F.col("z"), reach, cell)).alias("cz")
                      ).drop("x", "y", "z")
    home = points.select(
        F.col("klon").alias("blon"), F.col("klat").alias("blat"),
        F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy"),
        F.floor(F.col("z") / cell).alias("cz"))
    pairs = (probe.join(home, ["cx", "cy", "cz"])
             .where((F.col("alon") < F.col("blon"))
                    | ((F.col("alon") == F.col("blon")) & (F.col("alat") < F.col("blat"))))
             .select("alon", "alat", "blon", "blat"))
    pairs = with_distance(pairs, "alon", "alat", "blon", "blat", "distance_m", max_m=reach + cell)
    return pairs.where(F.col("distance_m") <= F.lit(float(threshold_m)))


def endpoint_gaps(segments: DataFrame, threshold_m: float = DEFAULT_GAP_M) -> DataFrame:
    """Pairs of endpoints of different segments within ``threshold_m`` that do not coincide.

    The threshold is inclusive.  A segment never pairs with itself; two
    segments can give up to four rows; endpoints already joined to a third
    segment still count.  ``position_wkt`` is the planar midpoint in degrees.
    """
    return gap_locations(close_endpoints(segment_endpoints(segments), threshold_m))


def close_endpoints(endpoints: DataFrame, threshold_m: float, keep: Sequence[str] = ()) -> DataFrame:
    """Pairs of endpoints of different segments within ``threshold_m`` that do not coincide, the lesser segment first.

    Columns: ``segment_a, kind_a, segment_b, kind_b, distance_m``, the points
    ``pa`` and ``pb``, and those of ``keep`` once for each end, as ``<name>_a``
    and ``<name>_b``.
    """
    # Endpoints are read three times (points, and both sides of the
    # expansion); materialising them once avoids re-reading every vertex.
    ends = cut_lineage(with_point_key(endpoints))
    pairs = close_point_pairs(cut_lineage(distinct_points(ends)), threshold_m)
    a = ends.select(F.col("segment_id").alias("s1"), F.col("kind").alias("k1"), F.col("pt").alias("p1"),
                    F.col("klon").alias("alon"), F.col("klat").alias("alat"), *[F.col(c).alias(f"{c}1") for c in keep])
    b = ends.select(F.col("segment_id").alias("s2"), F.col("kind").alias("k2"), F.col("pt").alias("p2"),
                    F.col("klon").alias("blon"), F.col("klat").alias("blat"), *[F.col(c).alias(f"{c}2") for c in keep])
    joined = (pairs.join(a, ["alon", "alat"]).join(b, ["blon", "blat"])
              .where(F.col("s1") != F.col("s2")))
    first = F.col("s1") < F.col("s2")

    def pick(x: str, y: str) -> Column:
        return F.when(first, F.col(x)).otherwise(F.col(y))

    kept = [pick(f"{c}{x}", f"{c}{y}").alias(f"{c}_{side}") for c in keep for side, x, y in (("a", 1, 2), ("b", 2, 1))]
    return joined.select(
        pick("s1", "s2").alias("segment_a"), pick("k1", "k2").alias("kind_a"),
        pick("s2", "s1").alias("segment_b"), pick("k2", "k1").alias("kind_b"),
        "distance_m", pick("p1", "p2").alias("pa"), pick("p2", "p1").alias("pb"), *kept)


def gap_locations(pairs: DataFrame) -> DataFrame:
    """Add the two-point geometry and its planar midpoint as WKT to endpoint pairs.

    ``pairs`` carries the endpoints as ``pa`` and ``pb``; the midpoint is the
    plain mean of the longitudes and of the latitudes, rounded to 8 decimals.
    """
    mid_lon = (F.col("pa.lon") + F.col("pb.lon")) / 2.0
    mid_lat = (F.col("pa.lat") + F.col("pb.lat")) / 2.0
    return pairs.select("segment_a", "kind_a", "segment_b", "kind_b", "distance_m",
                        point_wkt(mid_lon, mid_lat, 8).alias("position_wkt"),
                        F.array("pa", "pb").alias("geom"))


def gap_chains(segments: DataFrame, threshold_m: float = DEFAULT_GAP_M) -> DataFrame:
    """Gaps with the chain they belong to: gaps that share a segment, directly or through others.

    One digitising error often breaks several joints in a row; a chain is
    fixed at once.  ``chain_id`` is the least segment of the chain.
    """
    gaps = cut_lineage(endpoint_gaps(segments, threshold_m)
                       .select("segment_a", "kind_a", "segment_b", "kind_b", "distance_m"))
    found = cut_lineage(connected_components(gaps.select(F.col("segment_a").alias("u"), F.col("segment_b").alias("v"))))
    chained = gaps.join(found.select(F.col("node").alias("segment_a"), F.col("root").alias("chain_id")), "segment_a")
    gap_counts = chained.groupBy("chain_id").agg(F.count(F.lit(1)).alias("gap_count"))
    sizes = found.groupBy(F.col("root").alias("chain_id")).agg(F.count(F.lit(1)).alias("segment_count"))
    return (chained.join(gap_counts.join(sizes, "chain_id"), "chain_id")
            .select("segment_a", "kind_a", "segment_b", "kind_b", "distance_m", "chain_id", "gap_count", "segment_count"))


def gap_counts_by_type_pair(segments: DataFrame, threshold_m: float = DEFAULT_GAP_M) -> DataFrame:
    """Gap count and distance range per unordered pair of railway types."""
    gaps = endpoint_gaps(segments, threshold_m).select("segment_a", "segment_b", "distance_m")
    types = segments.select("segment_id", "railway_type")
    ta = types.select(F.col("segment_id").alias("segment_a"), F.col("railway_type").alias("ta"))
    tb = types.select(F.col("segment_id").alias("segment_b"), F.col("railway_type").alias("tb"))
    typed = gaps.join(ta, "segment_a").join(tb, "segment_b")
    # NULL sorts above every string; byte order of the values otherwise.
    a_low = F.col("tb").isNull() | (F.col("ta").isNotNull() & (F.col("ta").cast("binary") <= F.col("tb").cast("binary")))
    return (typed.select(F.when(a_low, F.col("ta")).otherwise(F.col("tb")).alias("type_low"),
                         F.when(a_low, F.col("tb")).otherwise(F.col("ta")).alias("type_high"),
                         "distance_m")
            .groupBy("type_low", "type_high")
            .agg(F.count(F.lit(1)).alias("gap_count"), F.min("distance_m").alias("min_distance_m"),
                 F.max("distance_m").alias("max_distance_m")))


def gap_hotspots(segments: DataFrame, threshold_m: float = DEFAULT_GAP_M) -> DataFrame:
    """Gap count and least distance per 0.1-degree cell of the gap midpoint."""
    gaps = endpoint_gaps(segments, threshold_m)
    mid_lon = (F.col("geom")[0]["lon"] + F.col("geom")[1]["lon"]) / 2.0
    mid_lat = (F.col("geom")[0]["lat"] + F.col("geom")[1]["lat"]) / 2.0
    return (gaps.select(F.floor(mid_lon * 10).cast("long").alias("cell_x"),
                        F.floor(mid_lat * 10).cast("long").alias("cell_y"), "distance_m")
            .groupBy("cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("gap_count"), F.min("distance_m").alias("min_distance_m")))


_USABLE = usable_line_sql("geom")
_D = distance_sql("a.pt.lon", "a.pt.lat", "b.pt.lon", "b.pt.lat")

#: Gap pairs by a longitude band join (a different blocking from the grid), in plain SQL.
ENDPOINT_GAPS_SQL = f"""
WITH e AS (
  SELECT segment_id, 'start' AS kind, geom[1] AS pt FROM track_segments WHERE {_USABLE}
  UNION ALL
  SELECT segment_id, 'end' AS kind, geom[len(geom)] AS pt FROM track_segments WHERE {_USABLE}
), p AS (
  SELECT a.segment_id AS segment_a, a.kind AS kind_a, b.segment_id AS segment_b, b.kind AS kind_b,
         {_D} AS distance_m, a.pt AS pa, b.pt AS pb
  FROM e a JOIN e b
    ON a.segment_id < b.segment_id
   AND abs(a.pt.lat - b.pt.lat) < 0.0001
   AND abs(a.pt.lon - b.pt.lon) < 0.0001 / greatest(cos(radians(a.pt.lat)), 0.000001)
   AND NOT (a.pt.lon + 0.0 = b.pt.lon + 0.0 AND a.pt.lat + 0.0 = b.pt.lat + 0.0)
)
SELECT segment_a, kind_a, segment_b, kind_b, distance_m,
       {point_wkt_sql('(pa.lon + pb.lon) / 2', '(pa.lat + pb.lat) / 2')} AS position_wkt,
       [pa, pb] AS geom
FROM p WHERE distance_m <= 5.0
"""

#: Gap counts per pair of railway types, in plain SQL.
GAP_COUNTS_BY_TYPE_PAIR_SQL = f"""
WITH g AS ({ENDPOINT_GAPS_SQL}),
t AS (SELECT g.distance_m, sa.railway_type AS ta, sb.railway_type AS tb
      FROM g JOIN track_segments sa ON sa.segment_id = g.segment_a
             JOIN track_segments sb ON sb.segment_id = g.segment_b),
o AS (SELECT CASE WHEN tb IS NULL OR (ta IS NOT NULL AND ta::BLOB <= tb::BLOB) THEN ta ELSE tb END AS type_low,
             CASE WHEN tb IS NULL OR (ta IS NOT NULL AND ta::BLOB <= tb::BLOB) THEN tb ELSE ta END AS type_high,
             distance_m FROM t)
SELECT type_low, type_high, count(*) AS gap_count, min(distance_m) AS min_distance_m,
       max(distance_m) AS max_distance_m
FROM o GROUP BY type_low, type_high
"""

#: Gap counts per 0.1-degree cell, in plain SQL.
GAP_HOTSPOTS_SQL = f"""
WITH g AS ({ENDPOINT_GAPS_SQL})
SELECT CAST(floor((geom[1].lon + geom[2].lon) / 2 * 10) AS BIGINT) AS cell_x,
       CAST(floor((geom[1].lat + geom[2].lat) / 2 * 10) AS BIGINT) AS cell_y,
       count(*) AS gap_count, min(distance_m) AS min_distance_m
FROM g GROUP BY 1, 2
"""


def endpoint_gap_count(segments: DataFrame, threshold_m: float = DEFAULT_GAP_M) -> DataFrame:
    """The number of rows :func:`endpoint_gaps` returns, without building them.

    For every close pair of distinct points (p, q), the endpoint pairs are
    all combinations of an endpoint on p with an endpoint on q: cnt(p) x
    cnt(q), less the combinations where both ends belong to one segment
    (a segment whose start is on one point and its end on the other).  A
    junction with a very large number of endpoints therefore adds one
    multiplication, not that many rows.  One row, ``hit_count``.
    """
    ends = cut_lineage(with_point_key(segment_endpoints(segments)))
    counts = ends.groupBy("klon", "klat").agg(F.count(F.lit(1)).alias("n"))
    points = counts.select("klon", "klat")
    x, y, z = ecef(F.col("klon"), F.col("klat"))
    # Three joins read the close pairs; stored, they are searched for once.
    pairs = cut_lineage(close_point_pairs(cut_lineage(points.select("klon", "klat", x.alias("x"), y.alias("y"), z.alias("z"))),
                                          threshold_m).select("alon", "alat", "blon", "blat"))
    na = counts.select(F.col("klon").alias("alon"), F.col("klat").alias("alat"), F.col("n").alias("na"))
    nb = counts.select(F.col("klon").alias("blon"), F.col("klat").alias("blat"), F.col("n").alias("nb"))
    products = pairs.join(na, ["alon", "alat"]).join(nb, ["blon", "blat"]).select(
        (F.col("na") * F.col("nb")).alias("v"))
    starts = ends.where(F.col("kind") == "start").select("segment_id", F.col("klon").alias("slon"),
                                                          F.col("klat").alias("slat"))
    stops = ends.where(F.col("kind") == "end").select("segment_id", F.col("klon").alias("elon"),
                                                       F.col("klat").alias("elat"))
    spans = starts.join(stops, "segment_id")
    forward = spans.join(pairs, (F.col("slon") == F.col("alon")) & (F.col("slat") == F.col("alat"))
                         & (F.col("elon") == F.col("blon")) & (F.col("elat") == F.col("blat")))
    backward = spans.join(pairs, (F.col("elon") == F.col("alon")) & (F.col("elat") == F.col("alat"))
                          & (F.col("slon") == F.col("blon")) & (F.col("slat") == F.col("blat")))
    # One aggregate over signed contributions: +cnt(p)cnt(q) per point pair,
    # -1 per segment spanning a pair by itself.
    own = forward.select(F.lit(-1).cast("long").alias("v")).unionByName(backward.select(F.lit(-1).cast("long").alias("v")))
    return products.unionByName(own).agg(F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("hit_count"))
