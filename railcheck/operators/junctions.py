"""Places where tracks should join but don't, or join but shouldn't.

* **Missed junctions**: a track ends within a few metres of the inside of
  another one.  Only points that hold ends of one segment alone can be such
  ends, so a busy junction or a stack of copies never enters the search.  The
  search itself finds every edge that touches a point, which also shows
  whether another track has a vertex there.
* **Crossings**: edges that cut each other.  Edges are listed in the cells of a
  fine grid along their course, with the segments that own them.  A pair that
  shares several cells counts in one of them only, so crossings, of which dense
  networks have very many, come straight out of the join.  Equal edges are
  compared together, up to ``OWNERS`` at once.
* **Gauge breaks**: at a shared point, sets of gauges are compared, not
  elements; only sets without a common gauge are given back to elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geodesy import with_distance
from ..functions.geometry import line_edges, point_key, usable_line
from ..session import cut_lineage
from .areas import edge_cells, orientation
from .endpoints import dangling_endpoints, segment_endpoints
from .ingest import explode_lines, latest_railway_features, railway_track_features, tag
from .radius import tracks_within

#: Grid of the crossing search, in degrees: about the length of an edge.
CROSSING_CELL_DEG = 0.002
#: Equal edges that are compared as one; a larger stack is dealt out to several rows.
OWNERS = 64


def missed_junctions(segments: DataFrame, threshold_m: float = 5.0) -> DataFrame:
    """Track ends within ``threshold_m`` of the inside of another segment, with no vertex of another one at the end.

    Both ends of the other segment must be farther away than that; nearer ones
    are gaps between ends.  One row per end and other segment.
    """
    ends = cut_lineage(dangling_endpoints(segments))
    # Both ends of a closed line stand on one point.
    points = ends.select("segment_id", point_key(F.col("pt")).alias("key")).distinct().select(
        F.col("segment_id").alias("own"), F.col("key.lon").alias("lon"), F.col("key.lat").alias("lat"))
    near = cut_lineage(tracks_within(points, ["own"], segments, threshold_m).where(F.col("segment_id") != F.col("own"))
                       .withColumnRenamed("segment_id", "near_segment_id"))
    joined = near.where("vertex").select("lon", "lat").distinct()
    near = near.join(joined, ["lon", "lat"], "left_anti")
    geom = F.col("geom")
    borders = segments.where(usable_line(geom)).select(
        F.col("segment_id").alias("near_segment_id"), geom[0].alias("first"), F.element_at(geom, -1).alias("final"))
    near = near.join(borders, "near_segment_id")
    for end in ("first", "final"):
        near = with_distance(near, "lon", "lat", f"{end}.lon", f"{end}.lat", "_d", max_m=threshold_m).where(F.col("_d") > threshold_m).drop("_d")
    keyed = ends.select("segment_id", "kind", "pt", point_key(F.col("pt")).alias("key"))
    return (keyed.join(near, (F.col("segment_id") == F.col("own")) & (F.col("key.lon") == F.col("lon")) & (F.col("key.lat") == F.col("lat")))
            .select("segment_id", "kind", "near_segment_id", "distance_m", "pt"))


def _crossing(a: tuple[Column, ...], b: tuple[Column, ...]) -> tuple[Column, Column]:
    """Whether two edges (x1, y1, x2, y2) cut each other inside both, and how far along the first."""
    from_b = [orientation(*b, *a[k:k + 2]) for k in (0, 2)]
    from_a = [orientation(*a, *b[k:k + 2]) for k in (0, 2)]
    apart = (F.signum(from_b[0]) * F.signum(from_b[1]) < 0) & (F.signum(from_a[0]) * F.signum(from_a[1]) < 0)
    return apart, from_b[0] / (from_b[0] - from_b[1])


def track_crossings(segments: DataFrame) -> DataFrame:
    """Pairs of edges of different segments that cut each other without a shared vertex, with the common point.

    Edges are straight in the plane of longitude and latitude.  ``edge_a`` and
    ``edge_b`` are the positions of the edges' first vertices, from 0.
    """
    names = ["x1", "y1", "x2", "y2"]
    pair = F.array_sort(F.array(point_key(F.col("e.u")), point_key(F.col("e.v"))))
    owned = (segments.where(usable_line(F.col("geom"))).select("segment_id", F.posexplode(line_edges(F.col("geom"))).alias("edge", "e"))
             .select("segment_id", "edge", pair.alias("pair"))
             .select("segment_id", "edge", *[F.col("pair")[k][c].alias(n) for n, k, c in zip(names, (0, 0, 1, 1), ("lon", "lat") * 2)])
             .where("x1 <> x2 or y1 <> y2"))
    place = F.row_number().over(Window.partitionBy(*names).orderBy("segment_id", "edge"))
    edges = (owned.withColumn("batch", F.floor((place - 1) / OWNERS)).groupBy(*names, "batch")
             .agg(F.collect_list(F.struct(F.col("segment_id").alias("segment"), "edge")).alias("owners")))
    listed = edges.select(*names, "owners", F.inline(edge_cells(*map(F.col, names), CROSSING_CELL_DEG, lowest=True)))
    sides = [listed.select("gx", "gy", *[F.col(n).alias(f"{side}{n}") for n in (*names, "owners", "low")]) for side in "ab"]
    a, b = (tuple(F.col(f"{side}{n}") for n in names) for side in "ab")
    cut, along = _crossing(a, b)
    lon, lat = a[0] + along * (a[2] - a[0]), a[1] + along * (a[3] - a[1])
    # A pair counts in the lowest shared cell of the column with the common point; rounding may not move that off an edge.
    column = F.floor(lon / CROSSING_CELL_DEG)
    column = F.greatest(*[F.floor(e[0] / CROSSING_CELL_DEG) for e in (a, b)], F.least(*[F.floor(e[2] / CROSSING_CELL_DEG) for e in (a, b)], column))
    found = (sides[0].join(sides[1], ["gx", "gy"])
             .where((F.struct(*a) < F.struct(*b)) & cut & (F.col("gy") == F.greatest("alow", "blow")) & (F.col("gx") == column))
             .select(F.explode("aowners").alias("a"), "bowners", lon.alias("lon"), lat.alias("lat")).select("a", F.explode("bowners").alias("b"), "lon", "lat"))
    found = found.where("a.segment <> b.segment").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "lon", "lat")
    return found.select(F.col("a.segment").alias("segment_a"), F.col("a.edge").alias("edge_a"),
                        F.col("b.segment").alias("segment_b"), F.col("b.edge").alias("edge_b"), "lon", "lat")


def gauge_breaks(features: DataFrame) -> DataFrame:
    """Points where tracks of two elements meet that both state gauges but have none in common.

    An element's gauges are the parts of its ``gauge`` tag between semicolons.
    One row per point and pair of elements, the lesser element first.
    """
    lines = explode_lines(railway_track_features(latest_railway_features(features)))
    parts = F.transform(F.split(tag("gauge"), ";"), lambda g: F.regexp_replace(g, r"^\s+|\s+$", ""))
    gauges = F.array_sort(F.array_distinct(F.filter(parts, lambda g: g != "")))
    named = lines.withColumn("gauges", gauges).where(F.size("gauges") > 0).select(
        F.struct("element_type", "osm_id").alias("segment_id"), tag("gauge").alias("gauge"), "gauges", F.col("line").alias("geom"))
    ends = segment_endpoints(named, "gauge", "gauges").select("*", point_key(F.col("pt")).alias("joint"))
    ends = cut_lineage(ends.select("joint", "gauges", F.struct(F.col("segment_id").alias("element"), "gauge").alias("track")).distinct())
    sets = ends.select("joint", "gauges").distinct()
    other = sets.select("joint", F.col("gauges").alias("others"))
    broken = sets.join(other, "joint").where((F.col("gauges") < F.col("others")) & ~F.arrays_overlap("gauges", "others"))
    found = (broken.join(ends.withColumnRenamed("track", "t"), ["joint", "gauges"])
             .join(ends.select("joint", F.col("gauges").alias("others"), F.col("track").alias("o")), ["joint", "others"])
             .select("joint", F.least("t", "o").alias("a"), F.greatest("t", "o").alias("b")))
    return found.select(*[F.col(f"{side}.element.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("element_type", "osm_id")],
                        "joint.lon", "joint.lat", F.col("a.gauge").alias("gauge_a"), F.col("b.gauge").alias("gauge_b"))
