"""Connected pieces of the network: segments linked by exactly shared endpoints.

Links are never built as all pairs of segments on a point (a junction or a
stack of copies would make that quadratic).  Each point instead links every
segment on it to the point's least segment: a star, one edge per endpoint,
from a map-side combined ``groupBy``.

Components are then found with the alternating large-star / small-star
algorithm: each step rewires links towards smaller nodes, never increases the
number of links, and the graph becomes one star per component around its
least segment in O(log^2 n) rounds at worst (a long route of thousands of
segments needs a handful of rounds, not thousands).  Every round is
checkpointed to the shared folder, which cuts the lineage (the plan does not
grow) and means a lost executor only repeats the current round.  A hub with a
very large degree is combined map-side in the ``min`` aggregates and split by
adaptive execution in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .endpoints import segment_endpoints, with_point_key


def link_edges(segments: DataFrame) -> DataFrame:
    """``src, dst`` links, both directions, from each endpoint to its point's least segment."""
    ends = with_point_key(segment_endpoints(segments)).select("segment_id", "klon", "klat")
    hub = ends.groupBy("klon", "klat").agg(F.min("segment_id").alias("hub"))
    star = (ends.join(hub, ["klon", "klat"]).where(F.col("segment_id") != F.col("hub"))
            .select(F.col("segment_id").alias("src"), F.col("hub").alias("dst")).distinct())
    return star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _symmetric(pairs: DataFrame) -> DataFrame:
    """Both directions of every link, without self-links or repeats."""
    ends = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    return pairs.where(F.col("u") != F.col("v")).select(F.inline(ends)).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the least node of u's closed neighbourhood."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    least = least.select("u", F.least("u", "m").alias("m"))
    out = edges.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _symmetric(out)


def small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them."""
    lower = edges.where(F.col("v") < F.col("u"))
    least = lower.groupBy("u").agg(F.min("v").alias("m"))
    out = (lower.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(least.select("u", F.col("m").alias("v"))))
    return _symmetric(out)


def _fingerprint(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``u, v``: the least node it is connected to.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    components in MapReduce and beyond", 2014) until the link set stops
    changing; at that point every component is a star around its least
    node.  Each round (one large-star and one small-star step) is checkpointed.
    Self-links and links with a NULL end are ignored.
    """
    edges = cut_lineage(_symmetric(links.select("u", "v")))
    previous = _fingerprint(edges)
    while previous[0]:
        edges = cut_lineage(small_star(large_star(edges)))
        current = _fingerprint(edges)
        if current == previous:
            break
        previous = current
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root")).select("node", F.least("node", "root").alias("root"))


def network_components(segments: DataFrame) -> DataFrame:
    """``segment_id, component_id`` for every usable segment: its connected piece's least segment."""
    nodes = segment_endpoints(segments).select("segment_id").distinct()
    found = connected_components(link_edges(segments).select(F.col("src").alias("u"), F.col("dst").alias("v")))
    return (nodes.join(found, nodes["segment_id"] == found["node"], "left")
            .select("segment_id", F.coalesce("root", "segment_id").alias("component_id")))


def component_summary(segments: DataFrame) -> DataFrame:
    """Size, total length and dangling-end count of every component."""
    from .endpoints import dangling_endpoints
    from .measure import with_length
    comps = network_components(segments)
    lengths = with_length(segments, ()).select("segment_id", "length_m")
    dangling = dangling_endpoints(segments).groupBy("segment_id").agg(F.count(F.lit(1)).alias("_d"))
    per_segment = (comps.join(lengths, "segment_id", "left").join(dangling, "segment_id", "left"))
    return (per_segment.groupBy("component_id")
            .agg(F.count(F.lit(1)).alias("segment_count"),
                 F.coalesce(F.sum("length_m"), F.lit(0.0)).alias("total_length_m"),
                 F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("dangling_count")))
