"""Suggest a railway type for segments whose type is missing, unknown or misspelt.

Evidence is taken in order of strength; the first that applies wins:

1. ``spelling``: the stored value, trimmed, lower-cased and with spaces or
   hyphens turned into underscores, is one of the clean values
   (``Rail`` -> ``rail``, ``light rail`` -> ``light_rail``).
2. ``osm_element``: the majority clean type among other parts of the same
   OSM way or relation.
3. ``neighbours``: the majority clean type among segments sharing an exact
   endpoint.  Votes are counted per point and summed per segment, so a busy
   junction never turns into all pairs of its segments.
4. ``route_name``: the majority clean type among segments of the same
   (trimmed) route name.
5. ``model``: a multinomial logistic regression (Spark MLlib) trained on the
   clean segments' geometry (length, vertex count, edge length, straightness,
   position), for segments with no other evidence.

Every vote table is a map-side combined aggregate keyed by the evidence key,
so one relation holding a large share of all rows costs one row per task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .endpoints import segment_endpoints, with_point_key
from .measure import with_length

#: The clean railway types a suggestion can take.
CLEAN_TYPES = ["rail", "tram", "light_rail", "narrow_gauge"]
FEATURES = ["length_m", "n_vertices", "mean_edge_m", "straightness", "lon", "lat"]


def normalised_type(t: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(t)), r"[\s\-]+", "_")


def _majority(votes: DataFrame, key: str, method: str) -> DataFrame:
    """Per key: the type with most votes (ties to the later name in byte order) and its share."""
    totals = votes.groupBy(key).agg(F.sum("votes").alias("_total"),
                                    F.max(F.struct("votes", F.col("railway_type").alias("t"))).alias("_best"))
    return totals.select(key, F.col("_best.t").alias("suggested_type"),
                         (F.col("_best.votes") / F.col("_total")).alias("confidence"),
                         F.lit(method).alias("method"))


def _geometry_features(segments: DataFrame) -> DataFrame:
    lengths = with_length(segments, ()).select("segment_id", "length_m")
    g = F.col("geom")
    first, last = g[0], F.element_at(g, -1)
    usable = segments.where(F.size(g) >= 2).select(
        "segment_id", F.size(g).alias("n_vertices"),
        first["lon"].alias("lon"), first["lat"].alias("lat"),
        F.sqrt((first["lon"] - last["lon"]) ** 2 * F.cos(F.radians(first["lat"])) ** 2
               + (first["lat"] - last["lat"]) ** 2).alias("_chord_deg"))
    return (usable.join(lengths, "segment_id")
            .where(F.col("length_m").isNotNull() & (F.col("length_m") > 0))
            .select("segment_id", "length_m", F.col("n_vertices").cast("double"),
                    (F.col("length_m") / (F.col("n_vertices") - 1)).alias("mean_edge_m"),
                    F.least(F.lit(1.0), F.col("_chord_deg") * 111320.0 / F.col("length_m")).alias("straightness"),
                    "lon", "lat"))


def train_type_model(segments: DataFrame):
    """Fit the fallback classifier on segments with a clean type; None if no such segment can be measured."""
    clean = segments.where(F.col("railway_type").isin(CLEAN_TYPES)).select("segment_id", "railway_type")
    data = _geometry_features(segments).join(clean, "segment_id")
    if data.isEmpty():
        return None
    indexer = StringIndexer(inputCol="railway_type", outputCol="label", handleInvalid="skip").fit(data)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="skip")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(indexer.transform(data))
    return model, list(indexer.labels)


def predict_railway_type(segments: DataFrame, use_model: bool = True) -> DataFrame:
    """One row per segment without a clean type: suggested type, method and confidence."""
    seg = segments.select("segment_id", "osm_id", "railway_type", "name", "geom")
    clean = seg.where(F.col("railway_type").isin(CLEAN_TYPES))
    targets = seg.where(~F.coalesce(F.col("railway_type").isin(CLEAN_TYPES), F.lit(False)))

    spelled = (targets.select("segment_id", normalised_type(F.col("railway_type")).alias("suggested_type"))
               .where(F.col("suggested_type").isin(CLEAN_TYPES))
               .select("segment_id", "suggested_type", F.lit(1.0).alias("confidence"),
                       F.lit("spelling").alias("method")))

    by_osm = _majority(clean.where(F.col("osm_id").isNotNull()).groupBy("osm_id", "railway_type")
                       .agg(F.count(F.lit(1)).alias("votes")), "osm_id", "osm_element")
    osm_vote = targets.select("segment_id", "osm_id").join(by_osm, "osm_id").drop("osm_id")

    ends = with_point_key(segment_endpoints(seg)).select("segment_id", "klon", "klat")
    clean_ends = ends.join(clean.select("segment_id", "railway_type"), "segment_id")
    point_votes = clean_ends.groupBy("klon", "klat", "railway_type").agg(F.count(F.lit(1)).alias("votes"))
    target_ends = ends.join(targets.select("segment_id"), "segment_id")
    neighbour_votes = (target_ends.join(point_votes, ["klon", "klat"])
                       .groupBy("segment_id", "railway_type").agg(F.sum("votes").alias("votes")))
    nb_vote = _majority(neighbour_votes, "segment_id", "neighbours")

    named = F.trim(F.col("name"))
    by_name = _majority(clean.where(named.isNotNull() & (named != "")).groupBy(named.alias("_name"), "railway_type")
                        .agg(F.count(F.lit(1)).alias("votes")), "_name", "route_name")
    name_vote = targets.select("segment_id", named.alias("_name")).join(by_name, "_name").drop("_name")

    ranked = None
    for rank, part in enumerate([spelled, osm_vote, nb_vote, name_vote]):
        part = part.select("segment_id", "suggested_type", "method", "confidence", F.lit(rank).alias("_rank"))
        ranked = part if ranked is None else ranked.unionByName(part)
    trained = train_type_model(segments) if use_model else None
    if trained is not None:
        model, labels = trained
        feats = _geometry_features(targets)
        scored = model.transform(feats)
        conv = IndexToString(inputCol="prediction", outputCol="suggested_type", labels=labels)
        scored = conv.transform(scored)
        prob = F.array_max(vector_to_array(F.col("probability")))
        ranked = ranked.unionByName(scored.select("segment_id", "suggested_type", F.lit("model").alias("method"),
                                                  prob.alias("confidence"), F.lit(9).alias("_rank")))
    best = (ranked.groupBy("segment_id")
            .agg(F.min_by(F.struct("suggested_type", "method", "confidence"), F.col("_rank")).alias("_b")))
    return (targets.select("segment_id", "railway_type").join(best, "segment_id", "left")
            .select("segment_id", "railway_type", F.col("_b.suggested_type").alias("suggested_type"),
                    F.col("_b.method").alias("method"), F.col("_b.confidence").alias("confidence")))
