"""Validation, near duplicates and type suggestions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railcheck import schemas
from railcheck.functions.hausdorff import hausdorff_m
from railcheck.operators import near_duplicates, predict, validation
from railcheck.sources.tables import read_segments, read_stations

from .conftest import duck, segments_df


def test_invalid_geometries(spark):
    df = segments_df(spark, [(1, None), (2, []), (3, [(7, 51)]), (4, [(7, 51), (7, 51), (float("inf"), 1)]),
                             (5, [(7, 91), (7, 51)]), (6, [(7, 51), (7.1, 51)])])
    got = sorted(tuple(r) for r in validation.invalid_segment_geometries(df).collect())
    assert got == [(1, "null"), (2, "empty"), (3, "single_vertex"), (4, "non_finite"), (4, "repeated_vertex"),
                   (5, "out_of_range")]


@pytest.mark.parametrize("name", ["invalid_segment_geometries", "attribute_completeness", "duplicate_stations"])
def test_validation_matches_sql(spark, odd_dir, name):
    segs, st = read_segments(spark, odd_dir), read_stations(spark, odd_dir)
    fn = {"invalid_segment_geometries": lambda: validation.invalid_segment_geometries(segs),
          "attribute_completeness": lambda: validation.attribute_completeness(segs, st),
          "duplicate_stations": lambda: validation.duplicate_stations(st)}[name]
    sql = getattr(validation, name.upper() + "_SQL")
    got = sorted(tuple(r) for r in fn().collect())
    want = sorted(tuple(r) for r in duck(odd_dir).execute(sql).fetchall())
    assert got == want


def test_station_names_compare_loosely():
    # Composed and decomposed umlauts, case and trailing space (made-up names).
    assert validation.name_key("Ulmbach Hbf ") == validation.name_key("ulmbach hbf")
    assert validation.name_key("M\u00fchlhagen") == validation.name_key("Mu\u0308hlhagen")
    assert validation.name_key("GROSSHEIM") == validation.name_key("Großheim")


def test_hausdorff_values():
    assert hausdorff_m([7, 7.001], [51, 51], [7.001, 7], [51, 51]) < 1e-6
    d = hausdorff_m([7, 7.001], [51, 51], [7, 7.001], [51.00001, 51.00001])
    assert abs(d - 1.1125) < 2e-3
    shifted_start = hausdorff_m([7, 7.001], [51, 51], [7.00001, 7.001], [51, 51])
    assert abs(shifted_start - 0.7020) < 2e-3


def test_near_duplicates(spark):
    df = segments_df(spark, [
        (1, [(7, 51), (7.001, 51)]),
        (2, [(7.001, 51), (7, 51)]),                 # exact reverse copy
        (3, [(7, 51.000005), (7.001, 51.000005)]),   # 0.56 m beside
        (4, [(7, 51.00004), (7.001, 51.00004)]),     # 4.4 m beside: a second track
        (5, [(7, 51), (7.0005, 51)]),                # half of segment 1
    ])
    got = {(r["segment_a"], r["segment_b"]): r["hausdorff_m"] for r in
           near_duplicates.near_duplicate_segments(df, 1.0).collect()}
    assert set(got) == {(1, 2), (1, 3), (2, 3)}
    assert got[(1, 2)] < 1e-6 and abs(got[(1, 3)] - 0.5562) < 2e-3


def test_type_suggestions_held_out_accuracy(spark, small_dir):
    segs = read_segments(spark, small_dir)
    clean = segs.where(F.col("railway_type").isin(predict.CLEAN_TYPES))
    hidden = clean.where(F.xxhash64("segment_id") % 5 == 0).select("segment_id", F.col("railway_type").alias("truth"))
    masked = segs.join(hidden.select("segment_id", F.lit(True).alias("_h")), "segment_id", "left") \
        .withColumn("railway_type", F.when(F.col("_h"), F.lit(None)).otherwise(F.col("railway_type"))).drop("_h")
    masked = spark.createDataFrame(masked.select(*schemas.SEGMENTS.fieldNames()).rdd, schemas.SEGMENTS)
    got = predict.predict_railway_type(masked).join(hidden, "segment_id").collect()
    assert got, "no held-out rows"
    right = sum(1 for r in got if r["suggested_type"] == r["truth"])
    assert right / len(got) >= 0.8


def test_misspelt_types_are_normalised(spark):
    df = segments_df(spark, [(1, [(7, 51), (7.001, 51)], "Rail"), (2, [(8, 51), (8.001, 51)], "light rail"),
                             (3, [(9, 51), (9.001, 51)], "tram")])
    got = {r["segment_id"]: (r["suggested_type"], r["method"]) for r in
           predict.predict_railway_type(df, use_model=False).collect()}
    assert got == {1: ("rail", "spelling"), 2: ("light_rail", "spelling")}


def test_near_duplicate_blocking_loses_nothing(spark, small_dir):
    """All pairs compared directly (loose 50 m box prefilter only) give the same pairs as the blocked join."""
    import itertools

    segs = read_segments(spark, small_dir)
    lines = {}
    for r in segs.collect():
        g = r["geom"]
        if g and all(p is not None and p["lon"] is not None and p["lat"] is not None
                     and abs(p["lon"]) <= 180 and abs(p["lat"]) <= 90 for p in g):
            pts = [(p["lon"], p["lat"]) for p in g]
            if len(set(pts)) >= 2:
                lines[r["segment_id"]] = pts
    box = {k: (min(x for x, _ in v), min(y for _, y in v), max(x for x, _ in v), max(y for _, y in v))
           for k, v in lines.items()}
    want = set()
    for a, b in itertools.combinations(sorted(lines), 2):
        if max(abs(p - q) for p, q in zip(box[a], box[b])) > 0.0005:
            continue
        la, lb = lines[a], lines[b]
        d = hausdorff_m([p[0] for p in la], [p[1] for p in la], [p[0] for p in lb], [p[1] for p in lb], 1.01)
        if d <= 1.0:
            want.add((a, b))
    got = {(r["segment_a"], r["segment_b"]) for r in near_duplicates.near_duplicate_segments(segs, 1.0).collect()}
    assert got == want


def test_thousands_of_stations_on_one_point(spark):
    n = 3000
    point = F.struct(F.lit(0.0).alias("lon"), F.lit(-0.0).alias("lat"))
    stations = spark.range(n).select(F.col("id").alias("station_id"), F.concat(F.lit("Halt "), F.col("id") % 3).alias("name"), point.alias("geom"))
    found = validation.duplicate_stations(stations).agg(
        F.count("*"), F.count_distinct("station_a", "station_b"), F.count_if("same_name")).first()
    assert tuple(found) == (n * (n - 1) // 2, n * (n - 1) // 2, 3 * (1000 * 999 // 2))


def test_near_duplicates_of_lines_with_a_vertex_at_zero(spark):
    track = [(8.0, 47.0), (8.001, 47.0)]
    lines = [(1, track), (2, [(8.0, 47.000001), (8.001, 47.000001)]), (3, [*track, (0.0, 0.0)]),
             (4, [*track, (0.000001, 0.0)]), (5, [*track, (0.1, 0.0)]), (6, [(8.0, 47.0), (8.3, 47.0)]), (7, [(8.3, 47.0), (8.0, 47.0)])]
    found = near_duplicates.near_duplicate_segments(segments_df(spark, lines)).collect()
    assert sorted((r.segment_a, r.segment_b) for r in found) == [(1, 2), (3, 4), (6, 7)]
