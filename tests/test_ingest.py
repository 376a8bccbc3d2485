"""From raw features, nodes and ways to segments and stations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railcheck import schemas
from railcheck.operators import ingest
from railcheck.plans.load import network_from_ways

T0 = dt.datetime(2020, 1, 1)


def feature(et, oid, tags, gtype, parts, version=1):
    geometry = None if gtype is None else (gtype, [[(float(x), float(y)) for x, y in part] for part in parts])
    return (et, oid, version, T0, tags, geometry)


LINE = [[(7, 51), (7.001, 51)]]


def _features(spark):
    rows = [
        feature("way", 1, {"railway": "rail"}, "LineString", LINE),
        feature("way", 2, {"railway": "tram"}, "LineString", LINE),
        feature("way", 3, {"railway": "light_rail"}, "LineString", LINE),
        feature("way", 4, {"railway": "narrow_gauge", "name": "Bimmelbahn"}, "LineString", LINE),
        feature("way", 5, {"railway": "subway"}, "LineString", LINE),
        feature("way", 6, {"railway": "abandoned"}, "LineString", LINE),
        feature("way", 7, {"highway": "primary"}, "LineString", LINE),
        feature("relation", 8, {"railway": "rail"}, "MultiLineString", LINE + [[(7.002, 51), (7.003, 51)]]),
        feature("node", 9, {"railway": "rail"}, "Point", [[(7, 51)]]),
        feature("way", 10, {"railway": "station"}, "Polygon", [[(7, 51), (7.001, 51), (7, 51.001), (7, 51)]]),
        feature("node", 11, {"railway": "tram_stop"}, "Point", [[(7, 51)]]),
        feature("node", 12, {"railway": "station", "name": "Hbf"}, "Point", [[(7, 51)]]),
        feature("node", 13, {"railway": "halt"}, "Point", [[(7.1, 51)]]),
        feature("way", 14, {"Railway": "rail"}, "LineString", LINE),                    # mis-cased key
        feature("way", 15, {"railway": "Rail"}, "LineString", LINE),                    # mis-cased value
        feature("way", 16, {"railway": "rail"}, "LineString", [[(7, 51), (float("nan"), 51)]]),
        feature("way", 1, {"railway": "construction"}, "LineString", LINE, version=0),  # older version, late
        feature("way", 2, {"railway": "tram"}, "LineString", LINE),                     # exact repeat
        feature("way", 17, {"railway": "rail"}, None, []),                              # NULL geometry
    ]
    return spark.createDataFrame(rows, schemas.FEATURES)


def test_segments_and_stations(spark):
    feats = _features(spark)
    segs = ingest.features_to_segments(feats).orderBy("segment_id").collect()
    assert [(r["osm_id"], r["railway_type"]) for r in segs] == [
        (8, "rail"), (8, "rail"), (1, "rail"), (2, "tram"), (3, "light_rail"), (4, "narrow_gauge"), (16, "rail")]
    assert [r["segment_id"] for r in segs] == list(range(1, 8))
    assert segs[-1]["geom"] is None and segs[5]["name"] == "Bimmelbahn"
    st = ingest.features_to_stations(feats).orderBy("station_id").collect()
    assert [(r["station_id"], r["osm_id"], r["name"]) for r in st] == [(1, 12, "Hbf"), (2, 13, None)]


def test_ids_do_not_depend_on_partitioning(spark):
    feats = _features(spark)
    a = {(r["osm_id"], r["segment_id"]) for r in ingest.features_to_segments(feats).collect()}
    b = {(r["osm_id"], r["segment_id"]) for r in ingest.features_to_segments(
        feats.repartition(5).orderBy(F.rand(3))).collect()}
    assert a == b


def test_rejects(spark):
    got = sorted((r["osm_id"], r["version"], r["reason"]) for r in ingest.load_rejects(_features(spark)).collect())
    assert got == sorted([(1, 0, "superseded"), (2, 1, "repeat"), (5, 1, "other_tag"), (6, 1, "other_tag"),
                          (7, 1, "other_tag"), (9, 1, "wrong_geometry"), (10, 1, "wrong_geometry"),
                          (11, 1, "other_tag"), (14, 1, "other_tag"), (15, 1, "other_tag"),
                          (17, 1, "wrong_geometry")])


def test_explode_and_clean(spark):
    feats = _features(spark)
    parts = ingest.explode_track_lines(feats).where("osm_id = 8").orderBy("part_index").collect()
    assert [r["part_index"] for r in parts] == [0, 1]
    cleaned = {r["osm_id"]: r["geometry"] for r in ingest.clean_geometry(feats).collect()}
    assert cleaned[16] is None and cleaned[1] is not None


def test_ways(spark):
    nodes = spark.createDataFrame([
        (1, 1, T0, 7.0, 51.0, None), (2, 1, T0, 7.001, 51.0, None), (3, 1, T0, 7.002, 51.0, None),
        (3, 1, T0, 7.002, 51.0, None), (4, 1, T0, 7.1, 51.0, {"railway": "station", "name": "Nord"}),
    ], schemas.NODES)
    ways = spark.createDataFrame([
        (10, 2, T0, [3, 1, 2, 3], {"railway": "rail"}),
        (10, 1, T0, [3, 1], {"railway": "construction"}),
        (11, 1, T0, [1, 99], {"railway": "rail"}),
        (12, 1, T0, [1], {"railway": "rail"}),
    ], schemas.WAYS)
    built = ingest.assemble_ways(nodes, ways).collect()
    assert [r["osm_id"] for r in built] == [10]
    assert [(p["lon"], p["lat"]) for p in built[0]["geometry"]["parts"][0]] == [
        (7.002, 51.0), (7.0, 51.0), (7.001, 51.0), (7.002, 51.0)]
    refs = [(r["way_id"], r["node_id"], r["position"]) for r in ingest.unresolved_way_refs(nodes, ways).collect()]
    assert refs == [(11, 99, 1)]
    segments, stations, dropped = network_from_ways(nodes, ways)
    assert segments.count() == 1 and stations.first()["name"] == "Nord"
    assert dropped.first()["way_id"] == 11
