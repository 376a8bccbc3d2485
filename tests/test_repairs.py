"""Swapped coordinates, the clean track table, gap chains, mistagged stations and GeoJSON extracts."""

from __future__ import annotations

import json

from railcheck import schemas
from railcheck.operators import predict
from railcheck.operators.gaps import gap_chains
from railcheck.plans import load

from .conftest import segments_df


def test_gap_chains_follow_shared_segments(spark):
    # 0.00003 degrees of longitude are about 2 m here.
    segments = segments_df(spark, [(3, [(7, 51), (7.01, 51)]), (2, [(7.01003, 51), (7.02, 51)]), (5, [(7.02003, 51), (7.03, 51)]),
                                   (8, [(8, 51), (8.01, 51)]), (9, [(8.01003, 51), (8.02, 51)]), (1, [(7.03, 51), (7.04, 51)])])
    got = sorted((r["segment_a"], r["segment_b"], r["chain_id"], r["gap_count"], r["segment_count"])
                 for r in gap_chains(segments).collect())
    # Segment 1 starts exactly where 5 ends: no gap, so it is no part of the chain.
    assert got == [(2, 3, 2, 2, 3), (2, 5, 2, 2, 3), (8, 9, 8, 1, 2)]


def test_geojson_load_takes_latest_railway_rows(spark, tmp_path):
    def feature(osm_id, version, kind, coordinates, **tags):
        return json.dumps({"type": "Feature", "geometry": kind and {"type": kind, "coordinates": coordinates}, "properties": {
            "element_type": "way", "osm_id": osm_id, "version": version, "tags": tags}})

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.geojsonl").write_text("\n".join([
        feature(1, 2, "MultiLineString", [[[7, 51], [7.1, 51]], [[8, 51], [None, 51]]], railway="rail", name=' "A"\n'),
        feature(1, 1, "LineString", [[1, 1], [2, 2]], railway="rail"),
        feature(2, 1, "LineString", [[1, 1], [2, 2]], railway="rail"), feature(2, 2, "LineString", [[1, 1], [2, 2]], railway="disused"),
        feature(3, 1, "LineString", [], railway="tram"), feature(4, 1, None, None, railway="tram"),
        feature(5, 1, "Point", [7.123456789012345, 51], railway="halt"), feature(5, 1, "Point", [7.123456789012345, 51], railway="halt")]))
    got = load.load_geojson(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    rows = sorted((r["table_name"], r["osm_id"], r["part_index"], r["railway_type"], r["name"], r["geom"] and [tuple(p) for p in r["geom"]])
                  for r in got)
    assert rows == [("segments", 1, 0, "rail", ' "A"\n', [(7.0, 51.0), (7.1, 51.0)]), ("segments", 1, 1, "rail", ' "A"\n', None),
                    ("stations", 5, 0, None, None, [(7.123456789012345, 51.0)])]


def test_load_keeps_whole_features_that_touch_the_area(spark):
    areas = spark.createDataFrame([("a", [[(7.0, 51.0), (8.0, 51.0), (8.0, 52.0), (7.0, 52.0), (7.0, 51.0)]])], schemas.AREAS)

    def way(osm_id, *line, version=1, railway="rail"):
        return "way", osm_id, version, None, {"railway": railway}, ("LineString", [[(float(x), float(y)) for x, y in line]])

    rows = [way(1, (6, 51.5), (9, 51.5)), way(2, (7.5, 51.5), (7.6, 51.5)), way(3, (9, 51), (9, 52)),
            way(4, (7.5, 51.5), (7.6, 51.5)), way(4, (9, 51), (9, 52), version=2), way(5, (7.5, 51.5), (7.6, 51.5), railway="Rail"),
            ("node", 6, 1, None, {"railway": "station"}, ("Point", [[(7.5, 51.5)]])),
            ("node", 7, 1, None, {"railway": "station"}, ("Point", [[(6.5, 51.5)]])), ("way", 8, 1, None, {"railway": "rail"}, None)]
    segments, stations = load.load_network(spark.createDataFrame(rows, schemas.FEATURES), areas, "a")
    assert [(r["segment_id"], r["osm_id"], len(r["geom"])) for r in segments.orderBy("segment_id").collect()] == [(1, 1, 2), (2, 2, 2)]
    assert [r["osm_id"] for r in stations.collect()] == [6]


def test_type_suggestions_without_any_clean_type(spark):
    segments = segments_df(spark, [(1, [(7, 51), (7.1, 51)], "unknown"), (2, [(8, 51), (8.1, 51)], "Rail")])
    got = {r["segment_id"]: r["suggested_type"] for r in predict.predict_railway_type(segments).collect()}
    assert got == {1: None, 2: "rail"}
