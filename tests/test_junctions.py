"""Missed junctions, crossings, gauge breaks, bridges between components and gap history."""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone
from itertools import combinations

import numpy as np

from railcheck import schemas
from railcheck.operators.bridges import component_bridges
from railcheck.operators.gaps import endpoint_gaps
from railcheck.operators.history import gap_changes
from railcheck.operators.junctions import gauge_breaks, missed_junctions, track_crossings

from .conftest import segments_df

M = 1 / 111250.0  # a metre in degrees of latitude, about


def at(x: float, y: float) -> tuple[float, float]:
    """A point x metres east and y metres north of 7 E, 51 N."""
    return 7 + x * M / math.cos(math.radians(51)), 51 + y * M


def random_lines(seed: int, count: int, snap: float) -> list[tuple[int, list[tuple[float, float]]]]:
    """Crooked lines of short edges on a small area; snapped vertices often coincide."""
    rng = random.Random(seed)
    lines = []
    for k in range(count):
        x, y, line = rng.uniform(0, 200), rng.uniform(0, 200), []
        for _ in range(rng.randint(1, 5)):
            line.append(at(round(x / snap) * snap, round(y / snap) * snap))
            x, y = x + rng.uniform(-60, 60), y + rng.uniform(-60, 60)
        lines.append((k, line))
    return lines + [(count, lines[0][1]), (count + 1, lines[1][1][::-1])]


def ecef(p) -> np.ndarray:
    lon, lat = math.radians(p[0]), math.radians(p[1])
    n = 6378137.0 / math.sqrt(1 - 0.0066943799901413165 * math.sin(lat) ** 2)
    return np.array([n * math.cos(lat) * math.cos(lon), n * math.cos(lat) * math.sin(lon), n * (1 - 0.0066943799901413165) * math.sin(lat)])


def to_edge(p, u, v) -> float:
    p, u, v = ecef(p), ecef(u), ecef(v)
    length2 = (v - u) @ (v - u)
    t = min(1.0, max(0.0, (p - u) @ (v - u) / length2)) if length2 else 0.0
    return float(np.linalg.norm(p - u - t * (v - u)))


def test_missed_junctions_match_brute_force(spark):
    lines = random_lines(1, 60, 2.0)
    vertices: dict = {}
    for k, line in lines:
        for p in line:
            vertices.setdefault(p, set()).add(k)
    expected = {}
    for k, line in lines:
        for kind, p in (("start", line[0]), ("end", line[-1])):
            if vertices[p] == {k}:
                for other, near in lines:
                    d = min(to_edge(p, u, v) for u, v in zip(near, near[1:] or near))
                    if other != k and d <= 5 and min(to_edge(p, q, q) for q in (near[0], near[-1])) > 5:
                        expected[k, kind, other] = d
    got = {(r["segment_id"], r["kind"], r["near_segment_id"]): r["distance_m"] for r in missed_junctions(segments_df(spark, lines)).collect()}
    assert len(expected) > 10 and got.keys() == expected.keys()
    assert all(abs(got[key] - d) < 0.001 for key, d in expected.items())


def test_missed_junction_beside_a_long_edge(spark):
    # Edges follow the ellipsoid, so the middle of a long edge lies north of the straight line between its ends.
    lines = [(1, [(7.0, 51.0), (7.4, 51.0)]), (2, [(7.2, 51.0), (7.2, 50.9)]), (3, [(7.4, 51.0), (7.4, 50.9)]),
             (4, [at(500, 300), at(500, 3)]), (5, [at(0, 0), at(500, 0), at(1000, 0)]), (6, [at(500, 0), at(500, -300)])]
    rows = {(r["segment_id"], r["near_segment_id"]): r for r in missed_junctions(segments_df(spark, lines), 40.0).collect()}
    assert abs(rows[2, 1]["distance_m"] - 19.04) < 0.05
    # Segment 6 starts on a vertex of 5, and 3 on an end of 1; 4 stops 3 m from that vertex.
    assert (4, 5) in rows and rows[4, 5]["kind"] == "end" and abs(rows[4, 5]["distance_m"] - 3) < 0.01
    assert not {(6, 5), (3, 1), (5, 4)} & rows.keys()


def test_crossings_match_brute_force(spark):
    lines = random_lines(2, 50, 5.0) + [(90, [(6.9, 50.9), (7.1, 51.1)]), (91, [(6.9, 51.1), (7.1, 50.9)]), (92, [at(3, 3)]), (93, None), (94, [])]

    def side(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    edges = [(k, i, u, v) for k, line in lines if line for i, (u, v) in enumerate(zip(line, line[1:]))]
    expected = {}
    for (k, i, a, b), (m, j, c, d) in combinations(edges, 2):
        if k != m and side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0:
            t = side(c, d, a) / (side(c, d, a) - side(c, d, b))
            expected[min((k, i), (m, j)) + max((k, i), (m, j))] = a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])
    rows = track_crossings(segments_df(spark, lines)).collect()
    got = {(r["segment_a"], r["edge_a"], r["segment_b"], r["edge_b"]): (r["lon"], r["lat"]) for r in rows}
    assert len(expected) > 50 and len(rows) == len(got) and got.keys() == expected.keys()
    assert all(np.allclose(got[key], point, rtol=0, atol=1e-9) for key, point in expected.items())


def test_crossings_leave_the_join_only_once(spark):
    # Two stacks of equal long edges share many cells near their common point.
    lines = [(k, [(7.0, 51.0), (7.1, 51.101)][::1 if k % 2 else -1]) for k in range(70)] + [(100 + k, [(7.0, 51.003), (7.1, 51.1)]) for k in range(66)]
    found = track_crossings(segments_df(spark, lines))
    rows = found.collect()
    assert len(rows) == 70 * 66 == len({(r["segment_a"], r["segment_b"]) for r in rows})
    assert all(r["segment_a"] < 100 <= r["segment_b"] for r in rows)
    # Dense networks have far more crossings than edges, so nothing may sort or move them.
    after = found._jdf.queryExecution().optimizedPlan().toString().split("Join ")
    assert len(after) == 2 and "Aggregate" not in after[0]


def test_gauge_breaks_compare_sets_of_gauges(spark):
    def way(osm_id, gauge, *line, version=1):
        tags = {"railway": "rail"} | ({} if gauge is None else {"gauge": gauge})
        return "way", osm_id, version, None, tags, ("LineString", [[(float(x), float(y)) for x, y in line]])

    rows = [way(1, "1435", (0, 0), (1, 1)), way(2, "1435;1000", (1, 1), (2, 2)), way(3, " 1000 ;", (1, 1), (3, 3)), way(4, None, (1, 1), (4, 4)),
            way(5, "; ", (1, 1), (5, 5)), way(6, "600", (1, 1), (-0.0, 0)), way(6, "600", (1, 1), (-0.0, 0)), way(7, "1435", (9, 9), (2, 2)),
            way(7, "1000", (9, 9), (2, 2), version=2), way(8, "600", (2, 2), (float("nan"), 1)),
            ("relation", 1, 1, None, {"railway": "tram", "gauge": "750"}, ("MultiLineString", [[(2.0, 2.0), (8.0, 8.0)], [(2.0, 2.0), (9.0, 8.0)]]))]
    rows += [way(100 + k, "1435", (1, 1), (20 + k, 20)) for k in range(30)]
    got = gauge_breaks(spark.createDataFrame(rows, schemas.FEATURES)).collect()
    pairs = sorted((r["osm_id_a"], r["osm_id_b"], r["lon"], r["gauge_a"], r["gauge_b"]) for r in got if r["osm_id_a"] < 100 and r["osm_id_b"] < 100)
    assert pairs == [(1, 2, 2.0, "750", "1435;1000"), (1, 3, 1.0, "1435", " 1000 ;"), (1, 6, 0.0, "1435", "600"), (1, 6, 1.0, "1435", "600"),
                     (1, 7, 2.0, "750", "1000"), (2, 6, 1.0, "1435;1000", "600"), (3, 6, 1.0, " 1000 ;", "600")]
    # The thirty tracks of one gauge meet both of another one, and never each other.
    assert len(got) == len(pairs) + 60


def test_bridges_take_the_least_of_equal_gaps(spark):
    lines = [(5, [at(0, 0), at(100, 0)]), (4, [at(100, 0), at(100, 50)]), (7, [at(103, 0), at(300, 0)]), (8, [at(103, 0), at(103, -90)]),
             (2, [at(100, 54), at(100, 60)]), (3, [at(300, 4), at(300, 2000)]), (9, [at(300, 4), at(300, 2000)])]
    rows = component_bridges(segments_df(spark, lines)).orderBy("position").collect()
    got = [(r["position"], r["component_a"], r["component_b"], r["segment_a"], r["kind_a"], r["segment_b"], r["kind_b"], round(r["distance_m"]), round(r["reconnected_m"], -1))
           for r in rows]
    # Pieces: {4, 5} of 150 m, {7, 8} of 287 m, {2} of 6 m and {3, 9}, two copies of 1,996 m.
    assert got == [(1, 3, 7, 3, "start", 7, "end", 4, 290), (2, 4, 7, 4, "start", 7, "start", 3, 150), (3, 2, 4, 2, "start", 4, "end", 4, 10)]


def test_bridges_are_the_shortest_gaps(spark):
    segments = segments_df(spark, random_lines(3, 80, 3.0))
    from railcheck.operators.components import network_components
    piece = {r["segment_id"]: r["component_id"] for r in network_components(segments).collect()}
    shortest: dict = {}
    for r in endpoint_gaps(segments).collect():
        pair = tuple(sorted((piece[r["segment_a"]], piece[r["segment_b"]])))
        if pair[0] != pair[1]:
            shortest.setdefault(pair, []).append((r["distance_m"], r["segment_a"], r["kind_a"], r["segment_b"], r["kind_b"]))
    expected = {}
    for pair, gaps in shortest.items():
        expected[pair] = min(gap[1:] for gap in gaps if gap[0] <= min(gaps)[0] * (1 + 1e-6))
    got = {(r["component_a"], r["component_b"]): (r["segment_a"], r["kind_a"], r["segment_b"], r["kind_b"]) for r in component_bridges(segments).collect()}
    assert len(expected) > 5 and got == expected


def test_gap_changes_follow_the_edit_history(spark):
    old, new = datetime(2020, 1, 1, tzinfo=timezone.utc), datetime(2025, 1, 1, tzinfo=timezone.utc)

    def way(osm_id, version, edited, *line, railway="rail"):
        return "way", osm_id, version, edited, {"railway": railway}, ("LineString", [[at(*p) for p in line]])

    rows = [way(1, 1, old, (0, 0), (100, 0)), way(2, 1, old, (103, 0), (200, 0)), way(2, 2, new, (100, 0), (200, 0)),
            way(3, 1, old, (204, 0), (300, 0)), way(3, 1, old, (204, 0), (300, 0)), way(4, 1, new, (302, 0), (400, 0)),
            way(5, 1, old, (0, 500), (100, 500)), way(6, 1, old, (102, 500), (200, 500)), way(6, 2, new, (104, 500), (200, 500)),
            way(7, 1, old, (202, 500), (300, 500)), way(7, 2, None, (900, 500), (950, 500)), way(8, 1, None, (98, 503), (98, 600))]
    got = {(r["osm_id_a"], r["kind_a"], r["osm_id_b"], r["kind_b"]): (r["status"], r["then_m"] and round(r["then_m"]), r["now_m"] and round(r["now_m"]))
           for r in gap_changes(spark.createDataFrame(rows, schemas.FEATURES), datetime(2024, 1, 1, tzinfo=timezone.utc)).collect()}
    assert got == {(1, "end", 2, "start"): ("fixed", 3, None), (2, "end", 3, "start"): ("open", 4, 4), (3, "end", 4, "start"): ("new", None, 2),
                   (5, "end", 6, "start"): ("open", 2, 4), (6, "end", 7, "start"): ("fixed", 2, None), (5, "end", 8, "start"): ("new", None, 4)}
