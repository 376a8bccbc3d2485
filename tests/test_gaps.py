"""Endpoint gaps: hand-made cases, the plain-SQL check and a brute-force count."""

from __future__ import annotations

import numpy as np
import pytest

from railcheck.operators import gaps as gap_ops
from railcheck.operators.endpoints import DANGLING_ENDPOINTS_SQL, SEGMENT_ENDPOINTS_SQL, dangling_endpoints, segment_endpoints
from railcheck.sources.tables import read_segments

from .conftest import duck, segments_df

A = [(7, 51), (7.001, 51)]


@pytest.mark.parametrize("rows,expected", [
    ([(1, A), (2, [(7.001, 51), (7.002, 51)])], []),                                   # connected
    ([(1, A), (2, [(7.00104, 51), (7.002, 51)])], [2.8079]),                           # plain gap
    ([(1, A), (2, [(7.00107, 51), (7.002, 51)])], [4.9138]),                           # just inside
    ([(1, A), (2, [(7.0010713, 51), (7.002, 51)])], []),                               # just outside
    ([(1, A), (2, [(7, 51.000036), (7.001, 51.000036)])], [4.0049, 4.0049]),           # parallel tracks
    ([(1, A), (2, [(7.001, 51), (7.00104, 51)]), (3, [(7.00104, 51), (7.002, 51)])],
     [2.8079, 2.8079, 2.8079]),                                                        # short connected link
    ([(1, [(7, 51), (7.00002, 51)]), (2, [(7, 51.00002), (7.00002, 51.00002)])],
     [2.2250, 2.2250, 2.6309, 2.6309]),                                                # two tiny segments
    ([(1, A), (2, [(7.0005, 51.00001), (7.0005, 51.001)])], []),                       # stops near a middle
    ([(1, [(7, 51), (7.001, 51), (7.001, 51.001), (7, 51.00002)])], []),               # almost closed loop
    ([(1, [(179.999, 0), (179.99999, 0)]), (2, [(-179.99999, 0), (-179.999, 0)])], [2.2264]),
    ([(1, [(0, 89.999), (0, 89.99999)]), (2, [(180, 89.99999), (180, 89.999)])], [2.2339]),
])
def test_gap_cases(spark, rows, expected):
    got = sorted(r["distance_m"] for r in gap_ops.endpoint_gaps(segments_df(spark, rows), 5.0).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, sorted(expected)):
        assert abs(g - e) < 1e-3


def test_threshold_is_inclusive(spark):
    rows = [(1, A), (2, [(7.00107, 51), (7.002, 51)])]
    d = gap_ops.endpoint_gaps(segments_df(spark, rows), 5.0).first()["distance_m"]
    assert gap_ops.endpoint_gaps(segments_df(spark, rows), d).count() == 1


def test_position_text(spark):
    rows = [(1, A), (2, [(7.00104, 51), (7.002, 51)])]
    r = gap_ops.endpoint_gaps(segments_df(spark, rows), 5.0).first()
    assert r["position_wkt"] == "POINT(7.00102 51)"
    assert (r["segment_a"], r["kind_a"], r["segment_b"], r["kind_b"]) == (1, "end", 2, "start")
    antimeridian = [(1, [(179.999, 0), (179.99999, 0)]), (2, [(-179.99999, 0), (-179.999, 0)])]
    assert gap_ops.endpoint_gaps(segments_df(spark, antimeridian), 5.0).first()["position_wkt"] == "POINT(0 0)"


def _key(rows):
    return sorted((r[0], r[1], r[2], r[3]) for r in rows)


def test_gaps_match_sql(spark, small_dir):
    got = gap_ops.endpoint_gaps(read_segments(spark, small_dir), 5.0).collect()
    want = duck(small_dir).execute(gap_ops.ENDPOINT_GAPS_SQL).fetchall()
    assert _key(got) == _key(want)
    wpos = {(r[0], r[1], r[2], r[3]): r[5] for r in want}
    for r in got:
        assert r["position_wkt"] == wpos[(r[0], r[1], r[2], r[3])]


def _ecef(lon, lat):
    a, e2 = 6378137.0, (1 / 298.257223563) * (2 - 1 / 298.257223563)
    phi, lam = np.radians(lat), np.radians(lon)
    n = a / np.sqrt(1 - e2 * np.sin(phi) ** 2)
    return np.stack([n * np.cos(phi) * np.cos(lam), n * np.cos(phi) * np.sin(lam), n * (1 - e2) * np.sin(phi)], axis=1)


def test_gaps_brute_force_on_odd_rows(spark, odd_dir):
    """Every endpoint pair compared (vectorised), over the table with odd rows."""
    segs = read_segments(spark, odd_dir)
    ends = segment_endpoints(segs).collect()
    sid = np.array([e["segment_id"] for e in ends])
    lon = np.array([e["pt"]["lon"] + 0.0 for e in ends])
    lat = np.array([e["pt"]["lat"] + 0.0 for e in ends])
    xyz = _ecef(lon, lat)
    count = 0
    for i in range(len(ends)):
        j = np.arange(i + 1, len(ends))
        c = np.sqrt(((xyz[j] - xyz[i]) ** 2).sum(axis=1))
        d = 2 * 6371008.8 * np.arcsin(np.minimum(c / (2 * 6371008.8), 1.0))
        keep = (d <= 5.0) & (sid[j] != sid[i]) & ((lon[j] != lon[i]) | (lat[j] != lat[i]))
        count += int(keep.sum())
    assert gap_ops.endpoint_gaps(segs, 5.0).count() == count


def test_endpoints_and_dangling_match_sql(spark, small_dir):
    segs = read_segments(spark, small_dir)
    con = duck(small_dir)
    got = sorted((r[0], r[1]) for r in segment_endpoints(segs).collect())
    assert got == sorted((r[0], r[1]) for r in con.execute(SEGMENT_ENDPOINTS_SQL).fetchall())
    got = sorted((r[0], r[1]) for r in dangling_endpoints(segs).collect())
    assert got == sorted((r[0], r[1]) for r in con.execute(DANGLING_ENDPOINTS_SQL).fetchall())


def test_plan_has_no_cartesian_product(spark, small_dir):
    plan = gap_ops.endpoint_gaps(read_segments(spark, small_dir), 5.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_gap_count_without_expansion(spark, odd_dir):
    segs = read_segments(spark, odd_dir)
    assert gap_ops.endpoint_gap_count(segs, 5.0).first()["hit_count"] == gap_ops.endpoint_gaps(segs, 5.0).count()


def test_busy_junction(spark):
    """Many segments ending on one point next to another busy point."""
    rows = [(i, [(7.0, 51.0), (7.0 + 0.001 * (i + 1), 51.001)]) for i in range(30)]
    rows += [(100 + i, [(7.00003, 51.0), (7.0 - 0.001 * (i + 1), 50.999)]) for i in range(20)]
    rows.append((200, [(7.0, 51.0), (7.00003, 51.0)]))     # spans the two points by itself
    df = segments_df(spark, rows)
    n = gap_ops.endpoint_gaps(df, 5.0).count()
    assert n == 31 * 21 - 1
    assert gap_ops.endpoint_gap_count(df, 5.0).first()["hit_count"] == n
