"""Connected components against a union-find over exact shared endpoints."""

from __future__ import annotations

from railcheck.operators import components
from railcheck.operators.endpoints import segment_endpoints
from railcheck.sources.tables import read_segments

from .conftest import segments_df


def _union_find(ends):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_point = {}
    for sid, lon, lat in ends:
        parent.setdefault(sid, sid)
        by_point.setdefault((lon + 0.0, lat + 0.0), []).append(sid)
    for sids in by_point.values():
        for other in sids[1:]:
            a, b = find(sids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for sid in parent:
        groups.setdefault(find(sid), []).append(sid)
    return {sid: min(members) for members in groups.values() for sid in members}


def test_matches_union_find(spark, small_dir):
    segs = read_segments(spark, small_dir)
    ends = [(r["segment_id"], r["pt"]["lon"], r["pt"]["lat"]) for r in segment_endpoints(segs).collect()]
    want = _union_find(ends)
    got = {r["segment_id"]: r["component_id"] for r in components.network_components(segs).collect()}
    assert got == want


def test_chain_with_shuffled_ids(spark):
    ids = [50, 3, 41, 7, 29, 1, 33, 12]
    rows = [(sid, [(7 + i * 0.001, 51), (7 + (i + 1) * 0.001, 51)]) for i, sid in enumerate(ids)]
    rows.append((99, [(8, 51), (8.001, 51)]))
    rows.append((100, [(7.0000001, 51), (6.999, 51)]))   # a gap does not link
    got = {r["segment_id"]: r["component_id"] for r in components.network_components(segments_df(spark, rows)).collect()}
    assert all(got[sid] == 1 for sid in ids) and got[99] == 99 and got[100] == 100
    summary = {r["component_id"]: (r["segment_count"], r["dangling_count"])
               for r in components.component_summary(segments_df(spark, rows)).collect()}
    assert summary[1] == (8, 2) and summary[99] == (1, 2)
