"""Gaps closed by moving loose ends."""

from __future__ import annotations

from railcheck.operators.mending import end_moves, with_moved_ends

from .conftest import segments_df


def test_loose_ends_join_their_nearest_partner_ahead(spark):
    # 0.00001 degrees are about 1.1 m on the equator.
    tracks = segments_df(spark, [
        (1, [(0, 0), (0.01, 0)]), (2, [(0.01002, 0), (0.02, 0)]),          # a gap of 2.2 m
        (3, [(0.01, 0.00001), (0, 0.00001)]),                              # beside track 1, ends with it: no way on
        (4, [(1, 0), (1.01, 0)]), (5, [(1.02, 0), (1.01003, 0)]), (6, [(1.01001, 0.00001), (1.02, 0.001)]),  # 6 is nearer to 4
        (7, [(2, 0), (2.01, 0)]), (8, [(2.01002, 0), (2.02, 0)]), (9, [(2.01002, 1), (2.01002, 0), (2.01, -1)]),  # 9 passes through 8's end
        (10, [(3, 0), (3.01, 0)]), (11, [(3.01006, 0), (3.02, 0)]),        # 6.7 m apart
        (12, [(4, 0), (4.01, 0), (4.01, 0.01), (4.00001, 0.00001)]),       # both ends are its own
    ])
    moves = end_moves(tracks)
    assert sorted((r["segment_id"], r["kind"], r["to_segment"], r["to_kind"]) for r in moves.collect()) == [(2, "start", 1, "end"), (6, "start", 4, "end")]
    before = {r["segment_id"]: [tuple(p) for p in r["geom"]] for r in tracks.collect()}
    after = {r["segment_id"]: [tuple(p) for p in r["geom"]] for r in with_moved_ends(tracks, moves).collect()}
    assert after == before | {2: [(0.01, 0.0), (0.02, 0.0)], 6: [(1.01, 0.0), (1.02, 0.001)]}
    assert end_moves(tracks.limit(0)).count() == 0
