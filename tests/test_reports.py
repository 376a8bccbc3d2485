"""Lengths, summaries, rankings, CSV reports, map layers and the merge store."""

from __future__ import annotations

import datetime as dt
import os

from railcheck import schemas
from railcheck.operators.gaps import endpoint_gaps
from railcheck.plans import merge


def test_merge_keeps_newest_and_is_idempotent(spark, tmp_path):
    t = dt.datetime(2020, 1, 1)
    rows = [("way", 1, 2, t, {"railway": "rail"}, None), ("way", 1, 1, t, {"railway": "construction"}, None),
            ("node", 1, 1, t, {}, None)]
    store = str(tmp_path / "store")
    newer = spark.createDataFrame(rows[:1] + rows[2:], schemas.FEATURES)
    older = spark.createDataFrame(rows[1:2], schemas.FEATURES)
    merge.merge_feature_versions(spark, newer, store)
    merge.merge_feature_versions(spark, older, store)
    again = merge.merge_feature_versions(spark, newer, store)
    got = sorted((r["element_type"], r["osm_id"], r["version"]) for r in again.collect())
    assert got == [("node", 1, 1), ("way", 1, 2)]
