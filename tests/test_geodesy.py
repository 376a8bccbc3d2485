"""Distances against known WGS84 values and an independent Vincenty implementation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from railcheck.functions import geodesy as G

A, FL = 6378137.0, 1 / 298.257223563
B = A * (1 - FL)


def vincenty(l1, p1, l2, p2):
    """Vincenty's inverse formula, iterated to convergence (an independent check, tests only)."""
    L = np.radians(l2 - l1)
    u1, u2 = np.arctan((1 - FL) * np.tan(np.radians(p1))), np.arctan((1 - FL) * np.tan(np.radians(p2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = L
    for _ in range(200):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = np.arctan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * su1 * su2 / c2a if c2a else 0.0
        C = FL / 16 * c2a * (4 + FL * (4 - 3 * c2a))
        lam = L + (1 - C) * FL * sa * (sig + C * ss * (c2m + C * cs * (-1 + 2 * c2m ** 2)))
    u = c2a * (A * A - B * B) / (B * B)
    Ak = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    Bk = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    ds = Bk * ss * (c2m + Bk / 4 * (cs * (-1 + 2 * c2m ** 2) - Bk / 6 * c2m * (-3 + 4 * ss ** 2) * (-3 + 4 * c2m ** 2)))
    return B * Ak * (sig - ds)


def test_distance_matches_vincenty_at_all_ranges(spark):
    rng = np.random.default_rng(7)
    rows = []
    for scale in (5.0, 50.0, 1e3, 1e4, 1e5, 1.2e5, 1e6, 5e6, 1e7, 1.5e7):
        for _ in range(40):
            lon, lat = rng.uniform(-179, 179), rng.uniform(-80, 80)
            ang = scale / 6371e3
            brg = rng.uniform(0, 2 * np.pi)
            p1, l1 = np.radians(lat), np.radians(lon)
            p2 = np.arcsin(np.sin(p1) * np.cos(ang) + np.cos(p1) * np.sin(ang) * np.cos(brg))
            l2 = l1 + np.arctan2(np.sin(brg) * np.sin(ang) * np.cos(p1), np.cos(ang) - np.sin(p1) * np.sin(p2))
            rows.append((float(lon), float(lat), float((np.degrees(l2) + 540) % 360 - 180), float(np.degrees(p2))))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = G.with_distance(df, "a", "b", "c", "d", "m").collect()
    for r in got:
        want = vincenty(r["a"], r["b"], r["c"], r["d"])
        assert abs(r["m"] - want) <= max(1e-3, 2e-7 * want), (r, want)


@pytest.mark.parametrize("station,edge,metres,tol", [
    ((7, 51), ((7, 51), (7.01, 51)), 0.0, 1e-3),
    ((7.005, 51.0004), ((7, 51), (7.01, 51)), 44.4874, 1e-3),
    ((7.005, 51.0005), ((7, 51), (7.01, 51)), 55.6123, 1e-3),
    ((7.011, 51), ((7, 51), (7.01, 51)), 70.1977, 1e-3),
    ((7.005, 51.5), ((7, 51), (7.01, 51)), 55626.5173, 0.02),
    ((7.5, 51), ((7, 51), (8, 51)), 119.019, 0.001),     # the edge bows north of its parallel
    ((7.3, 51.2), ((7, 51), (7, 51)), None, None),        # zero-length edge is a point
])
def test_point_edge_distance(spark, station, edge, metres, tol):
    (ulon, ulat), (vlon, vlat) = edge
    df = spark.createDataFrame([(float(station[0]), float(station[1]), float(ulon), float(ulat), float(vlon), float(vlat))],
                               "p double, q double, a double, b double, c double, d double")
    got = G.with_point_edge_distance(df, "p", "q", "a", "b", "c", "d", "m").first()["m"]
    if metres is None:
        metres, tol = vincenty(station[0], station[1], ulon, ulat), 1e-3
    assert abs(got - metres) <= tol


def test_valid_point_rejects_nan_and_range(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 1.0), (181.0, 0.0), (0.0, -90.5), (None, 1.0)], "x double, y double")
    got = [r[0] for r in df.select(G.valid_lon_lat(F.col("x"), F.col("y"))).collect()]
    assert got == [True, False, False, False, False]
