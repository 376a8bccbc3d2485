"""Hausdorff distance between two short polylines on the WGS84 ellipsoid.

Both lines are projected with a gnomonic projection centred between them
(great circles become straight lines, so every edge stays an exact segment)
and scaled by the ellipsoid's meridian and prime-vertical radii at the centre,
which makes the plane metric in metres to about 1e-6 relative within a few
kilometres of the centre.

The directed distance max_{a in A} min_{b in B} |a - b| is found by branch and
bound over A's edges.  Along one edge, the distance to one segment of B is
convex, so on an interval it is at most the larger of its end values; the
least such bound over B's segments bounds the whole interval.  Intervals whose
bound cannot beat the best value found so far (plus ``tol``) are dropped;
the rest are halved.  The search stops early once the distance exceeds
``cap``, which is all a tolerance test needs.
"""

from __future__ import annotations

import math

import numpy as np

WGS84_A = 6378137.0
WGS84_E2 = (1.0 / 298.257223563) * (2.0 - 1.0 / 298.257223563)


def _unit(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    lam, phi = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=-1)


def project(lon_a, lat_a, lon_b, lat_b):
    """Both lines in a local plane, metres."""
    ua, ub = _unit(np.asarray(lon_a, float), np.asarray(lat_a, float)), _unit(np.asarray(lon_b, float), np.asarray(lat_b, float))
    c = np.concatenate([ua, ub]).mean(axis=0)
    c /= np.linalg.norm(c)
    phi0 = math.asin(max(-1.0, min(1.0, c[2])))
    lam0 = math.atan2(c[1], c[0])
    east = np.array([-math.sin(lam0), math.cos(lam0), 0.0])
    north = np.array([-math.sin(phi0) * math.cos(lam0), -math.sin(phi0) * math.sin(lam0), math.cos(phi0)])
    w = 1.0 - WGS84_E2 * math.sin(phi0) ** 2
    n_radius = WGS84_A / math.sqrt(w)
    m_radius = WGS84_A * (1.0 - WGS84_E2) / w ** 1.5

    def plane(u):
        d = u @ c
        return np.stack([(u @ east) / d * n_radius, (u @ north) / d * m_radius], axis=-1)

    return plane(ua), plane(ub)


def _seg_dist(p: np.ndarray, s0: np.ndarray, s1: np.ndarray) -> np.ndarray:
    """Distances from points ``p`` (k, 2) to segments (m, 2)-(m, 2): shape (k, m)."""
    d = s1 - s0
    dd = (d * d).sum(axis=1)
    rel = p[:, None, :] - s0[None, :, :]
    t = np.where(dd > 0, (rel * d[None, :, :]).sum(axis=2) / np.where(dd > 0, dd, 1.0), 0.0)
    t = np.clip(t, 0.0, 1.0)
    foot = s0[None, :, :] + t[:, :, None] * d[None, :, :]
    return np.sqrt(((p[:, None, :] - foot) ** 2).sum(axis=2))


def directed(a: np.ndarray, b: np.ndarray, cap: float, tol: float = 5e-4) -> float:
    """max over points of polyline ``a`` of the distance to polyline ``b`` (planar)."""
    s0, s1 = (b[:-1], b[1:]) if len(b) > 1 else (b, b)
    dv = _seg_dist(a, s0, s1)
    best = float(dv.min(axis=1).max())
    if best > cap:
        return best
    stack = [(a[i], a[i + 1], dv[i], dv[i + 1]) for i in range(len(a) - 1)]
    while stack:
        p, q, dp, dq = stack.pop()
        bound = float(np.maximum(dp, dq).min())
        # The bound exceeds the best by at most the interval's length, so halving always ends.
        if bound <= best + tol:
            continue
        m = (p + q) / 2.0
        dm = _seg_dist(m[None, :], s0, s1)[0]
        best = max(best, float(dm.min()))
        if best > cap:
            return best
        stack.append((p, m, dp, dm))
        stack.append((m, q, dm, dq))
    return best


def hausdorff_m(lon_a, lat_a, lon_b, lat_b, cap: float = math.inf) -> float:
    """Symmetric Hausdorff distance in metres (exact to about 1 mm below ``cap``)."""
    a, b = project(lon_a, lat_a, lon_b, lat_b)
    h = directed(a, b, cap)
    if h > cap:
        return h
    return max(h, directed(b, a, cap))
