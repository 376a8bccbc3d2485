"""Distances on the WGS84 ellipsoid as plain Spark Column expressions.

Everything here builds ``Column`` objects from built-in functions, so it runs
inside the JVM (whole-stage code generation for flat columns, interpreted only
inside array lambdas) and needs no Python at execution time.

Method
------
* A point is placed in Earth-centred, Earth-fixed (ECEF) coordinates on the
  ellipsoid.  For two points the straight chord ``c`` between them is turned
  into an arc with ``2 R asin(c / 2R)``.  Up to 100 km this agrees with the
  ellipsoidal geodesic (Vincenty) within 1.1e-7 relative.
* Longer separations (remote stations) use Thomas's closed-form formula,
  within 1e-7 relative of Vincenty up to 15,000 km, with no iteration.
* An edge follows the ellipsoid in the plane through both its ends and the
  surface normal at its middle, which stays within millimetres of the geodesic
  over 100 km.  Point-to-edge distances take the foot of the perpendicular in
  that plane, clamp it to the edge, and measure the distance to it.
"""

from __future__ import annotations

from typing import Tuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m), flattening, first eccentricity squared,
# semi-minor axis, and the mean Earth radius used for the chord-to-arc step.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)
WGS84_B = WGS84_A * (1.0 - WGS84_F)
MEAN_RADIUS = 6371008.8

#: Chords longer than this (metres) are measured with :func:`long_distance`.
LONG_CHORD_M = 100000.0

Vec = Tuple[Column, Column, Column]


def _lit(x: float) -> Column:
    return F.lit(float(x))


def valid_lon_lat(lon: Column, lat: Column) -> Column:
    """True when both coordinates are non-NULL, finite and in range.

    Spark orders NaN above every number, so ``abs(NaN) <= 180`` is false and
    NaN / infinity fail the range test without a separate check.
    """
    return (lon.isNotNull() & lat.isNotNull()
            & (F.abs(lon) <= 180.0) & (F.abs(lat) <= 90.0))


def valid_point(p: Column) -> Column:
    return p.isNotNull() & valid_lon_lat(p["lon"], p["lat"])


def ecef(lon: Column, lat: Column) -> Vec:
    """Earth-centred coordinates in metres of a point on the ellipsoid."""
    phi = F.radians(lat)
    lam = F.radians(lon)
    sin_phi = F.sin(phi)
    n = _lit(WGS84_A) / F.sqrt(_lit(1.0) - _lit(WGS84_E2) * sin_phi * sin_phi)
    cos_phi = F.cos(phi)
    return (n * cos_phi * F.cos(lam), n * cos_phi * F.sin(lam),
            n * _lit(1.0 - WGS84_E2) * sin_phi)


def unit_vector(lon: Column, lat: Column) -> Vec:
    """Unit vector of geodetic latitude and longitude (for great circles)."""
    phi = F.radians(lat)
    lam = F.radians(lon)
    cos_phi = F.cos(phi)
    return cos_phi * F.cos(lam), cos_phi * F.sin(lam), F.sin(phi)


def norm3(v: Vec) -> Column:
    return F.sqrt(v[0] * v[0] + v[1] * v[1] + v[2] * v[2])


def chord(a: Vec, b: Vec) -> Column:
    return norm3((a[0] - b[0], a[1] - b[1], a[2] - b[2]))


def chord_to_arc(c: Column) -> Column:
    """Arc length of a chord on the mean sphere."""
    return _lit(2.0 * MEAN_RADIUS) * F.asin(F.least(c / _lit(2.0 * MEAN_RADIUS), _lit(1.0)))


def long_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Ellipsoidal distance in metres for long separations, in closed form.

    The central angle between reduced latitudes is corrected to second order
    in the flattening (P. D. Thomas, "Spheroidal geodesics, reference systems
    and local geometry", 1970).  It needs no iteration, so it compiles into
    flat generated code.
    """
    f = WGS84_F
    b1 = F.atan(_lit(1.0 - f) * F.tan(F.radians(lat1)))
    b2 = F.atan(_lit(1.0 - f) * F.tan(F.radians(lat2)))
    sin_mean2, sin_half2 = F.pow(F.sin((b1 + b2) / 2.0), 2), F.pow(F.sin((b2 - b1) / 2.0), 2)
    haversine = sin_half2 + (1.0 - sin_half2 - sin_mean2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2.0), 2)
    d = 2.0 * F.asin(F.sqrt(F.least(haversine, _lit(1.0))))
    u = 2.0 * sin_mean2 * (1.0 - sin_half2) / (1.0 - haversine)
    v = 2.0 * sin_half2 * (1.0 - sin_mean2) / haversine
    x, y, t, e = u + v, u - v, d / F.sin(d), 2.0 * F.cos(d)
    t4 = 4.0 * t * t
    first = (t * x - y) * (f / 4.0)
    second = (x * (t4 * e + (t - (t4 * e - e) / 2.0) * x) - y * (2.0 * t4 + e * y) + t4 * x * y) * (f * f / 64.0)
    return _lit(WGS84_A) * F.sin(d) * (t - first + second)


def distance_from_ecef(lon1: Column, lat1: Column, p1: Vec,
                       lon2: Column, lat2: Column, p2: Vec) -> Column:
    """Geodesic distance given both points' lon/lat and ECEF coordinates."""
    c = chord(p1, p2)
    return F.when(c <= LONG_CHORD_M, chord_to_arc(c)).otherwise(
        F.coalesce(F.nanvl(long_distance(lon1, lat1, lon2, lat2), F.lit(None).cast("double")), chord_to_arc(c)))


def distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Geodesic distance in metres between two lon/lat points."""
    return distance_from_ecef(lon1, lat1, ecef(lon1, lat1), lon2, lat2, ecef(lon2, lat2))


def point_distance(p: Column, q: Column) -> Column:
    """Geodesic distance in metres between two point structs."""
    return distance(p["lon"], p["lat"], q["lon"], q["lat"])


def line_length(line: Column) -> Column:
    """Sum of the geodesic lengths of a line's edges; 0 for a single vertex.

    The caller decides validity; this only sums.  Each vertex is placed in
    Earth-centred coordinates once (``transform``), then ``zip_with`` over the
    line shifted by one vertex measures the edges, so a segment is measured
    in its own row with no explode or shuffle.  The long branch is taken
    only by edges longer than ``LONG_CHORD_M``.
    """
    def place(p: Column) -> Column:
        x, y, z = ecef(p["lon"], p["lat"])
        return F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"), x.alias("x"), y.alias("y"), z.alias("z"))

    placed = F.transform(line, place)
    n = F.size(line)
    heads = F.slice(placed, 1, F.greatest(n - 1, F.lit(1)))
    tails = F.slice(placed, 2, F.greatest(n - 1, F.lit(1)))

    def edge(a: Column, b: Column) -> Column:
        c = chord((a["x"], a["y"], a["z"]), (b["x"], b["y"], b["z"]))
        return F.struct(c.alias("c"), a["lon"].alias("lon1"), a["lat"].alias("lat1"),
                        b["lon"].alias("lon2"), b["lat"].alias("lat2"))

    def measure(e: Column) -> Column:
        short = chord_to_arc(e["c"])
        return F.when(e["c"] <= LONG_CHORD_M, short).otherwise(
            F.coalesce(F.nanvl(long_distance(e["lon1"], e["lat1"], e["lon2"], e["lat2"]), F.lit(None).cast("double")), short))

    edges = F.transform(F.zip_with(heads, tails, edge), measure)
    return F.when(n <= 1, _lit(0.0)).otherwise(
        F.aggregate(edges, _lit(0.0), lambda acc, d: acc + d))


def cross(a: Vec, b: Vec) -> Vec:
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def dot(a: Vec, b: Vec) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def edge_plane(lon1: Column, lat1: Column, u: Vec, lon2: Column, lat2: Column, v: Vec) -> Vec:
    """Normal (of any length) of the plane in which the edge u-v follows the ellipsoid.

    The plane holds both ends and the surface normal at the middle of the
    edge.  An edge without length gives a zero vector.
    """
    up = tuple(a + b for a, b in zip(unit_vector(lon1, lat1), unit_vector(lon2, lat2)))
    return cross(up, (v[0] - u[0], v[1] - u[1], v[2] - u[2]))


def with_vector(df: DataFrame, name: str, v: Vec) -> Tuple[DataFrame, Vec]:
    """Add a vector as three columns, so that later expressions refer to it instead of repeating it."""
    names = [f"{name}{axis}" for axis in "xyz"]
    return df.select("*", *[e.alias(k) for e, k in zip(v, names)]), tuple(F.col(k) for k in names)


def with_surface_position(df: DataFrame, base: Vec, w: Vec, name: str) -> Tuple[DataFrame, Vec]:
    """Add where the ray from ``base``, inside the ellipsoid, along ``w`` leaves it, in Earth-centred coordinates."""
    def product(a: Vec, b: Vec) -> Column:
        return (a[0] * b[0] + a[1] * b[1]) / _lit(WGS84_A ** 2) + a[2] * b[2] / _lit(WGS84_B ** 2)

    df, (ww, bw, bb) = with_vector(df, f"{name}p", (product(w, w), product(base, w), product(base, base)))
    df = df.withColumn(f"{name}s", (F.sqrt(F.greatest(bw * bw + ww * (_lit(1.0) - bb), _lit(0.0))) - bw) / ww)
    return with_vector(df, f"{name}e", tuple(b + F.col(f"{name}s") * d for b, d in zip(base, w)))


def with_surface_point(df: DataFrame, base: Vec, w: Vec, name: str) -> DataFrame:
    """Add ``<name>lon, <name>lat`` (degrees) where the ray from ``base`` along ``w`` leaves the ellipsoid."""
    df, (x, y, z) = with_surface_position(df, base, w, name)
    lat = F.degrees(F.atan2(z, _lit(1.0 - WGS84_E2) * F.sqrt(x * x + y * y)))
    return df.select("*", F.degrees(F.atan2(y, x)).alias(f"{name}lon"), lat.alias(f"{name}lat"))


def with_distance(df: DataFrame, lon1: str, lat1: str, lon2: str, lat2: str, out: str,
                  max_m: float | None = None) -> DataFrame:
    """Add the geodesic distance between two lon/lat column pairs as ``out``.

    Same formula as :func:`distance`.  The short-range chord formula is
    staged through helper columns (dropped again) so that every expression
    stays small.  The long-range branch sits inside a higher-order
    function: it is evaluated only for rows that need it and is not inlined
    into the generated code, which keeps whole-stage code generation within
    the JVM's method size limit after joins.  With ``max_m`` at most
    ``LONG_CHORD_M`` (the caller knows every separation is short, as in a
    5 m gap search), the long branch is left out entirely.
    """
    c = F.col
    x1, y1, z1 = ecef(c(lon1), c(lat1))
    x2, y2, z2 = ecef(c(lon2), c(lat2))
    staged = df.select("*", x1.alias("_d_x1"), y1.alias("_d_y1"), z1.alias("_d_z1"),
                       x2.alias("_d_x2"), y2.alias("_d_y2"), z2.alias("_d_z2"))
    staged = staged.withColumn("_d_c", chord((c("_d_x1"), c("_d_y1"), c("_d_z1")),
                                             (c("_d_x2"), c("_d_y2"), c("_d_z2"))))
    short_d = chord_to_arc(c("_d_c"))
    if max_m is not None and max_m <= LONG_CHORD_M:
        result = short_d
    else:
        long_d = F.aggregate(F.array(F.lit(0.0)), F.lit(0.0),
                             lambda _acc, _x: F.nanvl(long_distance(c(lon1), c(lat1), c(lon2), c(lat2)),
                                                      F.lit(None).cast("double")))
        result = F.when(c("_d_c") <= LONG_CHORD_M, short_d).otherwise(F.coalesce(long_d, short_d))
    keep = [k for k in staged.columns if not k.startswith("_d_")]
    return staged.select(*keep, result.alias(out))


def with_nearest_edge_point(df: DataFrame, p_lon: str, p_lat: str, u_lon: str, u_lat: str,
                            v_lon: str, v_lat: str, out: str) -> DataFrame:
    """Add the point of the edge u-v that is nearest to p as ``<out>lon, <out>lat``.

    p is projected onto the edge's plane (see :func:`edge_plane`).  If the
    projection lies between u and v, the surface point there is the nearest
    one; otherwise the nearer end is.  A zero-length edge is a point.  The
    work is staged in helper columns (dropped again) so every expression is
    built from column references and stays small.
    """
    c = F.col

    df, p = with_vector(df, "_pe_p", ecef(c(p_lon), c(p_lat)))
    df, u = with_vector(df, "_pe_u", ecef(c(u_lon), c(u_lat)))
    df, v = with_vector(df, "_pe_v", ecef(c(v_lon), c(v_lat)))
    df, raw = with_vector(df, "_pe_r", edge_plane(c(u_lon), c(u_lat), u, c(v_lon), c(v_lat), v))
    df = df.withColumn("_pe_nl", norm3(raw))
    safe = F.when(c("_pe_nl") > 0, c("_pe_nl")).otherwise(_lit(1.0))
    df, n = with_vector(df, "_pe_n", tuple(e / safe for e in raw))
    df = df.select("*", dot(p, n).alias("_pe_pn"), dot(u, n).alias("_pe_un"))
    df, w = with_vector(df, "_pe_w", tuple(a - c("_pe_pn") * b for a, b in zip(p, n)))
    df, base = with_vector(df, "_pe_b", tuple(c("_pe_un") * e for e in n))
    inside = ((c("_pe_nl") > 0) & (norm3(w) > 1.0)
              & (dot(cross(u, w), n) >= 0) & (dot(cross(w, v), n) >= 0))
    df = df.select("*", inside.alias("_pe_in"), (chord(p, u) <= chord(p, v)).alias("_pe_first"))
    df = with_surface_point(df, base, w, "_pe_f")
    t_lon = F.when(c("_pe_in"), c("_pe_flon")).when(c("_pe_first"), c(u_lon)).otherwise(c(v_lon))
    t_lat = F.when(c("_pe_in"), c("_pe_flat")).when(c("_pe_first"), c(u_lat)).otherwise(c(v_lat))
    return df.select(*[k for k in df.columns if not k.startswith("_pe_")], t_lon.alias(f"{out}lon"), t_lat.alias(f"{out}lat"))


def with_point_edge_distance(df: DataFrame, p_lon: str, p_lat: str, u_lon: str, u_lat: str,
                             v_lon: str, v_lat: str, out: str) -> DataFrame:
    """Add the least geodesic distance from point p to the edge u-v as ``out``.

    Only the edge's nearest point is measured on the ellipsoid.
    """
    df = with_nearest_edge_point(df, p_lon, p_lat, u_lon, u_lat, v_lon, v_lat, "_pe_t")
    df = with_distance(df, p_lon, p_lat, "_pe_tlon", "_pe_tlat", out)
    return df.drop("_pe_tlon", "_pe_tlat")
