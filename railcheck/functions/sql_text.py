"""SQL text fragments for the plain-SQL cross-checks kept beside each query.

The cross-check SQL runs on an ordinary SQL engine without spatial functions,
so distances are spelled out: the ECEF chord with arc correction for short
separations and Lambert's formula for long ones (a different long-range
method from the Vincenty iteration the Spark jobs use).
"""

from __future__ import annotations

from .geodesy import MEAN_RADIUS, WGS84_A, WGS84_E2, WGS84_F


def ecef_sql(lon: str, lat: str) -> tuple[str, str, str]:
    n = f"({WGS84_A!r} / sqrt(1 - {WGS84_E2!r} * sin(radians({lat})) * sin(radians({lat}))))"
    return (f"({n} * cos(radians({lat})) * cos(radians({lon})))",
            f"({n} * cos(radians({lat})) * sin(radians({lon})))",
            f"({n} * {1 - WGS84_E2!r} * sin(radians({lat})))")


def distance_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Geodesic distance in metres between two lon/lat points, as SQL text."""
    x1, y1, z1 = ecef_sql(lon1, lat1)
    x2, y2, z2 = ecef_sql(lon2, lat2)
    c = f"sqrt(({x1} - {x2}) * ({x1} - {x2}) + ({y1} - {y2}) * ({y1} - {y2}) + ({z1} - {z2}) * ({z1} - {z2}))"
    short = f"(2 * {MEAN_RADIUS!r} * asin(least({c} / (2 * {MEAN_RADIUS!r}), 1.0)))"
    f = WGS84_F
    b1 = f"atan({1 - f!r} * tan(radians({lat1})))"
    b2 = f"atan({1 - f!r} * tan(radians({lat2})))"
    ux1, uy1, uz1 = f"(cos({b1}) * cos(radians({lon1})))", f"(cos({b1}) * sin(radians({lon1})))", f"sin({b1})"
    ux2, uy2, uz2 = f"(cos({b2}) * cos(radians({lon2})))", f"(cos({b2}) * sin(radians({lon2})))", f"sin({b2})"
    uc = f"sqrt(({ux1} - {ux2}) * ({ux1} - {ux2}) + ({uy1} - {uy2}) * ({uy1} - {uy2}) + ({uz1} - {uz2}) * ({uz1} - {uz2}))"
    sigma = f"(2 * asin(least({uc} / 2, 1.0)))"
    p = f"(({b1} + {b2}) / 2)"
    q = f"(({b2} - {b1}) / 2)"
    x = f"(({sigma} - sin({sigma})) * sin({p}) * sin({p}) * cos({q}) * cos({q}) / (cos({sigma} / 2) * cos({sigma} / 2)))"
    y = f"(({sigma} + sin({sigma})) * cos({p}) * cos({p}) * sin({q}) * sin({q}) / (sin({sigma} / 2) * sin({sigma} / 2)))"
    lam = f"({WGS84_A!r} * ({sigma} - {f / 2!r} * ({x} + {y})))"
    return f"(CASE WHEN {c} <= 20000 THEN {short} ELSE {lam} END)"


def valid_sql(lon: str, lat: str) -> str:
    return (f"({lon} IS NOT NULL AND {lat} IS NOT NULL AND isfinite({lon}) AND isfinite({lat}) "
            f"AND abs({lon}) <= 180 AND abs({lat}) <= 90)")


def usable_line_sql(geom: str) -> str:
    return (f"({geom} IS NOT NULL AND len({geom}) >= 1 AND "
            f"len(list_filter({geom}, lambda p: NOT coalesce({valid_sql('p.lon', 'p.lat')}, false))) = 0)")


def line_length_sql(geom: str) -> str:
    """Sum of edge distances of a line, as SQL text (0 for one vertex)."""
    d = distance_sql("e[1].lon", "e[1].lat", "e[2].lon", "e[2].lat")
    return (f"(CASE WHEN len({geom}) <= 1 THEN 0.0 ELSE "
            f"list_sum(list_transform(list_zip({geom}[1:len({geom}) - 1], {geom}[2:]), lambda e: {d})) END)")


def plain_decimal_sql(x: str, scale: int = 8) -> str:
    """Round half away from zero and print without exponent or trailing zeros."""
    t = f"CAST(round(CAST({x} AS DECIMAL(38, {scale + 4})), {scale}) AS DECIMAL(38, {scale}))::VARCHAR"
    t = f"regexp_replace(regexp_replace({t}, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"
    return f"(CASE WHEN {t} = '-0' THEN '0' ELSE {t} END)"


def point_wkt_sql(lon: str, lat: str, scale: int = 8) -> str:
    return f"('POINT(' || {plain_decimal_sql(lon, scale)} || ' ' || {plain_decimal_sql(lat, scale)} || ')')"


def nearest_track_sql() -> str:
    """Brute-force nearest-track distance per station (every station against every edge), as SQL text.

    Same geometry as the Spark job (foot of the perpendicular on the great
    circle of the edge, else the nearer end) but no blocking at all.
    Columns: station_id, name, distance_m, geom, segment_id (least id within 1 mm).
    """
    usable = usable_line_sql("geom")
    valid = valid_sql("geom.lon", "geom.lat")

    def unit(lon: str, lat: str, prefix: str) -> str:
        return (f"cos(radians({lat})) * cos(radians({lon})) AS {prefix}x, "
                f"cos(radians({lat})) * sin(radians({lon})) AS {prefix}y, sin(radians({lat})) AS {prefix}z")

    ex1, ey1, ez1 = ecef_sql("plon", "plat")
    ex2, ey2, ez2 = ecef_sql("tlon", "tlat")
    longd = distance_sql("plon", "plat", "tlon", "tlat")
    return f"""
WITH st AS (SELECT station_id, name, geom, geom.lon AS plon, geom.lat AS plat FROM rail_stations
            WHERE geom IS NOT NULL AND {valid}),
sg AS (SELECT segment_id, geom FROM track_segments WHERE {usable}),
e0 AS (SELECT segment_id, CASE WHEN len(geom) = 1 THEN [[geom[1], geom[1]]]
                              ELSE list_transform(list_zip(geom[1:len(geom) - 1], geom[2:]), lambda z: [z[1], z[2]]) END AS es
       FROM sg),
e1 AS (SELECT segment_id, unnest(es) AS uv FROM e0),
e AS (SELECT segment_id, uv[1].lon AS ulon, uv[1].lat AS ulat, uv[2].lon AS vlon, uv[2].lat AS vlat,
             {unit('uv[1].lon', 'uv[1].lat', 'u')}, {unit('uv[2].lon', 'uv[2].lat', 'v')} FROM e1),
en AS (SELECT *, uy * (vz - uz) - uz * (vy - uy) AS rx, uz * (vx - ux) - ux * (vz - uz) AS ry,
              ux * (vy - uy) - uy * (vx - ux) AS rz FROM e),
ek AS (SELECT *, sqrt(rx * rx + ry * ry + rz * rz) AS nl FROM en),
ex AS (SELECT *, CASE WHEN nl > 0 THEN rx / nl ELSE 0 END AS nx, CASE WHEN nl > 0 THEN ry / nl ELSE 0 END AS ny,
              CASE WHEN nl > 0 THEN rz / nl ELSE 0 END AS nz FROM ek),
sp AS (SELECT station_id, plon, plat, {unit('plon', 'plat', 'p')} FROM st),
pr AS (SELECT sp.station_id, sp.plon, sp.plat, ex.segment_id, ex.ulon, ex.ulat, ex.vlon, ex.vlat,
              px, py, pz, ux, uy, uz, vx, vy, vz, nx, ny, nz, nl,
              (px * nx + py * ny + pz * nz) AS pn FROM sp, ex),
fo AS (SELECT *, px - pn * nx AS qx, py - pn * ny AS qy, pz - pn * nz AS qz FROM pr),
fl AS (SELECT *, sqrt(qx * qx + qy * qy + qz * qz) AS ql FROM fo),
ft AS (SELECT *, CASE WHEN ql > 0 THEN qx / ql END AS fx, CASE WHEN ql > 0 THEN qy / ql END AS fy,
              CASE WHEN ql > 0 THEN qz / ql END AS fz FROM fl),
ins AS (SELECT *, coalesce(nl > 0 AND ql > 1e-12
          AND ((uy * fz - uz * fy) * nx + (uz * fx - ux * fz) * ny + (ux * fy - uy * fx) * nz) >= 0
          AND ((fy * vz - fz * vy) * nx + (fz * vx - fx * vz) * ny + (fx * vy - fy * vx) * nz) >= 0, false) AS inside,
          ((px - ux) * (px - ux) + (py - uy) * (py - uy) + (pz - uz) * (pz - uz))
            <= ((px - vx) * (px - vx) + (py - vy) * (py - vy) + (pz - vz) * (pz - vz)) AS near_u FROM ft),
tg AS (SELECT station_id, segment_id, plon, plat,
              CASE WHEN inside THEN degrees(atan2(fy, fx)) WHEN near_u THEN ulon ELSE vlon END AS tlon,
              CASE WHEN inside THEN degrees(atan2(fz, sqrt(fx * fx + fy * fy))) WHEN near_u THEN ulat ELSE vlat END AS tlat
       FROM ins),
te AS (SELECT *, {ex1} AS ax, {ey1} AS ay, {ez1} AS az, {ex2} AS bx, {ey2} AS b_y, {ez2} AS bz FROM tg),
tc AS (SELECT *, sqrt((ax - bx) * (ax - bx) + (ay - b_y) * (ay - b_y) + (az - bz) * (az - bz)) AS c FROM te),
dd AS MATERIALIZED (SELECT station_id, segment_id,
              CASE WHEN c <= 100000 THEN 2 * {MEAN_RADIUS!r} * asin(least(c / (2 * {MEAN_RADIUS!r}), 1.0))
                   ELSE {longd} END AS d FROM tc),
best AS (SELECT station_id, min(d) AS distance_m FROM dd GROUP BY station_id),
pick AS (SELECT dd.station_id, min(dd.segment_id) AS segment_id FROM dd JOIN best USING (station_id)
         WHERE dd.d <= best.distance_m + 0.001 GROUP BY dd.station_id)
SELECT r.station_id, r.name, best.distance_m, r.geom, pick.segment_id
FROM rail_stations r LEFT JOIN best USING (station_id) LEFT JOIN pick USING (station_id)
"""
