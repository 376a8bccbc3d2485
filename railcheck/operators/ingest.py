"""From raw OSM features, nodes and ways to the stored segments and stations.

Raw rows repeat, and older versions of an element can arrive after newer
ones.  Every step here is a whole-table DataFrame job:

* the latest version of an element is found over its key columns alone, so a
  load shuffles tags and geometry of railway rows only;
* tag and geometry-type filters are plain column predicates on the scan;
* multi-part geometries become one row per part with ``posexplode``;
* ids are assigned once, ordered by element type, OSM id and part, with the
  range-partitioned numbering of :mod:`railcheck.operators.ids`;
* ways are assembled by joining their exploded node references to nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import clean_line, valid_point
from .ids import assign_ids

#: ``railway`` tag values loaded as track, and as stations.
TRACK_VALUES = ["rail", "light_rail", "tram", "narrow_gauge"]
STATION_VALUES = ["station", "halt"]
#: Geometry types kept for track and for stations.
TRACK_TYPES = ["LineString", "MultiLineString"]
STATION_TYPES = ["Point"]

FEATURE_COLUMNS = ["element_type", "osm_id", "version", "edited_at", "tags", "geometry"]


def tag(name: str) -> Column:
    """Value of one OSM tag, NULL if the key is absent or the map is NULL."""
    return F.try_element_at(F.col("tags"), F.lit(name))


def _all_vertices_valid(geometry: Column) -> Column:
    return F.coalesce(F.forall(geometry["parts"], lambda part: F.coalesce(F.forall(part, valid_point), F.lit(True))), F.lit(True))


def clean_geometry(features: DataFrame) -> DataFrame:
    """NULL out geometries with any NULL, non-finite or out-of-range vertex.

    Empty part lists and one-vertex lines stay as they are.
    """
    g = F.col("geometry")
    cleaned = F.when(g.isNull(), F.lit(None)).when(_all_vertices_valid(g), g)
    return features.withColumn("geometry", cleaned)


def filter_by_tags(features: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Rows whose tag ``key`` has one of ``values`` exactly (case-sensitive, no trimming)."""
    return features.where(tag(key).isin(values))


def filter_geometry_type(features: DataFrame, types: list[str]) -> DataFrame:
    """Rows with a non-NULL geometry of one of ``types``."""
    return features.where(F.col("geometry").isNotNull() & F.col("geometry.type").isin(types))


def railway_track_features(features: DataFrame) -> DataFrame:
    """Rows tagged as one of the four track values with line geometry (case-sensitive)."""
    return filter_geometry_type(filter_by_tags(features, "railway", TRACK_VALUES), TRACK_TYPES)


def station_point_features(features: DataFrame) -> DataFrame:
    """Rows tagged ``railway=station`` or ``halt`` with point geometry (case-sensitive)."""
    return filter_geometry_type(filter_by_tags(features, "railway", STATION_VALUES), STATION_TYPES)


def explode_lines(features: DataFrame) -> DataFrame:
    """One row per geometry part, ``part_index`` from 0; empty or NULL part lists give none."""
    return (features.select("element_type", "osm_id", "version", "tags",
                            F.posexplode(F.col("geometry.parts")).alias("part_index", "line"))
            .withColumn("part_index", F.col("part_index").cast("int")))


def explode_track_lines(features: DataFrame) -> DataFrame:
    """One row per part of each track feature, with ``part_index`` from 0."""
    return (explode_lines(railway_track_features(features))
            .select("element_type", "osm_id", "version", "part_index", tag("railway").alias("railway_type"),
                    tag("name").alias("name"), "line"))


def to_segments(lines: DataFrame) -> DataFrame:
    """Project exploded lines into the segments schema (without ids).

    ``railway_type`` defaults to ``unknown`` per row when the tag is missing,
    ``name`` to NULL, and ``osm_id`` stays NULL when the input has none.
    Parts with an invalid vertex get a NULL ``geom``.
    """
    osm_id = F.col("osm_id") if "osm_id" in lines.columns else F.lit(None).cast("long")
    if "railway_type" in lines.columns:
        rtype, name = F.col("railway_type"), F.col("name")
    else:
        rtype, name = tag("railway"), tag("name")
    return lines.select("*", osm_id.alias("_osm"), F.coalesce(rtype, F.lit("unknown")).alias("_type"),
                        name.alias("_name"), clean_line(F.col("line")).alias("_geom"))


def latest_versions(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keep the highest-version row per key; identical repeats collapse to one.

    ``max_by`` is a declarative aggregate with map-side partial aggregation,
    so an element with many copies never concentrates its rows in one task.
    """
    others = [c for c in columns if c not in keys]
    latest = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*others), F.col("version")).alias("_row")))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def latest_where(df: DataFrame, keys: list[str], wanted: Column) -> DataFrame:
    """Highest-version rows that are ``wanted``, once each.

    Every row counts when the highest version is found, so an element whose
    newest version is no longer wanted has no row.  Only wanted rows are
    shuffled whole, and copies are combined before that.
    """
    newest = df.groupBy(*keys).agg(F.max("version").alias("version"))
    return df.where(wanted).dropDuplicates([*keys, "version"]).join(newest, [*keys, "version"]).select(df.columns)


def latest_features(features: DataFrame) -> DataFrame:
    return latest_versions(features, ["element_type", "osm_id"], FEATURE_COLUMNS)


def latest_railway_features(features: DataFrame) -> DataFrame:
    """Latest rows of the elements that a load turns into segments or stations."""
    kind = F.col("geometry.type")
    wanted = (tag("railway").isin(TRACK_VALUES) & kind.isin(TRACK_TYPES)
              | tag("railway").isin(STATION_VALUES) & kind.isin(STATION_TYPES))
    return latest_where(features, ["element_type", "osm_id"], wanted)


def features_to_segments(features: DataFrame) -> DataFrame:
    """Latest track features as the segments table, one row per part, with stable ids."""
    return segments_of(latest_railway_features(features))


def segments_of(latest: DataFrame, *more: str) -> DataFrame:
    """The segments table of features that are the latest already.

    ``geom`` is NULL for a part with an invalid vertex; such rows are loaded,
    not rejected.  ``more`` names further columns to keep, such as ``part_index``.
    """
    parts = to_segments(explode_track_lines(latest))
    numbered = assign_ids(parts, [F.col("element_type"), F.col("osm_id"), F.col("part_index")], "segment_id")
    return numbered.select("segment_id", F.col("_osm").alias("osm_id"), F.col("_type").alias("railway_type"),
                           F.col("_name").alias("name"), F.col("_geom").alias("geom"), *more)


def station_point(geometry: Column) -> Column:
    """The single vertex of a point geometry, NULL if missing or invalid."""
    p = F.try_element_at(F.try_element_at(geometry["parts"], F.lit(1)), F.lit(1))
    return F.when(valid_point(p), p)


def to_stations(points: DataFrame) -> DataFrame:
    """Project point features into the stations schema (without ids); the station/halt distinction is dropped."""
    return points.select("*", tag("name").alias("_name"), station_point(F.col("geometry")).alias("_geom"))


def features_to_stations(features: DataFrame) -> DataFrame:
    """Latest station and halt points as the stations table, with stable ids."""
    return stations_of(latest_railway_features(features))


def stations_of(latest: DataFrame, *more: str) -> DataFrame:
    """The stations table of features that are the latest already; ``more`` names further columns to keep."""
    points = to_stations(station_point_features(latest))
    numbered = assign_ids(points, [F.col("element_type"), F.col("osm_id")], "station_id")
    return numbered.select("station_id", "osm_id", F.col("_name").alias("name"), F.col("_geom").alias("geom"), *more)


def load_rejects(features: DataFrame) -> DataFrame:
    """Every raw row the load does not turn into a segment or station, with its reason.

    Reasons, first match wins: ``repeat`` (an extra copy), ``superseded`` (a
    higher version exists), ``other_tag`` (not one of the six loaded railway
    values) and ``wrong_geometry`` (NULL geometry or the wrong type).  Copies
    are counted, not numbered, so no window ever holds a hot key's rows.
    """
    keys = ["element_type", "osm_id", "version"]
    copies = features.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.first("tags").alias("tags"), F.first("geometry").alias("geometry"))
    repeats = (copies.where(F.col("n") > 1)
               .select(*keys, F.explode(F.sequence(F.lit(2), F.col("n"))).alias("_copy"))
               .select(*keys, F.lit("repeat").alias("reason")))
    newest = features.groupBy("element_type", "osm_id").agg(F.max("version").alias("_newest"))
    ones = copies.join(newest, ["element_type", "osm_id"])
    railway = tag("railway")
    gtype = F.col("geometry.type")
    reason = (F.when(F.col("version") < F.col("_newest"), F.lit("superseded"))
              .when(railway.isNull() | ~railway.isin(TRACK_VALUES + STATION_VALUES), F.lit("other_tag"))
              .when(F.col("geometry").isNull(), F.lit("wrong_geometry"))
              .when(railway.isin(TRACK_VALUES) & ~F.coalesce(gtype.isin(TRACK_TYPES), F.lit(False)),
                    F.lit("wrong_geometry"))
              .when(railway.isin(STATION_VALUES) & ~F.coalesce(gtype.isin(STATION_TYPES), F.lit(False)),
                    F.lit("wrong_geometry")))
    rejected = ones.select(*keys, reason.alias("reason")).where(F.col("reason").isNotNull())
    return repeats.unionByName(rejected)


def node_positions(nodes: DataFrame) -> DataFrame:
    """``node_id, lon, lat`` of the latest version of every node."""
    return nodes.groupBy(F.col("osm_id").alias("node_id")).agg(
        F.max_by("lon", "version").alias("lon"), F.max_by("lat", "version").alias("lat"))


def latest_ways(ways: DataFrame) -> DataFrame:
    return latest_versions(ways, ["osm_id"], ["osm_id", "version", "edited_at", "node_ids", "tags"])


def _way_refs(ways: DataFrame) -> DataFrame:
    return ways.select(F.col("osm_id").alias("way_id"),
                       F.posexplode("node_ids").alias("position", "node_id"))


def assemble_ways(nodes: DataFrame, ways: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Line features from the latest ways (those ``wanted``), resolving node references in order.

    A way needs at least two references, all resolving to a node; otherwise
    it is dropped, not bridged.  Repeated and closing references are kept.
    A junction node referenced by many ways is a skewed join key, which
    adaptive execution splits.
    """
    w = latest_ways(ways) if wanted is None else latest_where(ways, ["osm_id"], wanted)
    w = w.where(F.size("node_ids") >= 2)
    refs = _way_refs(w).join(node_positions(nodes), "node_id")
    lines = (refs.groupBy("way_id")
             .agg(F.array_sort(F.collect_list(F.struct("position", "lon", "lat"))).alias("pts"),
                  F.count(F.lit(1)).alias("resolved")))
    built = (w.join(lines, w["osm_id"] == lines["way_id"])
             .where(F.col("resolved") == F.size("node_ids")))
    line = F.transform("pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))
    return built.select(F.lit("way").alias("element_type"), "osm_id", "version", "edited_at", "tags",
                        F.struct(F.lit("LineString").alias("type"), F.array(line).alias("parts")).alias("geometry"))


def unresolved_way_refs(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Positions in the latest ways whose node id matches no row of ``nodes``."""
    known = nodes.select(F.col("osm_id").alias("node_id")).distinct()
    return (_way_refs(latest_ways(ways)).join(known, "node_id", "left_anti")
            .select("way_id", "node_id", F.col("position").cast("int")))


_VALID_PT = ("(p IS NOT NULL AND p.lon IS NOT NULL AND p.lat IS NOT NULL AND isfinite(p.lon) AND isfinite(p.lat) "
             "AND abs(p.lon) <= 180 AND abs(p.lat) <= 90)")

#: Track features, in plain SQL.
RAILWAY_TRACK_FEATURES_SQL = """
SELECT * FROM osm_features
WHERE tags['railway'] IN ('rail', 'light_rail', 'tram', 'narrow_gauge')
  AND geometry IS NOT NULL AND geometry.type IN ('LineString', 'MultiLineString')
"""

#: Station and halt points, in plain SQL.
STATION_POINT_FEATURES_SQL = """
SELECT * FROM osm_features
WHERE tags['railway'] IN ('station', 'halt') AND geometry IS NOT NULL AND geometry.type = 'Point'
"""

#: Raw features with unusable geometries set to NULL, in plain SQL.
READ_FEATURES_SQL = f"""
SELECT element_type, osm_id, version, edited_at, tags,
       CASE WHEN geometry IS NULL THEN NULL
            WHEN len(list_filter(flatten(coalesce(geometry.parts, [])), lambda p: NOT coalesce({_VALID_PT}, false))) = 0
             AND len(list_filter(coalesce(geometry.parts, []), lambda q: q IS NOT NULL
                 AND len(list_filter(q, lambda p: p IS NULL)) > 0)) = 0
            THEN geometry END AS geometry
FROM osm_features
"""

#: One row per part of every track feature, in plain SQL.
EXPLODE_TRACK_LINES_SQL = f"""
WITH t AS ({RAILWAY_TRACK_FEATURES_SQL})
SELECT element_type, osm_id, version, CAST(i - 1 AS INTEGER) AS part_index, tags['railway'] AS railway_type,
       tags['name'] AS name, geometry.parts[i] AS line
FROM t, range(1, len(coalesce(geometry.parts, [])) + 1) AS r(i)
"""

_LATEST = """
latest AS (SELECT * FROM osm_features QUALIFY row_number() OVER (
               PARTITION BY element_type, osm_id ORDER BY version DESC) = 1)
"""

#: The latest track features as the segments table, in plain SQL.
FEATURES_TO_SEGMENTS_SQL = f"""
WITH {_LATEST},
parts AS (
  SELECT element_type, osm_id, i - 1 AS part_index, tags['railway'] AS railway_type, tags['name'] AS name,
         geometry.parts[i] AS line
  FROM latest, range(1, len(coalesce(geometry.parts, [])) + 1) AS r(i)
  WHERE tags['railway'] IN ('rail', 'light_rail', 'tram', 'narrow_gauge')
    AND geometry IS NOT NULL AND geometry.type IN ('LineString', 'MultiLineString'))
SELECT row_number() OVER (ORDER BY element_type, osm_id, part_index) AS segment_id, osm_id,
       coalesce(railway_type, 'unknown') AS railway_type, name,
       CASE WHEN line IS NULL THEN NULL
            WHEN len(list_filter(line, lambda p: NOT coalesce({_VALID_PT}, false))) = 0 THEN line END AS geom
FROM parts
"""

#: The latest station and halt points as the stations table, in plain SQL.
FEATURES_TO_STATIONS_SQL = f"""
WITH {_LATEST}
SELECT row_number() OVER (ORDER BY element_type, osm_id) AS station_id, osm_id, tags['name'] AS name,
       CASE WHEN (SELECT {_VALID_PT} FROM (SELECT geometry.parts[1][1] AS p)) THEN geometry.parts[1][1] END AS geom
FROM latest
WHERE tags['railway'] IN ('station', 'halt') AND geometry IS NOT NULL AND geometry.type = 'Point'
"""

#: Raw rows the load rejects, with the reason, in plain SQL.
LOAD_REJECTS_SQL = """
WITH c AS (SELECT element_type, osm_id, version, count(*) AS n, any_value(tags) AS tags,
                  any_value(geometry) AS geometry
           FROM osm_features GROUP BY element_type, osm_id, version),
m AS (SELECT element_type, osm_id, max(version) AS newest FROM osm_features GROUP BY element_type, osm_id),
r AS (SELECT c.element_type, c.osm_id, c.version,
        CASE WHEN c.version < m.newest THEN 'superseded'
             WHEN tags['railway'] IS NULL OR tags['railway'] NOT IN
                  ('rail', 'light_rail', 'tram', 'narrow_gauge', 'station', 'halt') THEN 'other_tag'
             WHEN geometry IS NULL THEN 'wrong_geometry'
             WHEN tags['railway'] IN ('rail', 'light_rail', 'tram', 'narrow_gauge')
                  AND coalesce(geometry.type NOT IN ('LineString', 'MultiLineString'), true) THEN 'wrong_geometry'
             WHEN tags['railway'] IN ('station', 'halt') AND coalesce(geometry.type <> 'Point', true)
                  THEN 'wrong_geometry'
        END AS reason
      FROM c JOIN m USING (element_type, osm_id))
SELECT element_type, osm_id, version, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT element_type, osm_id, version, 'repeat' AS reason FROM c, range(1, c.n) AS k(i)
"""

_LATEST_WAYS = """
w AS (SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY osm_id ORDER BY version DESC) = 1),
nd AS (SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY osm_id ORDER BY version DESC) = 1)
"""

#: Ways assembled into lines from their node references, in plain SQL.
ASSEMBLE_WAYS_SQL = f"""
WITH {_LATEST_WAYS},
refs AS (SELECT w.osm_id AS way_id, i AS pos, w.node_ids[i] AS node_id FROM w, range(1, len(w.node_ids) + 1) AS r(i)),
res AS (SELECT way_id, count(nd.osm_id) AS resolved,
               list({{'lon': nd.lon, 'lat': nd.lat}} ORDER BY pos) AS line
        FROM refs LEFT JOIN nd ON nd.osm_id = refs.node_id GROUP BY way_id)
SELECT 'way' AS element_type, w.osm_id, w.version, w.edited_at, w.tags,
       {{'type': 'LineString', 'parts': [res.line]}} AS geometry
FROM w JOIN res ON res.way_id = w.osm_id
WHERE len(w.node_ids) >= 2 AND res.resolved = len(w.node_ids)
"""

#: Way node references that resolve to no node, in plain SQL.
UNRESOLVED_WAY_REFS_SQL = """
WITH w AS (SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY osm_id ORDER BY version DESC) = 1)
SELECT w.osm_id AS way_id, w.node_ids[i] AS node_id, CAST(i - 1 AS INTEGER) AS position
FROM w, range(1, len(w.node_ids) + 1) AS r(i)
WHERE w.node_ids[i] NOT IN (SELECT osm_id FROM osm_nodes WHERE osm_id IS NOT NULL)
"""

#: The newest version of every element, in plain SQL.
MERGE_FEATURE_VERSIONS_SQL = f"""
WITH {_LATEST}
SELECT * FROM latest
"""
