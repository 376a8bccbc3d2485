"""Shared fixtures: one local Spark session, data folders and small-table builders."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from railcheck import schemas

TABLE_NAMES = ["track_segments", "rail_stations", "osm_features", "osm_nodes", "osm_ways", "search_areas"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (SparkSession.builder.master("local[4]").appName("railcheck-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set("railcheck.output.dir", str(tmp_path_factory.mktemp("outputs")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root), "odd")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def segments_df(spark, rows):
    """Segments from ``(segment_id, [(lon, lat), ...] or None, railway_type)`` tuples."""
    data = []
    for row in rows:
        sid, coords = row[0], row[1]
        rtype = row[2] if len(row) > 2 else "rail"
        geom = None if coords is None else [None if p is None else (float(p[0]), float(p[1])) for p in coords]
        data.append((sid, sid, rtype, None, geom))
    return spark.createDataFrame(data, schemas.SEGMENTS)


def stations_df(spark, rows):
    """Stations from ``(station_id, (lon, lat) or None)`` tuples."""
    data = [(sid, sid, f"S{sid}", None if p is None else (float(p[0]), float(p[1]))) for sid, p in rows]
    return spark.createDataFrame(data, schemas.STATIONS)
