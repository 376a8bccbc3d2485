"""Writers: stored tables, CSV reports, map layers and versioned snapshots.

* Tables and reports are replaced with Spark's ``overwrite`` mode, so a rerun
  after a stop leaves complete outputs with no duplicated rows.
* Map layers are Parquet or GeoJSON lines in WGS84 degrees.  All layers of a run
  are one dataset with a folder per layer, replaced as a whole, so a layer
  without findings has no folder and none is left from an earlier run.
* A versioned table (feature store, streamed tables) is a folder of numbered
  snapshots.  A snapshot counts once its ``_SUCCESS`` marker exists, so a
  stopped run never exposes half a table; the next run simply takes the
  next number.
"""

from __future__ import annotations

import os
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path``."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_network(segments: DataFrame, stations: DataFrame, path: str) -> None:
    """Replace the stored segments and stations tables below ``path``."""
    write_table(segments, os.path.join(path, "track_segments.parquet"))
    write_table(stations, os.path.join(path, "rail_stations.parquet"))


def write_csv(df: DataFrame, path: str) -> None:
    """One small CSV with a header (reports are a handful of rows)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_csv_reports(summary: DataFrame, lengths: DataFrame, path: str) -> None:
    """The three-row summary and the per-type lengths as two CSV reports."""
    write_csv(summary.select("check_name", "hit_count"), os.path.join(path, "qa_report.csv"))
    write_csv(lengths.select("railway_type", "segment_count", "length_km"), os.path.join(path, "lengths.csv"))


def write_layers(layers: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the map layers at ``path``: one folder for each value of ``layer``, in the order of ``position``.

    Findings without a position are ordered by their segments, so that they do not share one sort key.
    """
    ordered = layers.orderBy("layer", "position", *[c for c in ("segment_a", "segment_b") if c in layers.columns])
    if fmt == "geojson":
        pairs = F.transform("points", lambda p: F.array(p["lon"], p["lat"]))
        coordinates = F.when(F.col("geometry_type") == "Point", F.to_json(F.get(pairs, F.lit(0)))).otherwise(F.to_json(pairs))
        geometry = F.concat(F.lit('{"type":"'), "geometry_type", F.lit('","coordinates":'), coordinates, F.lit("}"))
        properties = F.to_json(F.struct(*[c for c in layers.columns if c not in ("layer", "geometry_type", "points")]))
        ordered = ordered.select("layer", F.concat(F.lit('{"type":"Feature","geometry":'), F.coalesce(geometry, F.lit("null")),
                                                   F.lit(',"properties":'), properties, F.lit("}")).alias("value"))
    ordered.write.mode("overwrite").partitionBy("layer").format("text" if fmt == "geojson" else fmt).save(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def first_file(spark: SparkSession, path: str) -> str:
    """Name, size and modification time of the oldest file of a table, as text."""
    fs, p = _fs(spark, path)
    files = [f for f in fs.listStatus(p) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    return min(((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files), default="").__repr__()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def latest_snapshot(spark: SparkSession, table_path: str) -> Optional[str]:
    """Path of the newest complete snapshot of a versioned table, or None."""
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("snapshot-") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            if best is None or name > best:
                best = name
    return None if best is None else os.path.join(table_path, best)


def next_snapshot(spark: SparkSession, table_path: str) -> str:
    """A new snapshot folder name, after every existing one (complete or not)."""
    fs, p = _fs(spark, table_path)
    top = 0
    if fs.exists(p):
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("snapshot-"):
                top = max(top, int(name.split("-", 1)[1]))
    return os.path.join(table_path, f"snapshot-{top + 1:08d}")
