"""Command-line entry point: ``python -m railcheck <command> ...`` (or ``spark-submit``).

Commands
--------
``load-network EXTRACT_DIR OUT [--place NAME]``
    Load segments and stations for one named area from a raw extract folder
    (``osm_features.parquet`` and ``search_areas.parquet``) and replace the
    tables in ``OUT``.  Prints the loaded row counts.
``load-from-ways EXTRACT_DIR OUT``
    Build the tables from raw ``osm_nodes`` and ``osm_ways`` instead.
``run-checks DATA_DIR OUT [--gap-m 5] [--station-m 50] [--format parquet|geojson]``
    Run the four checks on stored tables, write the CSV reports and layers to
    ``OUT`` and print the summary.
``check-extract EXTRACT_DIR OUT [--place NAME] [--gap-m 5] [--station-m 50]``
    Load one area, then run the checks on what was loaded.
``merge-features INPUT STORE``
    Upsert raw feature rows into a feature store keeping the newest versions.

The session comes from ``spark-submit`` when run there; otherwise a local one
is started.  Iterative jobs need ``spark.checkpoint.dir`` on a shared file
system.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from .plans import checks, load, merge
from .sources import osm
from .sources.tables import read_segments, read_stations


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from .session import build_session
    return build_session(master=os.environ.get("SPARK_MASTER", "local[*]"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="railcheck", description="Quality checks for railway geodata on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("load-network")
    p.add_argument("extract_dir")
    p.add_argument("out")
    p.add_argument("--place", default=load.DEFAULT_PLACE)

    p = sub.add_parser("load-from-ways")
    p.add_argument("extract_dir")
    p.add_argument("out")

    p = sub.add_parser("run-checks")
    p.add_argument("data_dir")
    p.add_argument("out")
    p.add_argument("--gap-m", type=float, default=5.0)
    p.add_argument("--station-m", type=float, default=50.0)
    p.add_argument("--format", choices=["parquet", "geojson"], default="parquet")

    p = sub.add_parser("check-extract")
    p.add_argument("extract_dir")
    p.add_argument("out")
    p.add_argument("--place", default=load.DEFAULT_PLACE)
    p.add_argument("--gap-m", type=float, default=5.0)
    p.add_argument("--station-m", type=float, default=50.0)

    p = sub.add_parser("merge-features")
    p.add_argument("input")
    p.add_argument("store")

    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "load-network":
        result = load.run_load_network(spark, args.extract_dir, args.out, args.place)
    elif args.command == "load-from-ways":
        result = load.run_load_network_from_ways(spark, args.extract_dir, args.out)
    elif args.command == "run-checks":
        result = checks.run_checks(spark, read_segments(spark, args.data_dir), read_stations(spark, args.data_dir),
                                   args.out, args.gap_m, args.station_m, args.format)
    elif args.command == "check-extract":
        result = checks.check_extract(spark, args.extract_dir, args.out, args.place, args.gap_m, args.station_m)
    else:
        result = merge.merge_feature_versions(spark, osm.read_raw_features(spark, args.input), args.store)
        result = result.groupBy().count()
    for row in result.collect():
        print(",".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
