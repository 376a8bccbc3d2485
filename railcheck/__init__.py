"""railcheck: quality checks for railway geodata on Apache Spark.

Track segments and stations are ordinary DataFrame columns (a point is
``struct<lon double, lat double>``, a line is ``array<point>``).  Distances are
measured on the WGS84 ellipsoid with built-in Spark expressions, and every
spatial check is a distributed equi-join on a grid key followed by an exact
test, so the jobs scale with the cluster instead of with one database host.

Sub-packages:

* ``functions``  -- Column expressions: geodesy, validity, WKT text, shape keys.
* ``sources``    -- table readers and writers (Parquet, CSV, GeoJSON lines).
* ``operators``  -- the checks and transformations, one DataFrame in, one out.
* ``plans``      -- end-to-end jobs (load a network, run all checks, export).
* ``streaming``  -- Structured Streaming versions of the loaders and summary.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
