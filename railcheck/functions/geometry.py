"""Column expressions for validity, normalisation and simple geometry facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .geodesy import valid_lon_lat, valid_point


def usable_line(line: Column) -> Column:
    """A line is usable if it is non-NULL, has a vertex, and all vertices are valid."""
    return (line.isNotNull() & (F.size(line) >= 1)
            & F.forall(line, lambda p: valid_point(p)))


def clean_line(line: Column) -> Column:
    """The line if every vertex is valid, else NULL (an empty line stays empty)."""
    return F.when(line.isNull(), F.lit(None)).when(
        F.forall(line, lambda p: valid_point(p)), line)


def clean_point(p: Column) -> Column:
    return F.when(valid_point(p), p)


def zero_safe(x: Column) -> Column:
    """Turn -0.0 into 0.0 so that equality and grouping see one zero."""
    return x + F.lit(0.0)


def point_key(p: Column) -> Column:
    """A struct that compares two points exactly, with -0.0 equal to 0.0."""
    return F.struct(zero_safe(p["lon"]).alias("lon"), zero_safe(p["lat"]).alias("lat"))


def line_edges(line: Column) -> Column:
    """The edges of a line as structs ``u, v``; a single vertex is an edge without length."""
    n = F.size(line)
    pairs = F.zip_with(F.slice(line, 1, F.greatest(n - 1, F.lit(1))), F.slice(line, 2, F.greatest(n - 1, F.lit(1))),
                       lambda a, b: F.struct(a.alias("u"), b.alias("v")))
    return F.when(n == 1, F.array(F.struct(line[0].alias("u"), line[0].alias("v")))).otherwise(pairs)


def distinct_vertex_count_at_least_two(line: Column) -> Column:
    """True when a line has at least two different vertices."""
    first = line[0]
    return F.exists(line, lambda p: (zero_safe(p["lon"]) != zero_safe(first["lon"]))
                    | (zero_safe(p["lat"]) != zero_safe(first["lat"])))


def lon_values(line: Column) -> Column:
    return F.transform(line, lambda p: zero_safe(p["lon"]))


def lat_values(line: Column) -> Column:
    return F.transform(line, lambda p: zero_safe(p["lat"]))


def plain_decimal_text(x: Column, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals; no exponent, no trailing zeros."""
    text = F.round(x.cast(f"decimal(38,{scale + 4})"), scale).cast(f"decimal(38,{scale})").cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    text = F.regexp_replace(text, r"\.$", "")
    return F.when(text == "-0", F.lit("0")).otherwise(text)


def point_wkt(lon: Column, lat: Column, scale: int = 8) -> Column:
    """``POINT(x y)`` text with coordinates rounded to ``scale`` decimals."""
    return F.concat(F.lit("POINT("), plain_decimal_text(lon, scale), F.lit(" "),
                    plain_decimal_text(lat, scale), F.lit(")"))


__all__ = [
    "usable_line", "clean_line", "clean_point", "zero_safe", "point_key", "line_edges",
    "distinct_vertex_count_at_least_two", "lon_values", "lat_values",
    "plain_decimal_text", "point_wkt", "valid_lon_lat", "valid_point",
]
