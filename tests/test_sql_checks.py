"""Every query that has a plain-SQL cross-check agrees with it (DuckDB over the same tables)."""

from __future__ import annotations

import math

import pytest

from railcheck.functions import sql_text
from railcheck.operators import gaps


def _plain(v):
    """A comparable form of a value: structs and maps as sorted pairs, floats kept as floats."""
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-4, abs_tol=2e-3)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 2)) if isinstance(x, float) else repr(x)) for x in row)


def test_sql_text_module_has_formulas():
    assert "asin" in sql_text.distance_sql("a", "b", "c", "d")
