"""Order-insensitive comparison of a Spark result with a DuckDB result.

Floating sums depend on the order Spark and DuckDB add terms in, so floats
are matched with a relative tolerance after both sides are sorted on a
coarsely rounded key.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL_TOL = 1e-7


def _norm(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return 0.0 if value == 0 else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_part(v):
    if isinstance(v, float):
        return (False, "float", float(f"{v:.5g}"))
    if isinstance(v, (list, dict)):
        return (False, "nested", str(v))
    return (v is None, str(type(v)), v)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple(_sort_part(v) for v in r))


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))
    return a == b


def _same_row(a, b) -> bool:
    return len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))


def assert_same_rows(got_rows, want_rows):
    """The same multiset of rows, floats within tolerance."""
    got = normalise(got_rows)
    want = normalise(want_rows)
    bad = [(w, g) for w, g in zip(want, got) if not _same_row(w, g)]
    if len(got) != len(want) or bad:
        raise AssertionError(f"{len(got)} vs {len(want)} rows; first differences (want, got): {bad[:5]}")


def assert_same(spark_df, duck_rel_rows, duck_columns):
    """Same columns in the same order and the same multiset of rows (floats within tolerance)."""
    assert list(spark_df.columns) == list(duck_columns), (spark_df.columns, duck_columns)
    assert_same_rows([tuple(r) for r in spark_df.collect()], duck_rel_rows)
