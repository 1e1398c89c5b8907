"""Builders for the reference SQL that states, in DuckDB's dialect, what jobs return.

The jobs themselves never run this SQL; the test-suite runs it over the raw
tables and compares the answers with the Spark results.
"""

from __future__ import annotations

# Unicode White_Space as an RE2 class: ASCII space, tab, LF, VT, FF, CR,
# next line (U+0085) and the separator categories (Zs, Zl, Zp).
WHITE_SPACE_CLASS = r"[\s\v\x{85}\pZ]"


def strip_sql(col: str) -> str:
    """Remove leading and trailing Unicode white space."""
    return f"regexp_replace({col}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def nan_sql(col: str) -> str:
    """NaN to NULL."""
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def round_sql(expr: str, places: int) -> str:
    """Scale, round half to even, unscale (the binary value is rounded, as in NumPy)."""
    if places == 0:
        return f"round_even(CAST({expr} AS DOUBLE), 0)"
    scale = f"{10 ** places}.0"
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale})"


def with_ctes(*ctes: str) -> str:
    """A WITH clause from CTE definitions, dropping repeats while keeping their order."""
    seen: list[str] = []
    for cte in ctes:
        if cte not in seen:
            seen.append(cte)
    return "WITH " + ",\n".join(seen) + "\n"
