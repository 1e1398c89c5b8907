"""Native Column expressions.

Everything here compiles to JVM expressions inside whole-stage codegen; no
Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000..U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# English month names, January to December.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    ``trim`` alone only removes spaces; passing the full white-space set keeps
    the work in a codegen'd string scan instead of a regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def nan_to_null(c: ColumnOrName) -> Column:
    """Turn a floating NaN into NULL so that it counts as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_half_even(c: ColumnOrName, places: int = 0) -> Column:
    """Round the way NumPy and pandas do: scale, round half to even, unscale.

    ``bround`` rounds the shortest decimal text of a double instead, so 0.545
    would give 0.54 rather than 0.55; scaling first keeps the binary value.
    """
    scale = 10.0 ** places
    if places == 0:
        return F.rint(_col(c))
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def per_capita(count: ColumnOrName, population: ColumnOrName, per: float = 1000,
               places: int = 2) -> Column:
    """count / population * per, rounded; NULL for a zero or missing population."""
    return round_half_even(safe_ratio(count, population) * F.lit(float(per)), places)


def per_subpopulation(count: ColumnOrName, population: ColumnOrName, share: float = 0.55,
                      per: float = 1000, places: int = 2) -> Column:
    """count / (population * share) * per, rounded (e.g. agents per 1,000 adults)."""
    den = _col(population).cast("double") * F.lit(float(share))
    return round_half_even(F.try_divide(_col(count).cast("double"), den) * F.lit(float(per)),
                           places)


def tier(c: ColumnOrName, cutoffs: Sequence[tuple[float, str]] = ((10.0, "High"), (6.0, "Medium")),
         default: str = "Low") -> Column:
    """Label by the first cutoff reached (value >= cutoff); NULL or NaN gets the default."""
    value = nan_to_null(_col(c).cast("double"))
    expr = None
    for bound, label in cutoffs:
        cond = value >= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def headcount(population: ColumnOrName, rate: ColumnOrName) -> Column:
    """People affected: population * rate rounded half to even to a whole number."""
    return round_half_even(_col(population).cast("double") * _col(rate), 0).cast("long")


def rate_gap(a: ColumnOrName, b: ColumnOrName, places: int = 4) -> Column:
    """a - b, rounded (e.g. the urban-rural inclusion gap)."""
    return round_half_even(_col(a) - _col(b), places)


def relative_index(rate: ColumnOrName, baseline: float = 0.099, places: int = 3) -> Column:
    """rate / baseline, rounded; the baseline is a national rate."""
    return round_half_even(F.try_divide(_col(rate).cast("double"), F.lit(float(baseline))), places)


def clipped_excess(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a - b floored at 0; NULL when either side is NULL."""
    diff = _col(a) - _col(b)
    return F.when(diff < 0, F.lit(0.0)).otherwise(diff)


def as_percent(c: ColumnOrName) -> Column:
    """Fraction to percent."""
    return _col(c) * F.lit(100.0)


def percent_label(fraction_or_percent: ColumnOrName, already_percent: bool = False) -> Column:
    """Text such as '57.6%': one decimal and a percent sign; NULL stays NULL."""
    pct = _col(fraction_or_percent) if already_percent else as_percent(fraction_or_percent)
    return F.when(pct.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.format_string("%.1f", pct), F.lit("%")))


def scaled_ratio(num: ColumnOrName, den: ColumnOrName, scale: float) -> Column:
    """num / den * scale with a NULL for a zero denominator."""
    return safe_ratio(num, den) * F.lit(float(scale))


def complement_rate(rate: ColumnOrName) -> Column:
    """1 - rate."""
    return F.lit(1.0) - _col(rate)


def period_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """'YYYY-MM' with the month zero-padded."""
    return F.concat(_col(year).cast("string"), F.lit("-"),
                    F.lpad(_col(month).cast("string"), 2, "0"))


def date_key(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Integer key YYYYMM."""
    return (_col(year) * F.lit(100) + _col(month)).cast("int")


def quarter_of(month: ColumnOrName) -> Column:
    """Quarter 1..4 of a month number 1..12."""
    return (F.floor((_col(month) - F.lit(1)) / F.lit(3)) + F.lit(1)).cast("int")


def month_name_of(month: ColumnOrName) -> Column:
    """Full English month name of a month number; NULL outside 1..12."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    m = _col(month).cast("int")
    return F.when(m.between(1, 12), F.element_at(names, m))
