"""Scalar Column expressions used by the cleaning, modelling and report jobs."""

from kipimo.functions.expressions import (
    MONTH_NAMES,
    WHITE_SPACE,
    as_percent,
    clipped_excess,
    complement_rate,
    date_key,
    headcount,
    month_name_of,
    nan_to_null,
    per_capita,
    per_subpopulation,
    percent_label,
    period_label,
    quarter_of,
    rate_gap,
    relative_index,
    round_half_even,
    safe_ratio,
    scaled_ratio,
    strip_text,
    tier,
)

__all__ = [
    "MONTH_NAMES", "WHITE_SPACE", "as_percent", "clipped_excess", "complement_rate",
    "date_key", "headcount", "month_name_of", "nan_to_null", "per_capita",
    "per_subpopulation", "percent_label", "period_label", "quarter_of", "rate_gap",
    "relative_index", "round_half_even", "safe_ratio", "scaled_ratio", "strip_text", "tier",
]
