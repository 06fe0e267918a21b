"""Column expressions shared by the operators.

All helpers return built-in Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from rainfare.functions.columns import (
    exact_mean,
    exact_stddev,
    exact_sum,
    guarded_ratio,
    hour_start,
    is_positive,
    mean_minutes,
    names_where,
    severity_band,
    whole_seconds_between,
)

__all__ = [
    "exact_mean",
    "exact_stddev",
    "exact_sum",
    "guarded_ratio",
    "hour_start",
    "is_positive",
    "mean_minutes",
    "names_where",
    "severity_band",
    "whole_seconds_between",
]
