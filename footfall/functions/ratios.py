"""Ratio and percentage expressions for reports that handle zero and null denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_multiply


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or 0.0 if the denominator is zero or either value is null."""
    return safe_ratio(col(numerator) * 100, denominator)


def exceeds_percent(
    numerator: Column | str, denominator: Column | str, threshold_pct: float
) -> Column:
    """Check whether ``numerator`` strictly exceeds ``threshold_pct`` percent of ``denominator``, without dividing."""
    return try_multiply(numerator, lit(100)) > try_multiply(
        denominator, lit(threshold_pct)
    )
