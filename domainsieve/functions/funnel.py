"""Campaign funnel metrics: ads sent, clicks, form submissions (leads), and the rates between these stages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sqrt

MEASURES = ("sent", "clicked", "filledform")
RATES = ("ctr", "cvr", "lead10k")
LEAD_RATE_BASE = 10_000


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name. The sum is null if a group has no non-null values."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def _rate(numerator: str, denominator: str, scale: int = 1) -> Column:
    return expr(
        f"if({numerator} > 0, try_divide({numerator}, {denominator}) * {scale}, 0D)"
    )


def funnel_rates(suffix: str = "") -> dict[str, Column]:
    """Compute click-through rate, conversion rate and leads per 10,000 ads from the measures ending in ``suffix``.

    A rate is 0 if its numerator is null or not positive, and otherwise null if its denominator is null or 0.
    """
    sent, clicked, filledform = (measure + suffix for measure in MEASURES)
    return {
        f"ctr{suffix}": _rate(clicked, sent),
        f"cvr{suffix}": _rate(filledform, clicked),
        f"lead10k{suffix}": _rate(filledform, sent, LEAD_RATE_BASE),
    }


def lead_rate(filledform: str = "filledform", sent: str = "sent") -> Column:
    """Return leads per 10,000 ads as a simple ratio, or null if no ads were sent."""
    return expr(f"try_divide({filledform}, {sent}) * {LEAD_RATE_BASE}")


def wilson_lower_bound(successes: str, trials: str, z: float) -> Column:
    """Return the lower bound of the Wilson score interval for ``successes / trials``."""
    n = col(trials).cast("double")
    p = col(successes) / n
    return (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (
        1 + z * z / n
    )
