"""Outlier-robust statistics for use as pivot aggregates. All are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from txscore.operators.aggregates import Formula, Quantile, SecondPass

QUARTILES = (Quantile("p25", 0.25), Quantile("p75", 0.75))
INTERQUARTILE_RANGE = Formula("iqr", QUARTILES, lambda q1, q3: q3 - q1)
MEDIAN_ABSOLUTE_DEVIATION = SecondPass(
    "mad", ["median"], lambda value, median: F.abs(value - median), then="median"
)


def winsorised_mean(tail_fraction: float = 0.1) -> SecondPass:
    """Return an aggregate for the mean of values clipped to the `tail_fraction` and 1 - `tail_fraction` quantiles."""
    if not 0 <= tail_fraction <= 0.5:
        raise ValueError(
            f"the share at each end must be from 0 to 0.5, got {tail_fraction}"
        )
    bounds = (Quantile("low", tail_fraction), Quantile("high", 1 - tail_fraction))
    return SecondPass(
        "winsorised",
        bounds,
        lambda value, low, high: least(greatest(value, low), high),
        then="mean",
    )


def outlier_share(iqr_multiplier: float = 1.5) -> SecondPass:
    """Return an aggregate for the fraction of values over `iqr_multiplier` IQRs outside the quartiles (Tukey's fences)."""

    def is_outlier(value: Column, q1: Column, q3: Column) -> Column:
        return (greatest(q1 - value, value - q3) > iqr_multiplier * (q3 - q1)).cast(
            "int"
        )

    return SecondPass("outliers", QUARTILES, is_outlier, then="mean")
