"""Build spending profiles in two stages: totals per merchant code, then one row per application.

The first stage is a plain aggregation, so it also supports streaming and pre-aggregates hot accounts before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, try_divide, when

from txscore.layout import KEY
from txscore.operators.features import with_amounts

RECENT_WINDOW_DAYS = (30, 90, 180, 360)

_MERCHANT_TOTAL_EXPRS = (
    "count_if(_counted) AS row_count",
    "count(amnt) AS amnt_count",
    "coalesce(sum(amnt), 0) AS amnt_sum",
    "var_pop(amnt) * count(amnt) AS amnt_scatter",
    "min(amnt) AS amnt_min",
    "max(amnt) AS amnt_max",
    "count_if(amnt = 0) AS amnt_zero_count",
    "coalesce(sum(amnt_rub), 0) AS amnt_rub_sum",
)
_PROFILE_EXPRS = (
    "sum(row_count) AS row_count",
    "sum(amnt_count) AS amnt_count",
    "try_divide(sum(amnt_sum), sum(amnt_count)) AS amnt_mean",
    "min(amnt_min) AS amnt_min",
    "max(amnt_max) AS amnt_max",
    "sqrt(try_divide(sum(amnt_scatter + amnt_count * _offset * _offset), sum(amnt_count) - 1)) AS amnt_std",
    "sum(amnt_zero_count) AS amnt_zero_count",
    "sum(amnt_rub_sum) AS amnt_rub_sum",
    "count(mcc) AS mcc_nunique",
    "min(IF(mcc IS NULL, NULL, struct(-row_count AS rarity, mcc))).mcc AS mcc_most_pop",
    "max(IF(mcc IS NULL, NULL, row_count)) / sum(IF(mcc IS NULL, NULL, row_count)) AS mcc_most_pop_share",
)


def merchant_totals(
    transactions: DataFrame, keys: Sequence[str] = (KEY,), counted: str = "true"
) -> DataFrame:
    """Aggregate amounts per key and `mcc`. Rows that fail the SQL predicate `counted` contribute only their key."""
    flagged_df = transactions.withColumn("_counted", expr(counted))
    masked_df = flagged_df.withColumns(
        {name: when(col("_counted"), col(name)) for name in ("amnt", "mcc")}
    )
    return (
        with_amounts(masked_df)
        .groupBy(*keys, "mcc")
        .agg(*map(expr, _MERCHANT_TOTAL_EXPRS))
    )


def build_spending_profile(
    totals_df: DataFrame, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Roll up `merchant_totals` into amount statistics and the most frequent merchant code for each key."""
    key_window = Window.partitionBy(*keys)
    overall_mean = try_divide(
        F.sum("amnt_sum").over(key_window), F.sum("amnt_count").over(key_window)
    )
    # Merge variances using deviations from the overall mean; raw sums of squares would cause catastrophic cancellation.
    centred_df = totals_df.withColumn(
        "_offset", try_divide("amnt_sum", "amnt_count") - overall_mean
    )
    return centred_df.groupBy(*keys).agg(*map(expr, _PROFILE_EXPRS))


def build_recent_spending_profile(
    transactions: DataFrame, lookback_days: Sequence[int] = RECENT_WINDOW_DAYS
) -> DataFrame:
    """Build a spending profile for each application and lookback window, including empty windows."""
    keys = [KEY, "window_days"]
    exploded_df = transactions.withColumn(
        "window_days", explode(lit(list(lookback_days)))
    )
    totals_df = merchant_totals(
        exploded_df, keys, counted="days_before >= 0 AND days_before <= window_days"
    )
    return build_spending_profile(totals_df, keys).withColumn(
        "amnt_zero_share", try_divide("amnt_zero_count", "amnt_count")
    )
