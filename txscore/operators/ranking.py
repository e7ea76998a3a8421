"""Ranks and softmax weights across all applications."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, isnotnull, isnull, lit

from txscore.functions.arrays import lookup
from txscore.operators.ordering import with_running_totals, with_bucket_index
from txscore.operators.reshape import SLOT, pivot_from_slots, unpivot_to_slots
from txscore.operators.sketches import build_quantile_sketches
from txscore.operators.skew import skew_aware_join
from txscore.runtime import materialize


def mean_position(weight: str) -> Column:
    """Return a row's rank from the `with_running_totals` columns for `weight`. Ties get their average rank."""
    return expr(f"{weight}_through - ({weight}_tied - 1) / 2")


def average_rank(
    rows: DataFrame,
    key: str,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str = "rank",
) -> DataFrame:
    """Rank `value_col` within `group_cols`, ascending from 1. Ties get their average rank and nulls get a null rank.

    `key` identifies the rows within a group, so that a heavily tied value can be spread across tasks.
    """
    rows = materialize(rows)
    return _rank_values(rows, key, group_cols, value_col, output_col).unionByName(
        rows.filter(isnull(value_col)), allowMissingColumns=True
    )


def rank_columns(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add `{column}_rank`, the average rank over all rows, for each column. All columns share a single sort."""
    rows = materialize(rows)
    ranked_df = _rank_values(
        unpivot_to_slots(rows, [key], columns, "_value"), key, [SLOT], "_value", "_rank"
    )
    return rows.join(
        pivot_from_slots(
            ranked_df, [key], "_rank", [f"{column}_rank" for column in columns]
        ),
        key,
        "left",
    )


def estimate_rank_columns(
    rows: DataFrame, key: str, columns: Sequence[str], steps: int = 1200
) -> DataFrame:
    """Approximate `rank_columns` from quantile sketches, without a sort. The error is at most 1.1 / `steps` of the rows."""
    rows = materialize(rows)
    for column, sketch in zip(columns, build_quantile_sketches(rows, columns, steps)):
        boundaries, rank_fractions = _compute_rank_intervals(
            sketch.quantiles([(step + 0.5) / steps for step in range(steps)]), steps
        )
        ranks = [
            min(max(fraction * sketch.count + 0.5, 1), sketch.count)
            for fraction in rank_fractions
        ]
        rows = with_bucket_index(rows, column, boundaries, "_interval")
        rows = rows.withColumn(
            f"{column}_rank", lookup(ranks, "double", col("_interval"))
        ).drop("_interval")
    return rows.select(key, *(name for name in rows.columns if name != key))


def softmax(
    rows: DataFrame, group_col: str, value_col: str, output_col: str = "weight"
) -> DataFrame:
    """Compute the softmax of `value_col` within each group. The group maximum is subtracted for numerical stability."""
    rows = materialize(rows)
    group_max_df = rows.groupBy(group_col).agg(F.max(value_col).alias("_top"))
    exp_term = exp(col(value_col) - col("_top"))
    normalizers_df = (
        skew_aware_join(rows, group_max_df, group_col)
        .groupBy(group_col)
        .agg(F.max("_top").alias("_top"), F.sum(exp_term).alias("_sum"))
    )
    return skew_aware_join(rows, normalizers_df, group_col).select(
        *rows.columns, (exp_term / col("_sum")).alias(output_col)
    )


def softmax_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `{column}_soft`, the softmax over all rows, for each column."""
    rows = materialize(rows)
    max_values = rows.select(*map(F.max, columns)).first()
    exp_terms = [
        exp(col(column) - max_value) for column, max_value in zip(columns, max_values)
    ]
    sums = rows.select(*map(F.sum, exp_terms)).first()
    return rows.withColumns(
        {
            f"{column}_soft": term / total
            for column, term, total in zip(columns, exp_terms, sums)
        }
    )


def _rank_values(
    rows: DataFrame,
    key: str,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    non_null_df = rows.filter(isnotnull(value_col)).withColumn("_rows", lit(1))
    running_totals_df = with_running_totals(
        non_null_df, group_cols, value_col, ["_rows"], spread_ties_by=key
    )
    return running_totals_df.select(
        *rows.columns, mean_position("_rows").alias(output_col)
    )


def _compute_rank_intervals(
    quantiles: list[float], steps: int
) -> tuple[list[float], list[float]]:
    """Return boundaries that give each distinct quantile its own interval, and each interval's fractional rank."""
    count_below = quantiles.count(-math.inf)
    boundaries = []
    rank_fractions = [count_below / steps]
    for value, count in sorted(Counter(filter(math.isfinite, quantiles)).items()):
        for boundary, position in (
            (value, count_below + count / 2),
            (math.nextafter(value, math.inf), count_below + count),
        ):
            if boundaries and boundaries[-1] == boundary:
                rank_fractions[-1] = position / steps
            elif math.isfinite(boundary):
                boundaries.append(boundary)
                rank_fractions.append(position / steps)
        count_below += count
    return boundaries, rank_fractions
