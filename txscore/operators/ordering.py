"""Exact running totals over groups of any size, used for ranks, medians, ROC AUC and batch numbers.

A window over a whole group would sort it in a single task. Instead, values are range-partitioned into
roughly equal ranges, each range is summed independently, and a small table of range totals supplies the
offsets. As in Spark's own sort, the range boundaries are sampled. They only affect load balancing: every
row is summed, and results do not depend on them.
"""

import math
import sys
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from txscore.functions.arrays import lookup
from txscore.functions.numeric import interpolate
from txscore.functions.sql import literal, quoted
from txscore.runtime import RANGE_ROWS_CONF, get_size_limit

RANGE, SALT = "_range", "_salt"
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 60


def with_bucket_index(
    df: DataFrame, value_column: str, boundaries: Sequence[float], output_column: str
) -> DataFrame:
    """Add the number of `boundaries` at or below `value_column` as `output_column`, using binary search.

    `boundaries` must be ascending, distinct and finite.
    """
    if not boundaries:
        return df.withColumn(output_column, when(isnotnull(value_column), 0))
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise treat them as different values.
    numeric_df = df.withColumn("_number", col(value_column).cast("double") + 0.0)
    splits = [-math.inf, *(bound + 0.0 for bound in boundaries), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_number", outputCol=output_column, handleInvalid="keep"
    ).transform(numeric_df)
    return bucketed_df.withColumn(output_column, col(output_column).cast("int")).drop(
        "_number"
    )


def assign_ranges(
    df: DataFrame,
    order_column: str,
    spread_ties_by: str | None = None,
    rows_per_range: int | None = None,
) -> DataFrame:
    """Add `SALT` and `RANGE`, a range index that is non-decreasing in the non-null numeric `order_column`.

    If the values may be skewed, set `spread_ties_by` to a column that distinguishes tied rows. A hot value that
    spans several ranges then gets a dedicated range with that many salts. All other rows get salt 0.
    `rows_per_range` overrides the session's range size, which is useful for wide rows.
    """
    boundary_counts = Counter(
        filter(
            math.isfinite, _sample_range_boundaries(df, order_column, rows_per_range)
        )
    )

    # Beyond 2**53 several integers map to the same double, so a repeated boundary may not be a single value.
    precision_limit = (
        sys.float_info.max if dict(df.dtypes)[order_column] == "double" else 2**53
    )
    hot_values = {
        bound: n
        for bound, n in boundary_counts.items()
        if spread_ties_by and n > 1 and abs(bound) < precision_limit
    }
    boundaries = sorted(
        {*boundary_counts, *(math.nextafter(bound, math.inf) for bound in hot_values)}
    )
    bucketed_df = with_bucket_index(df, order_column, boundaries, RANGE)
    if not hot_values:
        return bucketed_df.withColumn(SALT, lit(0))
    num_salts = lookup(
        [1, *(hot_values.get(bound, 1) for bound in boundaries)], "int", col(RANGE)
    )
    return bucketed_df.withColumn(
        SALT, pmod(xxhash64(spread_ties_by), num_salts).cast("int")
    )


def with_running_totals(
    df: DataFrame,
    group_columns: Sequence[str],
    order_column: str,
    weight_columns: Sequence[str],
    spread_ties_by: str | None = None,
) -> DataFrame:
    """Compute running totals of `weight_columns` per group, ordered by the non-null numeric `order_column`.

    For each weight column W, adds `W_through` (sum over rows ordered at or below the current row), `W_tied`
    (over rows tied with it) and `W_total` (over the whole group). Null is a regular group value. `df` is
    scanned several times, so pass a stored or checkpointed table.
    """
    group_key = struct(*group_columns) if group_columns else lit(0)
    bucketed_df = assign_ranges(df, order_column, spread_ties_by).withColumn(
        "_group", group_key
    )
    partition_keys = ["_group", RANGE, SALT]
    group_window = f"PARTITION BY _group ORDER BY {RANGE} RANGE BETWEEN"
    local_window = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {quoted(order_column)} RANGE BETWEEN"

    offset_exprs, total_exprs = [], []
    for i, weight in enumerate(weight_columns):
        sum_sql = f"sum({quoted(weight)})"
        offset_exprs += [
            f"coalesce({sum_sql} OVER ({group_window} UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _earlier_{i}",
            f"{sum_sql} OVER ({group_window} CURRENT ROW AND CURRENT ROW) - {quoted(weight)} AS _other_salts_{i}",
            f"{sum_sql} OVER ({group_window} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _all_{i}",
        ]
        total_exprs += [
            f"_earlier_{i} + _other_salts_{i} + {sum_sql} OVER ({local_window} UNBOUNDED PRECEDING AND CURRENT ROW)"
            f" AS {quoted(weight + '_through')}",
            f"_other_salts_{i} + {sum_sql} OVER ({local_window} CURRENT ROW AND CURRENT ROW) AS {quoted(weight + '_tied')}",
            f"_all_{i} AS {quoted(weight + '_total')}",
        ]
    subtotals_df = bucketed_df.groupBy(*partition_keys).agg(
        *(F.sum(weight).alias(weight) for weight in weight_columns)
    )
    joined_df = bucketed_df.join(
        subtotals_df.selectExpr(*partition_keys, *offset_exprs).hint("shuffle_hash"),
        partition_keys,
    )
    return joined_df.selectExpr(*map(quoted, df.columns), *total_exprs)


def with_row_number(
    df: DataFrame,
    group_columns: Sequence[str],
    order_column: str,
    output_column: str = "position",
) -> DataFrame:
    """Add a 1-based row number per group, ordered by `order_column`, which must be numeric and unique in its group."""
    totals_df = with_running_totals(
        df.withColumn("_rows", lit(1)), group_columns, order_column, ["_rows"]
    )
    return totals_df.select(*df.columns, col("_rows_through").alias(output_column))


def compute_exact_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    weight_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with the exact, linearly interpolated quantile for each of the named `probabilities`.

    `df` must be a stored or checkpointed table with one row per group and non-null value, and its count in
    `weight_column`. The first pass counts values per range; the second sorts only the ranges containing a target rank.
    """
    bucketed_df = assign_ranges(df, value_column).withColumn(
        "_group", struct(*group_columns)
    )
    range_counts_df = (
        bucketed_df.groupBy("_group", RANGE)
        .agg(F.sum(weight_column).alias("_size"))
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY _group ORDER BY {RANGE}) - _size AS _before",
            "sum(_size) OVER (PARTITION BY _group) - 1 AS _last",
        )
    )
    target_ranks = {
        name: f"{literal(float(probability))} * _last"
        for name, probability in probabilities.items()
    }
    predicates = (
        f"(ceil({rank}) >= _before AND floor({rank}) < _before + _size)"
        for rank in target_ranks.values()
    )
    running_count = f"sum({quoted(weight_column)}) OVER (PARTITION BY _group, {RANGE} ORDER BY {quoted(value_column)})"
    target_ranges_df = range_counts_df.filter(" OR ".join(predicates))
    candidates_df = bucketed_df.join(target_ranges_df, ["_group", RANGE]).selectExpr(
        "*", f"_before + {running_count} AS _end"
    )

    def interpolate_at_rank(rank: str) -> Column:
        low, high = (
            f"min(IF(_end > {round_fn}({rank}), {quoted(value_column)}, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return interpolate(expr(low), expr(high), expr(f"max({rank})"))

    return candidates_df.groupBy(*group_columns).agg(
        *(interpolate_at_rank(rank).alias(name) for name, rank in target_ranks.items())
    )


def _sample_range_boundaries(
    df: DataFrame, order_column: str, rows_per_range: int | None
) -> list[float]:
    """Estimate boundaries that split `df` into task-sized ranges, using a random sample of bounded size."""
    spark, row_count = df.sparkSession, df.count()
    required_ranges = math.ceil(
        row_count / (rows_per_range or get_size_limit(spark, RANGE_ROWS_CONF))
    )
    num_ranges = min(
        max(required_ranges, 4 * spark.sparkContext.defaultParallelism), MAX_RANGES
    )
    fraction = min(1.0, SAMPLES_PER_RANGE * num_ranges / max(row_count, 1))
    samples = np.sort(
        df.select(col(order_column).cast("double"))
        .sample(fraction, seed=0)
        .toArrow()[0]
        .to_numpy()
    )
    return (
        samples[np.arange(1, num_ranges) * len(samples) // num_ranges].tolist()
        if len(samples)
        else []
    )
