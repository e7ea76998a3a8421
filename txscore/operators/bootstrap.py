"""Bootstrap confidence intervals for ROC AUC.

Uses the Poisson bootstrap, a distributed form of resampling with replacement: in each resample, an
application gets a Poisson(1) weight derived from a hash of its id. As a result, the scores are
shuffled once rather than once per resample, all models share the same resamples, and the resamples
are deterministic regardless of partitioning or task retries.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    percentile,
    stddev_samp,
    when,
    xxhash64,
)

from txscore.layout import KEY
from txscore.operators.ordering import RANGE, SALT, assign_ranges
from txscore.runtime import materialize
from txscore.sources.schemas import extend_schema

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def bootstrap_roc_auc(
    scored_df: DataFrame, group_col: str, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Return the exact `roc_auc` per group, with its bootstrap `std_error` and 95% interval (`auc_low`, `auc_high`).

    Requires `app_id`, a non-null double `score` and a `flag` of 0 or 1.
    """
    hashed_df = materialize(
        scored_df.select(
            group_col, "score", "flag", xxhash64(lit(seed), KEY).alias("_draw")
        )
    )

    def count_pairs(table: pa.Table) -> pa.Table:
        columns = (table[name].to_numpy() for name in ("score", "flag", "_draw"))
        repaid, defaults, excess_concordant = _count_resampled_pairs(
            *columns, resamples
        ).T
        group_keys = {
            name: pa.repeat(table[name][0], resamples + 1)
            for name in (group_col, RANGE)
        }
        totals = {"repaid": repaid, "defaults": defaults, "lead": excess_concordant}
        return pa.table(group_keys | {"resample": np.arange(resamples + 1)} | totals)

    bucketed_df = assign_ranges(hashed_df, "score", spread_ties_by="_draw")
    count_fields = "resample bigint, repaid double, defaults double, lead double"
    schema = extend_schema(bucketed_df.schema, [group_col, RANGE], count_fields)
    partial_counts_df = bucketed_df.groupBy(group_col, RANGE, SALT).applyInArrow(
        count_pairs, schema
    )
    # Only ranges of identical scores have multiple salts, so cross-salt pairs are ties and add nothing to `lead`.
    range_counts_df = partial_counts_df.groupBy(group_col, "resample", RANGE).agg(
        *(F.sum(c).alias(c) for c in ("repaid", "defaults", "lead"))
    )
    cumulative_repaid = F.sum("repaid").over(
        Window.partitionBy(group_col, "resample").orderBy(RANGE)
    )
    concordant_pairs = col("defaults") * (cumulative_repaid - col("repaid") / 2) + col(
        "lead"
    )
    auc_df = (
        range_counts_df.withColumn("wins", concordant_pairs)
        .groupBy(group_col, "resample")
        .agg(expr("try_divide(sum(wins), sum(defaults) * sum(repaid)) AS auc"))
    )
    resampled_auc = when(col("resample") > 0, col("auc"))
    return auc_df.groupBy(group_col).agg(
        F.max(when(col("resample") == 0, col("auc"))).alias("roc_auc"),
        stddev_samp(resampled_auc).alias("std_error"),
        percentile(resampled_auc, 0.025).alias("auc_low"),
        percentile(resampled_auc, 0.975).alias("auc_high"),
    )


def _count_resampled_pairs(
    scores: np.ndarray, flags: np.ndarray, row_hashes: np.ndarray, resamples: int
) -> np.ndarray:
    """Return the repaid count, default count and excess concordant pairs for each resample of one score range.

    A (default, repaid) pair is concordant if the default scores higher, and a tie counts as half. The excess is
    the concordant count minus half of all such pairs. Resample 0 is the original data.
    """
    _, score_indices = np.unique(scores, return_inverse=True)
    totals = np.empty((resamples + 1, 3))
    for resample in range(resamples + 1):
        weights = _draw_poisson_counts(row_hashes, resample) if resample else 1
        repaid = np.bincount(score_indices, weights * (1 - flags))
        defaults = np.bincount(score_indices, weights * flags)
        concordant_pairs = defaults @ (np.cumsum(repaid) - repaid / 2)
        totals[resample] = (
            repaid.sum(),
            defaults.sum(),
            concordant_pairs - repaid.sum() * defaults.sum() / 2,
        )
    return totals


def _draw_poisson_counts(row_hashes: np.ndarray, resample: int) -> np.ndarray:
    """Draw each row's Poisson(1) weight from output number `resample` of a SplitMix64 generator seeded by its hash."""
    bits = row_hashes.view(np.uint64) + np.uint64(resample * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_POISSON_CDF, (bits ^ (bits >> np.uint64(31))) / 2.0**64)
