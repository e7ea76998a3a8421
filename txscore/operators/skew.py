"""Data skew handling: prevent a hot key, such as a pooled account with a third of the log, from overloading one task."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    spark_partition_id,
)

from txscore.operators.reshape import union_by_name
from txscore.runtime import (
    HOT_KEY_ROWS_CONF,
    MAX_HOT_KEYS_CONF,
    fits_broadcast,
    materialize,
    get_size_limit,
)

Transform = Callable[[DataFrame], DataFrame]


class HotKeys(NamedTuple):
    """The largest keys that exceed the per-task row limit, and the maximum number of tasks any unlisted key needs.

    `grouped` means the rows are already partitioned by key, so operators can skip the shuffle.
    `only_hot` means the rows of non-hot keys have been filtered out.
    """

    listed: list
    unlisted_tasks: int
    grouped: bool = False
    only_hot: bool = False


# A transformation over complete histories that takes their rows and hot key metadata.
HistoryJob = Callable[[DataFrame, HotKeys], DataFrame]


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the hot keys, for reuse across operations on `df`. Reads only the key column and pre-aggregates map-side."""
    spark = df.sparkSession
    max_hot_keys = get_size_limit(spark, MAX_HOT_KEYS_CONF)
    max_task_rows = get_size_limit(spark, HOT_KEY_ROWS_CONF)
    key_counts_df = (
        df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("_rows"))
    )
    top_keys = (
        key_counts_df.filter(col("_rows") > max_task_rows)
        .orderBy(desc("_rows"), key)
        .limit(max_hot_keys + 1)
        .collect()
    )
    unlisted_tasks = (
        max(math.ceil(top_keys[max_hot_keys][1] / max(max_task_rows, 1)), 2)
        if top_keys[max_hot_keys:]
        else 1
    )
    return HotKeys([row[0] for row in top_keys[:max_hot_keys]], unlisted_tasks)


def apply_with_skew_split(
    df: DataFrame,
    key: str,
    ordinary: Transform,
    hot: Transform,
    per_key: DataFrame | None = None,
    known: HotKeys | None = None,
) -> DataFrame:
    """Apply `ordinary` to keys that fit in one task and `hot` to the rest, then union the results.

    Both transforms must produce the same result; `ordinary` may co-locate all of a key's rows, but `hot` must not.
    If there are too many hot keys to list, `hot` is applied to all rows. Rows with a null key are dropped.
    Hot keys are detected by counting rows, unless they are passed as `known`.

    If `per_key` is given, the rows are first joined to it as in `skew_aware_join`. If that requires a shuffle,
    `ordinary` receives its rows already partitioned by the key.
    """
    df = df.filter(isnotnull(key))
    hot_keys = known or find_hot_keys(df, key)
    splits = _split_by_hot_keys(df, key, hot_keys, per_key)
    if hot_keys.unlisted_tasks > 1:
        return hot(union_by_name(splits))
    if hot_keys.only_hot:
        return hot(splits[-1])
    return union_by_name(
        [transform(split_df) for transform, split_df in zip((ordinary, hot), splits)]
    )


def skew_aware_join(
    df: DataFrame, per_key: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join a large, possibly skewed table to a narrow lookup table with one row per key.

    A small `per_key` is broadcast. Otherwise only its rows for the hottest keys are broadcast, so the
    matching rows of `df` are not shuffled, and the remaining keys use a shuffle join. That join is salted
    if any hot keys remain.
    """
    per_key = materialize(per_key)
    if fits_broadcast(per_key):
        return df.join(broadcast(per_key), key, how)
    return union_by_name(
        _split_by_hot_keys(df, key, find_hot_keys(df, key), per_key, how)
    )


def _split_by_hot_keys(
    df: DataFrame,
    key: str,
    hot_keys: HotKeys,
    per_key: DataFrame | None,
    how: str = "inner",
) -> list[DataFrame]:
    """Split `df` into unlisted keys followed by listed hot keys (if any), joining each split to `per_key` if given."""
    is_hot = col(key).isin(hot_keys.listed)
    unlisted_df, *hot_dfs = (
        [df.filter(~is_hot | isnull(key)), df.filter(is_hot)]
        if hot_keys.listed
        else [df]
    )
    if per_key is None:
        return [unlisted_df, *hot_dfs]
    how = "left_semi" if (how, per_key.columns) == ("inner", [key]) else how
    hot_dfs = [
        hot_df.join(broadcast(per_key.filter(is_hot)), key, how) for hot_df in hot_dfs
    ]
    if hot_keys.unlisted_tasks == 1:
        return [unlisted_df.join(per_key, key, how), *hot_dfs]
    salted_df = unlisted_df.withColumn(
        "_salt", spark_partition_id() % hot_keys.unlisted_tasks
    )
    replicated_df = per_key.withColumn(
        "_salt", explode(sequence(lit(0), lit(hot_keys.unlisted_tasks - 1)))
    )
    return [salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt"), *hot_dfs]
