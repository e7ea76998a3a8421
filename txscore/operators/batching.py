"""Assign applications to numbered batches without sorting a whole bucket in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, xxhash64

from txscore.functions.arrays import lookup
from txscore.layout import KEY, SCORING_BATCH_SIZE, TRAINING_BATCH_SIZE
from txscore.operators.ordering import with_running_totals, with_row_number
from txscore.runtime import broadcast_if_small, materialize


def assign_batches(
    df: DataFrame, block_cols: Sequence[str], order_col: str, size: int
) -> DataFrame:
    """Split each block (a `block_cols` group) into consecutive batches by `order_col`; only the last may be partial.

    Adds `batch_in_block` and `slot` (the position in the batch), both 1-based. `df` must be stored or checkpointed.
    """
    if size < 1:
        raise ValueError(f"a batch needs at least one row, got {size}")
    batch_exprs = (
        f"(_position - 1) DIV {size} + 1 AS batch_in_block",
        f"int((_position - 1) % {size}) + 1 AS slot",
    )
    return (
        with_row_number(df, block_cols, order_col, "_position")
        .selectExpr("*", *batch_exprs)
        .drop("_position")
    )


def assign_scoring_batches(
    sequences_df: DataFrame, size: int = SCORING_BATCH_SIZE
) -> DataFrame:
    """Split stored sequences into batches of equal padded length. `batch_no` increases with padded length."""
    batch_counts = dict(_count_batches(sequences_df, ["padded_length"], size).collect())
    offsets = accumulate(
        (batch_counts.get(length, 0) for length in range(max(batch_counts, default=0))),
        initial=0,
    )
    batch_no = lookup(offsets, "bigint", col("padded_length")) + col("batch_in_block")
    return (
        assign_batches(sequences_df, ["padded_length"], KEY, size)
        .withColumn("batch_no", batch_no)
        .drop("batch_in_block")
    )


def plan_shuffled_batches(
    examples_df: DataFrame,
    epochs: Sequence[int],
    size: int = TRAINING_BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Plan the training batches of each epoch for rows with `app_id`, `chunk` and `padded_length`.

    Each epoch orders the chunks, and the length buckets within each chunk, in a seeded random order.
    Batch membership is the same in every epoch; `batch_no` numbers the batches in that epoch's order.
    """
    block_cols = ["chunk", "padded_length"]
    examples_df = materialize(examples_df)
    blocks_df = materialize(_count_batches(examples_df, block_cols, size)).withColumn(
        "epoch", explode(lit(list(epochs)))
    )
    hashed_df = blocks_df.withColumn("_turn", xxhash64(lit(seed), "epoch", "chunk"))
    chunk_window = Window.partitionBy("epoch", "chunk").orderBy(
        xxhash64("_turn", "padded_length"), "padded_length"
    )
    chunk_offset = col("batches_through") - col("batches_tied")
    block_offset = F.sum("batches").over(chunk_window) - col("batches")
    cumulative_df = with_running_totals(hashed_df, ["epoch"], "_turn", ["batches"])
    offsets_df = cumulative_df.select(
        "epoch", *block_cols, (chunk_offset + block_offset).alias("_earlier")
    )
    batches_df = assign_batches(examples_df, block_cols, KEY, size).join(
        broadcast_if_small(materialize(offsets_df)), block_cols
    )
    return batches_df.withColumn(
        "batch_no", col("_earlier") + col("batch_in_block")
    ).drop("_earlier")


def _count_batches(df: DataFrame, block_cols: list[str], size: int) -> DataFrame:
    return df.groupBy(*block_cols).agg(ceil(count("*") / size).alias("batches"))
