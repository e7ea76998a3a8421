"""Streaming jobs that maintain each application's sequence of recent transactions and its network score.

The stored table serves as the state. Each micro-batch is merged into it with the batch operators, which
spread a hot key across many tasks, whereas a per-key stateful function would process it in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, struct

from txscore.layout import KEY
from txscore.models.networks import load_networks, score_sequences
from txscore.operators.reshape import join_on_keys
from txscore.operators.sequences import (
    Encoding,
    extend_sequences,
    compute_history_sizes,
    with_padded_length,
)
from txscore.runtime import broadcast_if_small, materialize
from txscore.sources.release import Release
from txscore.sources.versions import Table
from txscore.streaming.runner import run_stream


def maintain_sequences(
    transactions: DataFrame,
    encoding: Encoding,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain each application's unpadded sequence and `row_count` in `output_dir/sequences`; return that table."""
    spark = transactions.sparkSession
    sequences_table = Table(spark, f"{output_dir}/sequences", key=[KEY])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not sequences_table.has(change_label := f"batch-{batch_id}"):
            sequences_table.upsert(
                _merge_batch_into_sequences(
                    sequences_table,
                    batch_df,
                    _count_rows_by_application(batch_df),
                    encoding,
                ),
                change_label,
            )

    run_stream(
        spark,
        transactions.writeStream.foreachBatch(upsert_batch),
        output_dir,
        trigger_interval,
    )
    return sequences_table.read()


def maintain_network_scores(
    transactions: DataFrame,
    applications: DataFrame,
    release: Release,
    network_name: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Rescore each micro-batch's registered applications, upsert into `output_dir/scores`, and return that table."""
    spark = transactions.sparkSession
    encoding = Encoding.of(release)
    tensors = load_networks(release, [network_name])[network_name]
    sequences_table = Table(spark, f"{output_dir}/sequences", key=[KEY])
    scores_table = Table(spark, f"{output_dir}/scores", key=[KEY])

    def rescore_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_label = f"batch-{batch_id}"
        batch_counts = _count_rows_by_application(batch_df)
        is_replay = sequences_table.has(change_label)
        merged_df = (
            sequences_table.lookup(batch_counts)
            if is_replay
            else _merge_batch_into_sequences(
                sequences_table, batch_df, batch_counts, encoding
            )
        )
        registered_df = applications.join(
            broadcast_if_small(batch_counts.select(KEY)), KEY, "left_semi"
        )
        products_df = registered_df.groupBy(KEY).agg(
            collect_list(struct("product")).alias("_products")
        )
        # Join while the sequences are still partitioned by application, so that only the products are shuffled.
        updates_df = materialize(join_on_keys([merged_df, products_df], [KEY], "left"))
        if not is_replay:
            sequences_table.upsert(updates_df.drop("_products"), change_label)
        inputs_df = with_padded_length(
            updates_df.select(*merged_df.columns, inline("_products")),
            release.length_map,
        )
        passthrough_cols = [KEY, "row_count", "padded_length"]
        scores_table.upsert(
            score_sequences(
                inputs_df, {"score": tensors}, release.embedding_sizes, passthrough_cols
            )
        )

    run_stream(
        spark,
        transactions.writeStream.foreachBatch(rescore_batch),
        output_dir,
        trigger_interval,
    )
    return scores_table.read()


def _count_rows_by_application(batch_df: DataFrame) -> DataFrame:
    """Return the `row_count` of each application within a micro-batch."""
    return materialize(compute_history_sizes(batch_df).select(KEY, "row_count"))


def _merge_batch_into_sequences(
    sequences_table: Table,
    batch_df: DataFrame,
    batch_counts: DataFrame,
    encoding: Encoding,
) -> DataFrame:
    """Return updated rows for the applications in `batch_counts`. The batch must not already be in the table."""
    total_counts, existing_df = batch_counts, None
    if sequences_table.latest():
        existing_df = materialize(sequences_table.lookup(batch_counts))
        combined_counts = batch_counts.unionByName(
            existing_df.select(*batch_counts.columns)
        )
        total_counts = combined_counts.groupBy(KEY).agg(
            F.sum("row_count").alias("row_count")
        )
    return extend_sequences(existing_df, batch_df, encoding).join(total_counts, KEY)
