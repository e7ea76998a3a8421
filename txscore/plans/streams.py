"""Streaming jobs. Each processes the available files and returns its table. Rerun with the same `output` to resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from txscore.functions.numeric import finite_or_null
from txscore.layout import KEY, NETWORK_MEMBERS, TREE_SCORE_COLUMNS, TREE_MEMBERS
from txscore.models.trees import get_input_names
from txscore.operators.features import build_application_features
from txscore.operators.sequences import Encoding
from txscore.runtime import resolve_output_dir, with_settings
from txscore.sources import files
from txscore.sources.release import Release
from txscore.sources.tables import read_table, stream_table, get_table_path
from txscore.sources.versions import Table
from txscore.streaming.scores import assemble_scores, score_application_stream
from txscore.streaming.sequences import maintain_network_scores, maintain_sequences
from txscore.streaming.transactions import (
    maintain_profiles,
    append_transaction_versions,
)

SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
# A task that deduplicates versions holds all its rows in memory, at about 20 times their Parquet size.
VERSION_TASK_BYTES = 2**24


def stream_transactions_load(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and store transaction versions as files arrive, and count the stored rows per application."""
    transactions = stream_table(spark, data, "card_transactions")
    output = resolve_output_dir(spark, output, "stream-load")
    # The number of state partitions is fixed on a stream's first run.
    num_partitions = (
        files.size_in_bytes(spark, get_table_path(data, "card_transactions"))
        // VERSION_TASK_BYTES
    )
    partition_settings = {
        SCAN_BYTES: spark.conf.get(SCAN_BYTES, None) or VERSION_TASK_BYTES,
        SHUFFLE_TASKS: max(num_partitions, int(spark.conf.get(SHUFFLE_TASKS))),
    }
    with with_settings(spark, partition_settings):
        stored_versions = append_transaction_versions(transactions, output)
    return stored_versions.groupBy(KEY).agg(
        count("*").alias("stored_rows"),
        count_distinct("transaction_number").alias("distinct_numbers"),
        coalesce(F.sum(finite_or_null("amnt")), lit(0.0)).alias("amnt_sum"),
    )


def stream_application_profile(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Update each application's amount statistics and most frequent merchant code as transactions arrive."""
    output = resolve_output_dir(spark, output, "stream-profiles")
    return maintain_profiles(stream_table(spark, data, "card_transactions"), output)


def stream_last_sequences(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Maintain each application's latest 750 encoded transactions in order, handling late and out-of-order rows."""
    transactions = stream_table(spark, data, "card_transactions")
    encoding = Encoding.of(Release(spark, data))
    sequences = maintain_sequences(
        transactions, encoding, resolve_output_dir(spark, output, "stream-sequences")
    )
    return sequences.select(KEY, "row_count", "sequence_length", "sequences")


def stream_network_rescoring(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Rescore an application with the third neural network whenever new transactions arrive for it."""
    transactions = stream_table(spark, data, "card_transactions")
    applications = read_table(spark, data, "applications")
    output = resolve_output_dir(spark, output, "stream-rescoring")
    return maintain_network_scores(
        transactions,
        applications,
        Release(spark, data),
        NETWORK_MEMBERS[2].model,
        output,
    )


def stream_tree_scoring(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Score incoming applications using the stored feature table, rebuilding it if any model inputs are missing."""
    output = resolve_output_dir(spark, output, "stream-tree-scores")
    models = dict(
        zip(
            TREE_SCORE_COLUMNS,
            Release(spark, data)
            .tree_models([tree.model for tree in TREE_MEMBERS])
            .values(),
        )
    )
    feature_table = Table(spark, f"{output}/features", key=[KEY])
    feature_names = [
        name for name in get_input_names(models.values()) if name != "product"
    ]
    if feature_table.latest() is None or not set(feature_names) <= set(
        feature_table.read().columns
    ):
        feature_table.replace(
            build_application_features(
                read_table(spark, data, "card_transactions"), feature_names
            )
        )
    return score_application_stream(
        stream_table(spark, data, "applications"), feature_table, models, output
    )


def stream_score_assembly(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Combine the seven models' scores per application as they arrive, and flag applications ready for blending."""
    return assemble_scores(
        stream_table(spark, data, "model_scores"),
        resolve_output_dir(spark, output, "stream-scores"),
    )
