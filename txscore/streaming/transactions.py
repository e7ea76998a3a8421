"""Streaming jobs that maintain deduplicated transaction versions and running spending profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr

from txscore.layout import FEATURES, KEY
from txscore.operators.spending import merchant_totals, build_spending_profile
from txscore.runtime import materialize
from txscore.sources.versions import Table, VersionedFolder
from txscore.streaming.runner import run_stream


def append_transaction_versions(
    transactions: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Append every version of a transaction to `output_dir/versions` exactly once, and return that table.

    Rows with the same key and features are deduplicated, regardless of their source file or how late they arrive.
    """
    spark = transactions.sparkSession
    sink = VersionedFolder(spark, f"{output_dir}/versions")
    # Unlike streaming dropDuplicates, an aggregation combines duplicates before the shuffle. All rows in a
    # micro-batch share one timestamp, even on replay, so a version is new if its min and max timestamps are equal.
    grouped = transactions.withColumn("_seen", current_timestamp()).groupBy(
        KEY, "transaction_number", *FEATURES
    )
    versions_df = grouped.agg(
        F.min("file_no").alias("file_no"), expr("min(_seen) = max(_seen) AS _new")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_versions_df = batch_df.filter("_new").select(*transactions.columns)
        if sink.has(f"batch-{batch_id}"):
            # A replayed batch is not written again, but it must still be consumed to rebuild the streaming state.
            new_versions_df.write.format("noop").mode("append").save()
            return
        with sink.publishing(f"batch-{batch_id}") as path:
            new_versions_df.write.parquet(path)

    run_stream(
        spark,
        versions_df.writeStream.outputMode("update").foreachBatch(append_batch),
        output_dir,
        trigger_interval,
    )
    return spark.read.schema(transactions.schema).parquet(
        *(version.path for version in sink.published())
    )


def maintain_profiles(
    transactions: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain each application's spending profile in `output_dir/profiles`, and return that table.

    The streaming state is a fixed-size total per application and merchant code. Each micro-batch upserts the
    changed totals and rebuilds only the affected applications' profiles, so replays are idempotent.
    """
    spark = transactions.sparkSession
    totals_table = Table(
        spark, f"{output_dir}/merchant_totals", key=[KEY, "merchant"], bucket_by=[KEY]
    )
    profiles_table = Table(spark, f"{output_dir}/profiles", key=[KEY])

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(
            batch_df.withColumn("merchant", expr("coalesce(string(mcc), 'unknown')"))
        )
        profiles_table.upsert(
            build_spending_profile(totals_table.upsert(batch_df).lookup(batch_df))
        )

    run_stream(
        spark,
        merchant_totals(transactions)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch),
        output_dir,
        trigger_interval,
    )
    return profiles_table.read()
