"""Streaming jobs that score incoming applications with the tree models and assemble model scores for blending."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txscore.functions.numeric import row_mean
from txscore.layout import KEY, NETWORK_SCORE_COLUMNS, TREE_SCORE_COLUMNS
from txscore.models.trees import TreeModels, score_trees
from txscore.operators.blending import pivot_scores
from txscore.operators.reshape import join_on_keys
from txscore.runtime import materialize
from txscore.sources.versions import Table
from txscore.streaming.runner import run_stream


def score_application_stream(
    applications: DataFrame,
    features_table: Table,
    models: TreeModels,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Score incoming applications using stored features, upsert into `output_dir/scores`, and return that table.

    For applications without stored features, `has_history` is false and the scores are null. Each micro-batch
    is upserted by key, so replays do not create duplicates.
    """
    spark = applications.sparkSession
    scores_table = Table(spark, f"{output_dir}/scores", key=[KEY])

    def score_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df.select(KEY, "product"))
        # Spark estimates micro-batch size from compressed files, so a plain join could broadcast millions of rows.
        inputs_df = join_on_keys([features_table.lookup(batch_df), batch_df], [KEY])
        scored_df = score_trees(inputs_df, models).withColumn("has_history", lit(True))
        result_df = join_on_keys([batch_df, scored_df], [KEY], "left").fillna(
            {"has_history": False}
        )
        scores_table.upsert(
            result_df.select(
                KEY,
                "has_history",
                *models,
                row_mean(list(models)).alias("mean_boosting"),
            )
        )

    run_stream(
        spark,
        applications.writeStream.foreachBatch(score_batch),
        output_dir,
        trigger_interval,
    )
    return scores_table.read()


def assemble_scores(
    scores: DataFrame,
    output_dir: str,
    tree_cols: Sequence[str] = TREE_SCORE_COLUMNS,
    network_cols: Sequence[str] = NETWORK_SCORE_COLUMNS,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Pivot scores to one row per application in `output_dir/assembled`, marked `ready` once all models have scored."""
    spark = scores.sparkSession
    model_cols = [*tree_cols, *network_cols]
    assembled_table = Table(spark, f"{output_dir}/assembled", key=[KEY])
    pivoted_df = pivot_scores(scores, model_cols).select(
        KEY,
        *model_cols,
        row_mean(tree_cols).alias("mean_boosting"),
        "models_seen",
        (col("models_seen") == len(model_cols)).alias("ready"),
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        assembled_table.upsert(batch_df)

    run_stream(
        spark,
        pivoted_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        trigger_interval,
    )
    return assembled_table.read()
