"""ROC AUC and log loss metrics for default scores. Rows must have a non-null score and a `flag` of 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, isnotnull, lit

from txscore.functions.numeric import cross_entropy, equal_frequency_quantiles
from txscore.layout import KEY, LOSS_REPORT_BATCHES, TRAINING_BATCH_SIZE
from txscore.operators.batching import assign_batches
from txscore.operators.ordering import with_running_totals
from txscore.operators.reshape import SLOT, slot_name, unpivot_to_slots
from txscore.runtime import materialize
from txscore.sources.tables import create_constant_table


def count_classes_by_score(
    scored_df: DataFrame, group_columns: Sequence[str], score: str = "score"
) -> DataFrame:
    """Count `repaid` and `defaults` per group and distinct score, collapsing tied scores into one row."""
    counts = (
        expr("count_if(flag = 0) AS repaid"),
        expr("count_if(flag = 1) AS defaults"),
    )
    return (
        scored_df.filter(isnotnull(score)).groupBy(*group_columns, score).agg(*counts)
    )


def roc_auc(
    scored_df: DataFrame, group_columns: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute the exact `roc_auc` per group, with its `applications` and `defaults` counts.

    AUC is the fraction of (defaulted, repaid) pairs in which the defaulter scores higher, with ties counting as
    half. It is null unless both classes are present. Pairs are counted with running totals, avoiding a cross join.
    """
    return roc_auc_from_counts(
        materialize(count_classes_by_score(scored_df, group_columns, score)),
        group_columns,
        score,
    )


def roc_auc_from_counts(
    counts_df: DataFrame, group_columns: Sequence[str], score: str = "score"
) -> DataFrame:
    """Compute `roc_auc` from the stored or checkpointed output of `count_classes_by_score`."""
    concordant_pairs = "sum(defaults * (repaid_through - repaid_tied / 2))"
    return (
        with_running_totals(counts_df, group_columns, score, ["repaid"])
        .groupBy(*group_columns)
        .agg(
            expr("coalesce(sum(repaid + defaults), 0) AS applications"),
            expr("coalesce(sum(defaults), 0) AS defaults"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(defaults)) * sum(repaid)) AS roc_auc"
            ),
        )
    )


def roc_auc_by_column(
    scored_df: DataFrame, columns: Sequence[str], name_column: str = "model_name"
) -> DataFrame:
    """Compute `roc_auc` for several score columns in one pass. Returns one row per column, even if it is all null."""
    auc_df = roc_auc(unpivot_to_slots(scored_df, ["flag"], columns, "score"), [SLOT])
    slots_df = create_constant_table(
        scored_df.sparkSession, [(slot,) for slot in range(len(columns))], f"{SLOT} int"
    )
    result_df = slots_df.join(auc_df, SLOT, "left").fillna(
        0, ["applications", "defaults"]
    )
    return result_df.select(
        slot_name(columns).alias(name_column), "applications", "defaults", "roc_auc"
    )


def estimate_roc_auc(
    scored_df: DataFrame, group_columns: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Approximate `roc_auc` to within 1.2 / `num_quantiles`, in a single pass and without sorting the input.

    Each class in a group is summarized by a quantile sketch, and AUC is computed on the two sketches.
    """
    sketch = equal_frequency_quantiles("score", num_quantiles).alias("quantiles")
    sketches_df = scored_df.groupBy(*group_columns, "flag").agg(
        count("*").alias("members"), sketch
    )
    quantiles_df = sketches_df.select(
        *group_columns, "flag", "members", explode("quantiles").alias("score")
    )

    window = Window.partitionBy(*group_columns).orderBy("score")
    repaid = F.sum(1 - col("flag"))
    repaid_below = (
        repaid.over(window)
        - repaid.over(window.rangeBetween(Window.currentRow, Window.currentRow)) / 2
    )
    return (
        quantiles_df.withColumn("beaten", repaid_below)
        .groupBy(*group_columns)
        .agg(
            expr("max(members * flag) + max(members * (1 - flag)) AS applications"),
            expr("max(members * flag) AS defaults"),
            expr(
                f"IF(min(flag) < max(flag), sum(beaten * flag) / {num_quantiles**2}, NULL) AS roc_auc"
            ),
        )
    )


def log_loss(
    scored_df: DataFrame, group_columns: Sequence[str] = (), logit: str = "score"
) -> DataFrame:
    """Compute the mean binary cross-entropy of logits per group as `log_loss`, with its `applications` count."""
    loss = avg(cross_entropy(logit, "flag"))
    return scored_df.groupBy(*group_columns).agg(
        count("*").alias("applications"), loss.alias("log_loss")
    )


def compute_batch_losses(
    scored_df: DataFrame, group_columns: Sequence[str], size: int = TRAINING_BATCH_SIZE
) -> DataFrame:
    """Compute `batch_loss` for each group's consecutive batches in `app_id` order, with a 1-based `batch_no`."""
    batches_df = assign_batches(
        materialize(scored_df), group_columns, KEY, size
    ).withColumnRenamed("batch_in_block", "batch_no")
    return log_loss(batches_df, [*group_columns, "batch_no"]).withColumnRenamed(
        "log_loss", "batch_loss"
    )


def running_loss(
    batches_df: DataFrame,
    group_columns: Sequence[str],
    report_every: int = LOSS_REPORT_BATCHES,
) -> DataFrame:
    """Add `running_loss`, the cumulative mean of `batch_loss`, and flag every `report_every`-th batch and the last."""
    weighted_df = materialize(batches_df).withColumn("_one", lit(1))
    totals_df = with_running_totals(
        weighted_df, group_columns, "batch_no", ["batch_loss", "_one"]
    )
    return totals_df.selectExpr(
        *batches_df.columns,
        "batch_loss_through / _one_through AS running_loss",
        f"_one_through % {report_every} = 0 OR _one_through = _one_total AS reported",
    )
