"""Jobs that evaluate logged model scores and their blend against ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txscore.layout import KEY, NETWORK_SCORE_COLUMNS, SCORE_COLUMNS
from txscore.operators.blend_analysis import run_ablation, compute_cutoff_curve
from txscore.operators.blending import get_max_scores, get_complete_scores, pivot_scores
from txscore.operators.bootstrap import bootstrap_roc_auc
from txscore.operators.correlations import pairwise_rank_correlations
from txscore.operators.labels import labelled
from txscore.operators.metrics import (
    compute_batch_losses,
    estimate_roc_auc,
    log_loss,
    roc_auc,
    running_loss,
)
from txscore.plans.blending import load_blended_scores
from txscore.sources.tables import read_table


def model_roc_auc(spark: SparkSession, data: str) -> DataFrame:
    """Compute the exact ROC AUC per model and labelled dataset."""
    return roc_auc(_load_labelled_scores(spark, data), ["model_name", "dataset"])


def approx_roc_auc(spark: SparkSession, data: str) -> DataFrame:
    """Estimate ROC AUC per model and credit product to within 0.003, cheaply enough for routine monitoring."""
    return estimate_roc_auc(
        _load_labelled_scores(spark, data), ["model_name", "product"]
    )


def auc_bootstrap_interval(spark: SparkSession, data: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's ROC AUC (200 resamples) to separate gains from noise."""
    return bootstrap_roc_auc(_load_labelled_scores(spark, data), "model_name")


def model_log_loss(spark: SparkSession, data: str) -> DataFrame:
    """Compute the mean cross-entropy per neural network and labelled dataset."""
    return log_loss(_load_labelled_logits(spark, data), ["model_name", "dataset"])


def running_batch_loss(spark: SparkSession, data: str) -> DataFrame:
    """Compute each network's per-batch loss on the training set and its running mean, as in a training log."""
    logits = (
        _load_labelled_logits(spark, data)
        .filter("dataset = 'train'")
        .select("model_name", KEY, "score", "flag")
    )
    return running_loss(compute_batch_losses(logits, ["model_name"]), ["model_name"])


def model_rank_correlation(spark: SparkSession, data: str) -> DataFrame:
    """Compute pairwise rank correlations between models; weakly correlated models are good candidates for blending."""
    correlations = pairwise_rank_correlations(
        pivot_scores(read_table(spark, data, "model_scores")), KEY, SCORE_COLUMNS
    )
    return correlations.withColumnsRenamed({"first": "model_a", "second": "model_b"})


def blend_auc_by_product(spark: SparkSession, data: str) -> DataFrame:
    """Compute the blend's ROC AUC per dataset and credit product."""
    return roc_auc(
        load_blended_scores(spark, data).join(_load_labels(spark, data), KEY),
        ["dataset", "product"],
        "blend",
    )


def blend_ablation(spark: SparkSession, data: str) -> DataFrame:
    """Compute the blend's validation ROC AUC with each model excluded in turn to measure its contribution."""
    scores = get_complete_scores(read_table(spark, data, "model_scores"))
    return run_ablation(scores, _load_labels(spark, data, "val")).drop("defaults")


def blend_cutoff_curve(spark: SparkSession, data: str) -> DataFrame:
    """Compute the default rate at each approval rate, approving the lowest blended ranks first."""
    return compute_cutoff_curve(
        load_blended_scores(spark, data).join(_load_labels(spark, data), KEY), "blend"
    )


def _load_labels(spark: SparkSession, data: str, *datasets: str) -> DataFrame:
    return labelled(read_table(spark, data, "applications"), *datasets)


def _load_labelled_scores(spark: SparkSession, data: str) -> DataFrame:
    scores = get_max_scores(read_table(spark, data, "model_scores")).filter(
        "score IS NOT NULL"
    )
    return scores.join(_load_labels(spark, data), KEY)


def _load_labelled_logits(spark: SparkSession, data: str) -> DataFrame:
    return _load_labelled_scores(spark, data).filter(
        col("model_name").isin(*NETWORK_SCORE_COLUMNS)
    )
