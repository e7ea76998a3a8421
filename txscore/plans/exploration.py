"""Jobs that analyse the transaction log to choose a release's category codes, bins, length buckets and features."""

from pyspark.sql import DataFrame, SparkSession

from txscore.layout import KEY
from txscore.operators.binning import (
    edge_lists,
    equal_frequency_edges,
    estimate_edges,
    least_padding_map,
    length_histogram,
    total_padding,
)
from txscore.operators.codes import (
    compute_code_default_rates,
    compute_code_domains,
    drift,
    estimate_applications_per_code,
)
from txscore.operators.correlations import pairwise_correlations
from txscore.operators.labels import labelled
from txscore.operators.screening import compute_single_feature_aucs
from txscore.plans.features import numeric_profile
from txscore.runtime import materialize, resolve_output_dir
from txscore.sources.release import Release, build_length_buckets_table, publish_tables
from txscore.sources.tables import create_constant_table, read_table
from txscore.sources.versions import Table


def category_domains(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the log's distinct category codes, used to define pivot columns and find codes with no embedding."""
    domains = compute_code_domains(
        read_table(spark, data, "card_transactions"), Release(spark, data).cardinalities
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, output, 'domains')}/category_domains")
        .replace(domains)
        .read()
    )


def approx_category_reach(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the distinct application count per code to identify pivot columns too sparse to keep."""
    return estimate_applications_per_code(read_table(spark, data, "card_transactions"))


def category_default_rates(spark: SparkSession, data: str) -> DataFrame:
    """Compute the default rate of the training applications that use each category code."""
    labels = labelled(read_table(spark, data, "applications"), "train")
    return compute_code_default_rates(
        read_table(spark, data, "card_transactions"), labels
    )


def bin_edges_fit(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Fit exact equal-frequency bin edges on the full log and write them in the release format."""
    edges = materialize(
        equal_frequency_edges(read_table(spark, data, "card_transactions"))
    )
    publish_tables(
        spark,
        f"{resolve_output_dir(spark, output, 'bin-edges')}/models",
        {"bin_edges": edge_lists(edges)},
    )
    return edges


def approx_bin_edges(spark: SparkSession, data: str) -> DataFrame:
    """Estimate equal-frequency bin edges in a single pass using quantile sketches, for logs too large to sort."""
    return estimate_edges(read_table(spark, data, "card_transactions"))


def length_buckets_fit(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Fit and write length buckets that minimise padding of the histories, using at most the stored bucket count."""
    output = resolve_output_dir(spark, output, "length-buckets")
    stored_map = Release(spark, data).length_map
    histogram = length_histogram(read_table(spark, data, "card_transactions"))
    fitted_map = least_padding_map(histogram, buckets=len(set(stored_map.values())))
    publish_tables(
        spark,
        f"{output}/models",
        {"length_buckets": build_length_buckets_table(spark, fitted_map)},
    )

    padding_totals = total_padding(histogram, fitted_map), total_padding(
        histogram, stored_map
    )
    return create_constant_table(
        spark,
        [
            (length, count, fitted_map[length], *padding_totals)
            for length, count in histogram.items()
        ],
        "sequence_length bigint, applications bigint, padded_length int, total_padding bigint, stored_padding bigint",
    )


def feature_auc_screen(spark: SparkSession, data: str) -> DataFrame:
    """Compute the univariate ROC AUC of each of the 1,179 application features as a basis for the allow-list."""
    labels = labelled(read_table(spark, data, "applications"), "train")
    return compute_single_feature_aucs(
        read_table(spark, data, "card_transactions"),
        labels,
        Release(spark, data).cardinalities,
    )


def feature_correlations(spark: SparkSession, data: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features across applications to identify redundant features."""
    features = numeric_profile(spark, data).drop(KEY)
    correlations = pairwise_correlations(features, features.columns)
    return correlations.withColumnsRenamed(
        {"first": "feature_a", "second": "feature_b"}
    )


def feature_drift(spark: SparkSession, data: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test transactions."""
    transactions = read_table(spark, data, "card_transactions")
    applications = read_table(spark, data, "applications")
    drift_metrics = drift(
        transactions,
        applications,
        Release(spark, data).bin_edges,
        baseline="train",
        current="test",
    )
    return drift_metrics.withColumnsRenamed(
        {"baseline_rows": "train_rows", "current_rows": "test_rows"}
    )
