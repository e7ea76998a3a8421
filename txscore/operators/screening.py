"""Univariate feature screening: measure how well each application feature predicts default on its own."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from txscore.functions.arrays import lookup
from txscore.layout import CARDINALITIES, KEY
from txscore.operators.categories import CELL_STATISTICS, aggregate_sparse_cells
from txscore.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PIVOTED_CODES,
    build_application_features,
    build_feature_catalogue,
    with_amounts,
)
from txscore.operators.labels import count_classes
from txscore.operators.metrics import count_classes_by_score, roc_auc_from_counts
from txscore.operators.reshape import SLOT, unpivot_to_slots
from txscore.runtime import materialize
from txscore.sources.tables import create_constant_table


def compute_single_feature_aucs(
    transactions: DataFrame,
    labels: DataFrame,
    cardinalities: Mapping[str, int] = CARDINALITIES,
) -> DataFrame:
    """Compute the ROC AUC of each application feature, used as a score, over labelled applications where it is not null.

    Pivot cells are sparse, so empty cells are never materialized: one weighted row per feature represents all its zeros.
    """
    feature_names = list(build_feature_catalogue(cardinalities))
    dense_features = [spec.name for spec in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)]
    labels = labels.select(KEY, "flag")
    profiles_df = materialize(
        build_application_features(transactions, dense_features, applications=labels)
    )
    scores_df = unpivot_to_slots(profiles_df, ["flag"], dense_features, "score")
    scores_df = scores_df.unionByName(
        _get_non_empty_cells(transactions, labels, feature_names, cardinalities)
    )
    counts_df = materialize(count_classes_by_score(scores_df, [SLOT]))

    catalogue_df = create_constant_table(
        transactions.sparkSession,
        enumerate(feature_names),
        f"{SLOT} int, feature string",
    )
    total_repaid, total_defaulted = count_classes(profiles_df)
    non_empty_counts_df = counts_df.groupBy(SLOT).agg(
        F.sum("repaid").alias("repaid"), F.sum("defaults").alias("defaults")
    )
    cell_counts_df = (
        catalogue_df.filter(col(SLOT) >= len(dense_features))
        .join(non_empty_counts_df, SLOT, "left")
        .fillna(0)
    )
    zero_counts_df = cell_counts_df.selectExpr(
        SLOT,
        "0D AS score",
        f"{total_repaid} - repaid AS repaid",
        f"{total_defaulted} - defaults AS defaults",
    )
    auc_df = roc_auc_from_counts(
        counts_df.unionByName(materialize(zero_counts_df)), [SLOT]
    )
    return (
        catalogue_df.join(auc_df, SLOT, "left")
        .drop(SLOT)
        .fillna(0, ["applications", "defaults"])
    )


def _get_non_empty_cells(
    transactions: DataFrame,
    labels: DataFrame,
    feature_names: list[str],
    cardinalities: Mapping[str, int],
) -> DataFrame:
    """Return the pivot cells with at least one amount, as `flag`, `score` and the feature's index in `feature_names`."""
    cells_df = aggregate_sparse_cells(
        with_amounts(transactions), KEY, PIVOTED_CODES, ["amnt"], labels
    )
    column_index = col(SLOT)
    max_code = lookup(
        (cardinalities[name] for name in PIVOTED_CODES), "int", column_index
    )
    entries = []
    for statistic in CELL_STATISTICS:
        first_slot = lookup(
            (feature_names.index(f"{statistic}_{name}_1") for name in PIVOTED_CODES),
            "int",
            column_index,
        )
        value = col(f"amnt_{statistic}").cast("double")
        entries.append(
            struct((first_slot + col("code") - 1).alias(SLOT), value.alias("score"))
        )
    non_empty_df = cells_df.filter(
        col("code").between(1, max_code) & (col("amnt_count") > 0)
    )
    return non_empty_df.select("flag", inline(array(*entries)))
