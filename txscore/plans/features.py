"""Jobs that build per-application features from the transaction log."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, nullifzero, percentile_approx

from txscore.functions.arrays import lookup
from txscore.functions.numeric import decode_amount, finite_or_null
from txscore.functions.sql import quoted
from txscore.layout import CARDINALITIES, KEY
from txscore.operators.aggregates import Aggregate, Mergeable, Quantile, aggregate_name
from txscore.operators.categories import (
    CELL_STATISTICS,
    build_pivot_cells,
    aggregate_sparse_cells,
)
from txscore.operators.features import (
    CATEGORICAL_FEATURES,
    LEGACY_FEATURES,
    NUMERIC_FEATURES,
    PIVOTED_CODES,
    TIMING_COLUMNS,
    build_application_features,
    build_feature_catalogue,
    select_features,
    with_amounts,
    with_legacy_labels,
)
from txscore.operators.pivots import (
    backfill_pivot,
    pivot_column_name,
    pivot,
    pivot_per_part,
)
from txscore.operators.profiles import describe, build_profile
from txscore.operators.reshape import SLOT, slot_name, union_by_name, unpivot_to_slots
from txscore.operators.robust import (
    INTERQUARTILE_RANGE,
    MEDIAN_ABSOLUTE_DEVIATION,
    winsorised_mean,
)
from txscore.operators.spending import build_recent_spending_profile
from txscore.operators.upserts import refresh_features, with_outcome
from txscore.runtime import resolve_output_dir
from txscore.sources.deliveries import last_delivery, pending_deliveries
from txscore.sources.release import Release
from txscore.sources.tables import create_constant_table, read_table, get_table_path
from txscore.sources.versions import Table

REFRESH_FEATURES = (
    "amnt_count",
    "amnt_mean",
    "amnt_median",
    "amnt_std",
    "amnt_rub_sum",
    "mcc_nunique",
    "mcc_most_pop",
)
MEDIAN_SKETCH_ACCURACY = 400

TOP_THREE_MEAN = Mergeable(
    "top3",
    partial=lambda values: np.sort(values)[-3:],
    merge=lambda left, right: np.sort(np.concatenate([left, right]))[-3:],
    finish=lambda top_values: top_values.sum() / len(top_values),
)
BACKFILL_AGGREGATES = (Quantile("p90", 0.9), "mode", TOP_THREE_MEAN)


def feature_table_build(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the wide table of allow-listed features for the tree models and return it in long format."""
    output = resolve_output_dir(spark, output, "feature-table")
    release = Release(spark, data)
    allow_list = release.column_list("good_cols")
    feature_names = select_features(
        allow_list, build_feature_catalogue(release.cardinalities)
    )
    transactions = read_table(spark, data, "card_transactions")
    products = read_table(spark, data, "applications").select(KEY, "product")
    features = build_application_features(
        transactions, feature_names, release.cardinalities, products, how="left"
    )
    wide_df = Table(spark, f"{output}/features").replace(features).read()

    positions = lookup(
        (
            allow_list.index(name) + 1 if name in allow_list else 0
            for name in feature_names
        ),
        "int",
        col(SLOT),
    )
    return unpivot_to_slots(wide_df, [KEY, "product"], feature_names, "value").select(
        KEY,
        slot_name(feature_names).alias("feature"),
        "value",
        nullifzero(positions).alias("list_position"),
        "product",
    )


def feature_table_refresh(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the feature table, recomputing only the applications that appear in new files.

    The first run loads the earlier files and treats the last chunk as new; later runs process any new files.
    """
    output = resolve_output_dir(spark, output, "feature-refresh")
    transactions = read_table(spark, data, "card_transactions")
    table = Table(spark, f"{output}/features", key=[KEY])
    for delivery in pending_deliveries(transactions, table):
        refresh_features(table, delivery, REFRESH_FEATURES)
    return with_outcome(table, last_delivery(transactions, table).rows)


def feature_table_backfill(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    column: str = "mcc_category",
    aggregates: Sequence[Aggregate] = BACKFILL_AGGREGATES,
) -> DataFrame:
    """Backfill columns for `aggregates` in the stored amount pivot and return one row per application and code.

    The first run initialises `output/features` with the count and mean for every code of `column`.
    """
    table = Table(
        spark,
        f"{resolve_output_dir(spark, output, 'feature-backfill')}/features",
        key=[KEY],
    )
    transactions = _load_transactions_with_amounts(spark, data)
    codes = range(1, CARDINALITIES[column] + 1)
    if table.latest() is None:
        table.replace(
            pivot(transactions, [KEY], column, codes, "amnt", CELL_STATISTICS)
        )
    aggregates_by_name = {
        aggregate_name(aggregate): aggregate
        for aggregate in (*CELL_STATISTICS, *aggregates)
    }
    wide_df = backfill_pivot(
        table, transactions, column, codes, "amnt", list(aggregates_by_name.values())
    ).read()

    def build_struct_sql(code: int) -> str:
        fields = (
            f"{quoted(pivot_column_name(name, column, code))} AS {quoted(f'amnt_{name}')}"
            for name in aggregates_by_name
        )
        return f"struct({code} AS code, {', '.join(fields)})"

    return wide_df.selectExpr(
        KEY, f"inline(array({', '.join(map(build_struct_sql, codes))}))"
    )


def numeric_profile(spark: SparkSession, data: str) -> DataFrame:
    """Compute the 30 numeric features per application: amount and timing statistics."""
    return build_profile(
        _load_transactions_with_amounts(spark, data), [KEY], NUMERIC_FEATURES
    )


def numeric_profile_legacy_labels(spark: SparkSession, data: str) -> DataFrame:
    """Compute the amount features with the misaligned column names that older models were trained on."""
    return with_legacy_labels(
        build_application_features(
            read_table(spark, data, "card_transactions"), LEGACY_FEATURES
        )
    )


def categorical_profile(spark: SparkSession, data: str) -> DataFrame:
    """Compute the 31 categorical features per application: modes, their relative frequencies and distinct counts."""
    return build_profile(
        read_table(spark, data, "card_transactions"), [KEY], CATEGORICAL_FEATURES
    )


def approx_median_profile(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each application's four medians with small mergeable sketches, in one pass for any history length."""
    median_exprs = (
        percentile_approx(col(name).cast("double"), 0.5, MEDIAN_SKETCH_ACCURACY).alias(
            f"{name}_median"
        )
        for name in ("amnt", *TIMING_COLUMNS)
    )
    medians = (
        _load_transactions_with_amounts(spark, data)
        .groupBy(KEY)
        .agg(count("*").alias("row_count"), *median_exprs)
    )
    # Decoding is monotonic, so decoding the median amount gives the median in roubles.
    median_rub = decode_amount(col("amnt_median")).alias("amnt_rub_median")
    return medians.select(
        KEY,
        "row_count",
        "amnt_median",
        median_rub,
        *(f"{name}_median" for name in TIMING_COLUMNS),
    )


def amount_pivot_custom(spark: SparkSession, data: str) -> DataFrame:
    """Pivot each application's amounts by operation kind, computing the sum, maximum and median."""
    operation_kinds = range(1, CARDINALITIES["operation_kind"] + 1)
    return pivot(
        _load_transactions_with_amounts(spark, data),
        [KEY],
        "operation_kind",
        operation_kinds,
        "amnt",
        ["sum", "max", "median"],
    )


def amount_pivot_robust(
    spark: SparkSession, data: str, column: str = "operation_kind"
) -> DataFrame:
    """Pivot each application's rouble amounts by code using statistics that are robust to outliers.

    Computes the interquartile range, median absolute deviation and winsorised mean (10% per tail) for each code.
    """
    codes = range(1, CARDINALITIES[column] + 1)
    statistics = [INTERQUARTILE_RANGE, MEDIAN_ABSOLUTE_DEVIATION, winsorised_mean()]
    return pivot(
        _load_transactions_with_amounts(spark, data),
        [KEY],
        column,
        codes,
        "amnt_rub",
        statistics,
    )


def amount_pivot_wide(spark: SparkSession, data: str) -> DataFrame:
    """Compute all 1,118 pivot features: the amount count and mean for every valid code of twelve columns."""
    domains = {column: range(1, CARDINALITIES[column] + 1) for column in PIVOTED_CODES}
    return build_profile(
        _load_transactions_with_amounts(spark, data),
        [KEY],
        build_pivot_cells(domains, "amnt"),
    )


def amount_cells_long(spark: SparkSession, data: str) -> DataFrame:
    """Compute the amount count and mean per application and code in sparse long format, with no fixed code range."""
    cells = aggregate_sparse_cells(
        _load_transactions_with_amounts(spark, data), KEY, PIVOTED_CODES, ["amnt"]
    )
    return cells.withColumn(SLOT, slot_name(PIVOTED_CODES)).withColumnRenamed(
        SLOT, "feature"
    )


def per_file_feature_union(spark: SparkSession, data: str) -> DataFrame:
    """Union the per-file currency pivots. Empty cells are 0, or null if the currency is absent from the file."""
    currencies = range(1, CARDINALITIES["currency"] + 1)
    pivots = pivot_per_part(
        _load_transactions_with_amounts(spark, data),
        "file_no",
        KEY,
        "currency",
        currencies,
        "amnt",
    )
    statistic_types = {"count": "bigint", "mean": "double"}
    pivot_fields = [
        f"{name}_currency_{code} {data_type}"
        for name, data_type in statistic_types.items()
        for code in currencies
    ]
    full_schema_df = create_constant_table(
        spark, [], ", ".join(["file_no int", f"{KEY} bigint", *pivot_fields])
    )
    return union_by_name([full_schema_df, pivots])


def recent_window_profile(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate each application's spending over lookback windows of 30, 90, 180 and 360 days."""
    statistics = (
        "row_count",
        "amnt_mean",
        "amnt_zero_share",
        "amnt_rub_sum",
        "mcc_nunique",
        "mcc_most_pop",
    )
    return build_recent_spending_profile(
        read_table(spark, data, "card_transactions")
    ).select(KEY, "window_days", *statistics)


def event_log_profile(spark: SparkSession, data: str) -> DataFrame:
    """Compute numeric and categorical profiles per user for a separate event log with string categories."""
    events = spark.read.parquet(get_table_path(data, "events")).withColumn(
        "value", finite_or_null("value")
    )
    return describe(events, "user_id", measures=["value"], categories=["event_type"])


def _load_transactions_with_amounts(spark: SparkSession, data: str) -> DataFrame:
    return with_amounts(read_table(spark, data, "card_transactions"))
