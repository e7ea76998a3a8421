"""Profiling of categorical codes in the transaction log: domains, application counts, default rates and drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    count,
    expr,
    log,
    when,
)

from txscore.functions.arrays import lookup
from txscore.functions.numeric import bin_index
from txscore.layout import CODE_COLUMNS, FEATURES, KEY
from txscore.operators.categories import aggregate_sparse_cells
from txscore.operators.labels import count_classes
from txscore.operators.ordering import with_row_number
from txscore.operators.reshape import SLOT, slot_name, unpivot_to_slots
from txscore.operators.skew import skew_aware_join
from txscore.runtime import materialize
from txscore.sources.tables import create_constant_table


def compute_code_domains(
    transactions: DataFrame,
    cardinalities: Mapping[str, int],
    columns: Sequence[str] = CODE_COLUMNS,
) -> DataFrame:
    """Return each observed `code` per `feature`, indexed in ascending order, with its share of all rows.

    `embeddable` indicates whether the embedding tables have a row for the code.
    """
    counts_df = (
        unpivot_to_slots(transactions, [], columns, "code")
        .groupBy(SLOT, "code")
        .agg(count("*").alias("row_count"))
    )
    counts_df = materialize(counts_df)
    total_rows = counts_df.filter(col(SLOT) == 0).agg(F.sum("row_count")).first()[0]
    max_code = lookup((cardinalities[column] for column in columns), "int", col(SLOT))
    return with_row_number(counts_df.filter("code IS NOT NULL"), [SLOT], "code").select(
        slot_name(columns).alias("feature"),
        "code",
        col("position").cast("int").alias("code_index"),
        "row_count",
        (col("row_count") / total_rows).alias("share"),
        col("code").between(0, max_code).alias("embeddable"),
    )


def estimate_applications_per_code(
    transactions: DataFrame, columns: Sequence[str] = CODE_COLUMNS, rsd: float = 0.0125
) -> DataFrame:
    """Count rows and approximate distinct `applications` per `feature` and `code`, with relative standard error `rsd`."""
    counts_df = (
        unpivot_to_slots(transactions, [KEY], columns, "code")
        .filter("code IS NOT NULL")
        .groupBy(SLOT, "code")
        .agg(
            count("*").alias("row_count"),
            approx_count_distinct(KEY, rsd).alias("applications"),
        )
    )
    return counts_df.select(
        slot_name(columns).alias("feature"), "code", "row_count", "applications"
    )


def compute_code_default_rates(
    transactions: DataFrame, labels: DataFrame, columns: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Compute the default rate per `feature` and `code` over the distinct labelled applications that use the code.

    `lift` is the ratio of that rate to the rate across all labelled applications that have transactions.
    """
    labels = labels.select(KEY, "flag")
    repaid, defaulted = count_classes(
        labels.join(transactions.select(KEY).distinct(), KEY)
    )
    overall_rate = defaulted / (repaid + defaulted) if defaulted else None

    cells_df = aggregate_sparse_cells(transactions, KEY, columns, entities=labels)
    rates_df = cells_df.groupBy(SLOT, "code").agg(
        count("*").alias("applications"),
        F.sum("flag").alias("defaults"),
        avg("flag").alias("default_rate"),
    )
    feature_rates_df = rates_df.withColumn(SLOT, slot_name(columns)).withColumnRenamed(
        SLOT, "feature"
    )
    return feature_rates_df.withColumn("lift", col("default_rate") / overall_rate)


def drift(
    transactions: DataFrame,
    applications: DataFrame,
    bin_edges: Mapping[str, Sequence[float]],
    baseline: str = "train",
    current: str = "test",
) -> DataFrame:
    """Compute the population stability index (PSI) per `feature` between two datasets' transactions, as `drift`.

    Numeric features are binned, and null is its own category. Additive smoothing of 0.5 per category keeps
    the PSI finite when one dataset lacks a category. `drift` is null if either dataset is empty.
    """
    selected_df = applications.filter(col("dataset").isin(baseline, current))
    tagged_df = skew_aware_join(
        transactions,
        selected_df.select(KEY, (col("dataset") == baseline).alias("_baseline")),
        KEY,
    )
    binned_df = tagged_df.withColumns(
        {name: bin_index(name, edges) for name, edges in bin_edges.items()}
    )
    counts_df = materialize(
        unpivot_to_slots(binned_df, ["_baseline"], FEATURES, "category")
        .groupBy(SLOT, "category")
        .agg(
            expr("count_if(_baseline) AS before"),
            expr("count_if(NOT _baseline) AS after"),
        )
    )
    count_columns = ("categories", "baseline_rows", "current_rows")
    totals_df = (
        counts_df.groupBy(SLOT)
        .agg(count("*"), F.sum("before"), F.sum("after"))
        .toDF(SLOT, *count_columns)
    )
    p = expr("(before + 0.5D) / (baseline_rows + 0.5D * categories)")
    q = expr("(after + 0.5D) / (current_rows + 0.5D * categories)")
    psi_term = when(
        expr("baseline_rows > 0 AND current_rows > 0"), (p - q) * log(p / q)
    )
    psi_df = (
        counts_df.join(broadcast(totals_df), SLOT)
        .groupBy(SLOT, *count_columns)
        .agg(F.sum(psi_term).alias("drift"))
    )
    feature_names_df = create_constant_table(
        transactions.sparkSession, enumerate(FEATURES), f"{SLOT} int, feature string"
    )
    return (
        feature_names_df.join(psi_df, SLOT, "left").drop(SLOT).fillna(0, count_columns)
    )
