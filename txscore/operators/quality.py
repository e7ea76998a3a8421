"""Data quality checks for the transaction log and for scoring coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit, size, when

from txscore.functions.numeric import finite_or_null
from txscore.functions.sql import literal
from txscore.layout import CODE_COLUMNS, FEATURES, KEY, SCORE_COLUMNS
from txscore.operators.reshape import union_by_name


def row_version_hash() -> Column:
    """Return a 64-bit hash of the 18 features, used to compare the few versions of one transaction number.

    All NaNs hash equally, as do 0.0 and -0.0. `xxhash64` skips nulls, so each feature is hashed with a null flag.
    """
    return expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in FEATURES)})"
    )


def with_validation_verdict(
    transactions: DataFrame, cardinalities: Mapping[str, int]
) -> DataFrame:
    """Add `verdict`, in order of precedence: 'missing_value', 'bad_code' (outside 0..cardinality) or 'accepted'."""
    has_missing_value = (
        expr(" OR ".join(f"{name} IS NULL" for name in FEATURES))
        | finite_or_null("amnt").isNull()
    )
    has_bad_code = expr(
        " OR ".join(
            f"{name} < 0 OR {name} > {cardinalities[name]}" for name in CODE_COLUMNS
        )
    )
    verdict = (
        when(has_missing_value, "missing_value")
        .when(has_bad_code, "bad_code")
        .otherwise("accepted")
    )
    return transactions.withColumn("verdict", verdict)


def check_history_integrity(transactions: DataFrame) -> DataFrame:
    """Count rows, source files and distinct, missing, duplicated and corrected transaction numbers per `app_id`."""
    number_stats_df = (
        transactions.withColumn("_version", row_version_hash())
        .groupBy(KEY, "transaction_number")
        .agg(
            count("*").alias("copies"),
            expr("min(_version) != max(_version) AS corrected"),
        )
    )
    checks_df = number_stats_df.groupBy(KEY).agg(
        expr("sum(copies) AS row_count"),
        expr("count(*) AS distinct_numbers"),
        expr(
            "max(transaction_number) - min(transaction_number) - (count(*) - 1) AS missing_numbers"
        ),
        expr("count_if(copies > 1) AS repeated_numbers"),
        expr("count_if(corrected) AS corrected_numbers"),
    )
    return checks_df.join(
        transactions.groupBy(KEY).agg(count_distinct("file_no").alias("file_count")),
        KEY,
    )


def check_scoring_coverage(
    applications: DataFrame,
    transactions: DataFrame,
    scores: DataFrame,
    models: Sequence[str] = SCORE_COLUMNS,
) -> DataFrame:
    """Report the missing data for every `app_id` in any of the three tables, with the first failed check as `status`."""
    combined_df = union_by_name(
        [
            applications.select(KEY, lit(True).alias("_registered")),
            transactions.select(KEY, lit(True).alias("_transaction")),
            scores.select(KEY, "model_name"),
        ]
    )
    missing_models_sql = ", ".join(
        f"IF(count_if(model_name = {name}) = 0, {name}, NULL)"
        for name in map(literal, models)
    )
    coverage_df = combined_df.groupBy(KEY).agg(
        expr("count(_registered) > 0 AS registered"),
        expr("count(_transaction) AS row_count"),
        expr(f"array_compact(array({missing_models_sql})) AS missing_models"),
    )
    status = (
        when(~col("registered"), "unregistered")
        .when(col("row_count") == 0, "no_transactions")
        .when(size("missing_models") > 0, "missing_scores")
        .otherwise("complete")
    )
    return coverage_df.withColumn("status", status)
