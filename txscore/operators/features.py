"""Application features: 30 numeric, 31 categorical and 1,118 pivoted statistics over the full transaction history."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nullifzero, try_divide

from txscore.functions.numeric import decode_amount, finite_or_null
from txscore.layout import CARDINALITIES, CODE_COLUMNS, FEATURES, KEY
from txscore.operators.categories import (
    CATEGORY_STATISTICS,
    CategoricalFeature,
    build_pivot_cells,
)
from txscore.operators.measures import NUMERIC_STATISTICS, NumericFeature
from txscore.operators.profiles import FeatureSpec, build_profile
from txscore.operators.skew import HotKeys

AMOUNT_COLUMNS = ("amnt", "amnt_rub")
TIMING_COLUMNS = ("hour_diff", "days_before")
TIMING_STATISTICS = ("mean", "max", "min", "sum", "median", "std")

# Code columns used for mode, distinct count and pivot features, respectively.
PROFILED_CODES = tuple(
    code for code in CODE_COLUMNS if code not in ("income_flag", "country")
)
COUNTED_CODES = ("card_type", "mcc", "mcc_category", "hour", "weekofyear")
PIVOTED_CODES = tuple(code for code in PROFILED_CODES if code != "weekofyear")

NUMERIC_FEATURES = (
    *(
        NumericFeature(column, statistic, "amnt")
        for column in AMOUNT_COLUMNS
        for statistic in NUMERIC_STATISTICS
    ),
    *(
        NumericFeature(column, statistic)
        for column in TIMING_COLUMNS
        for statistic in TIMING_STATISTICS
    ),
)
CATEGORICAL_FEATURES = tuple(
    CategoricalFeature(column, statistic)
    for column in PROFILED_CODES
    for statistic in CATEGORY_STATISTICS
    if statistic != "nunique" or column in COUNTED_CODES
)

# Features required by `with_legacy_labels`.
LEGACY_FEATURES = tuple(
    f"{column}_{name}"
    for column in AMOUNT_COLUMNS
    for name in ("count", "zero_count", "median", "std", "zero_share")
)


def build_feature_catalogue(
    cardinalities: Mapping[str, int] = CARDINALITIES,
) -> dict[str, FeatureSpec]:
    """Return all application feature specs by name. Pivots cover codes from 1 to each column's cardinality."""
    cells = build_pivot_cells(
        {column: range(1, cardinalities[column] + 1) for column in PIVOTED_CODES},
        "amnt",
    )
    return {
        spec.name: spec for spec in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, *cells)
    }


def select_features(allow_list: Iterable[str], available: Iterable[str]) -> list[str]:
    """Return the available allow-listed names in allow-list order, then the ruble amount features, deduplicated."""
    available = dict.fromkeys(available)
    allowed = [name for name in allow_list if name in available]
    return list(dict.fromkeys(allowed + [name for name in available if "rub" in name]))


def get_source_columns(feature_names: Iterable[str]) -> list[str]:
    """Return the transaction columns that `build_application_features` reads for the given features."""
    catalogue = build_feature_catalogue()
    required_columns = {"amnt", *(catalogue[name].column for name in feature_names)}
    return [column for column in FEATURES if column in required_columns]


def with_amounts(transactions: DataFrame) -> DataFrame:
    """Replace non-finite `amnt` values with null and add the decoded ruble amount as `amnt_rub`."""
    return transactions.withColumns(
        {
            "amnt": finite_or_null("amnt"),
            "amnt_rub": decode_amount(finite_or_null("amnt")),
        }
    )


def build_application_features(
    transactions: DataFrame,
    feature_names: Sequence[str] | None = None,
    cardinalities: Mapping[str, int] = CARDINALITIES,
    applications: DataFrame | None = None,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the named features (all by default) per `app_id` in `transactions`, joined to `applications` if given."""
    catalogue = build_feature_catalogue(cardinalities)
    feature_names = list(catalogue) if feature_names is None else feature_names
    if unknown := [name for name in feature_names if name not in catalogue]:
        raise ValueError(f"not application features: {', '.join(unknown)}")
    specs = [catalogue[name] for name in feature_names]
    derived_columns = {"amnt_rub": decode_amount(col("amnt"))}
    return build_profile(
        transactions.withColumn("amnt", finite_or_null("amnt")),
        [KEY],
        specs,
        applications,
        how,
        hot,
        derived_columns,
    )


def build_model_inputs(
    transactions: DataFrame,
    applications: DataFrame,
    input_names: Iterable[str],
    legacy_labels: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return applications that have transactions, with the features in `input_names`; `product` comes from `applications`."""
    feature_names = [name for name in input_names if name != "product"]
    if legacy_labels:
        return with_legacy_labels(
            build_model_inputs(
                transactions, applications, [*feature_names, *LEGACY_FEATURES], hot=hot
            )
        )
    return build_application_features(
        transactions, feature_names, applications=applications, hot=hot
    )


def with_legacy_labels(features_df: DataFrame) -> DataFrame:
    """Remap the amount statistics to the misaligned column names that older models were trained on.

    In the legacy schema, `M_zero_count` holds the median, `M_median` the standard deviation, `M_std` the zero count
    (null if 0) and `M_zero_share` the median divided by the count.
    """
    legacy_columns = {}
    for column in AMOUNT_COLUMNS:
        legacy_columns[f"{column}_zero_count"] = col(f"{column}_median")
        legacy_columns[f"{column}_median"] = col(f"{column}_std")
        legacy_columns[f"{column}_std"] = nullifzero(f"{column}_zero_count").cast(
            "double"
        )
        legacy_columns[f"{column}_zero_share"] = try_divide(
            f"{column}_median", f"{column}_count"
        )
    return features_df.withColumns(legacy_columns)
