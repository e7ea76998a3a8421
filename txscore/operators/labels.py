"""Filtering and validation of labelled applications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def labelled(applications: DataFrame, *datasets: str) -> DataFrame:
    """Return the rows whose `flag` is 0 (repaid) or 1 (defaulted), restricted to `datasets` if any are given."""
    labelled_df = applications.filter("flag IN (0, 1)")
    return (
        labelled_df.filter(col("dataset").isin(*datasets)) if datasets else labelled_df
    )


def count_classes(df: DataFrame) -> tuple[int, int]:
    """Return the (repaid, defaulted) row counts."""
    return tuple(df.selectExpr("count_if(flag = 0)", "count_if(flag = 1)").first())


def require_both_classes(df: DataFrame, split_name: str) -> tuple[int, int]:
    """Return the counts from `count_classes`, raising `ValueError` if either class is empty."""
    repaid, defaulted = count_classes(df)
    if not (repaid and defaulted):
        raise ValueError(
            f"the {split_name} set needs both classes, but has {repaid} repaid and {defaulted} defaulted"
        )
    return repaid, defaulted
