"""Helpers to pivot, unpivot, join and union DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from txscore.functions.sql import literal, quoted

SLOT = "_slot"


def unpivot_to_slots(
    df: DataFrame, id_cols: Sequence[str], columns: Iterable[str], value_col: str
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, `SLOT` (the column's index) and `value_col`, keeping nulls.

    Unlike `unpivot`, this identifies each column by an integer, which is much cheaper to hash and shuffle.
    """
    columns_sql = ", ".join(map(quoted, columns))
    return df.selectExpr(
        *map(quoted, id_cols),
        f"posexplode(array({columns_sql})) AS ({SLOT}, {quoted(value_col)})",
    )


def slot_name(columns: Iterable[str]) -> Column:
    """Return an expression that maps the `SLOT` index to its column name."""
    return expr(f"array({', '.join(map(literal, columns))})[{SLOT}]")


def pivot_from_slots(
    df: DataFrame, keys: Sequence[str], value_col: str, columns: Sequence[str]
) -> DataFrame:
    """Pivot `value_col` to one row per key, using `SLOT` as the index into the output `columns`."""
    pivot_exprs = (
        f"max(IF({SLOT} = {slot}, {quoted(value_col)}, NULL)) AS {quoted(name)}"
        for slot, name in enumerate(columns)
    )
    return df.groupBy(*keys).agg(*map(expr, pivot_exprs))


def get_column_pairs(columns: Iterable[str]) -> list[tuple[str, str]]:
    """Return all pairs of column names, each pair in sorted order."""
    return list(combinations(sorted(columns), 2))


def join_on_keys(
    dfs: Iterable[DataFrame], keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join DataFrames that each have one row per key. `how="full"` keeps keys that are missing from some of them.

    Aggregates grouped by the same keys are already co-partitioned, so a sort-merge join needs no shuffle.
    """
    return reduce(
        lambda left, right: left.join(right.hint("merge"), list(keys), how), dfs
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the plan shallow; adding one DataFrame at a time would re-analyse it repeatedly.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )
