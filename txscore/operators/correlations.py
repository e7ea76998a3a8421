"""Pairwise column correlations, each computed over the rows where both columns are non-null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, isnotnull

from txscore.functions.numeric import correlation
from txscore.functions.sql import array_literal, quoted
from txscore.operators.ordering import with_running_totals
from txscore.operators.ranking import mean_position
from txscore.operators.reshape import (
    SLOT,
    pivot_from_slots,
    get_column_pairs,
    unpivot_to_slots,
)
from txscore.runtime import materialize
from txscore.sources.tables import create_constant_table


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` and `applications` count for each column pair (`first`, `second`)."""
    pairs = get_column_pairs(columns)
    values_sql = ", ".join(f"double({quoted(column)})" for column in columns)
    indices = [
        array_literal((columns.index(pair[side]) for pair in pairs), "int")
        for side in (0, 1)
    ]
    exploded_df = df.selectExpr(f"array({values_sql}) AS _values").selectExpr(
        "_values", f"explode({array_literal(range(len(pairs)), 'int')}) AS _pair"
    )
    pair_values_df = exploded_df.selectExpr(
        "_pair",
        f"_values[{indices[0]}[_pair]] AS x",
        f"_values[{indices[1]}[_pair]] AS y",
    )
    return _correlate(pair_values_df, pairs)


def pairwise_rank_correlations(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute Spearman correlations: `pairwise_correlations` on average ranks within each pair's non-null rows.

    Each column is sorted once. Its ranks for a pair come from counting only rows where the other column is non-null.
    """
    not_null_flags = [f"_has_{slot}" for slot in range(len(columns))]
    flagged_df = materialize(df).withColumns(
        {flag: isnotnull(c).cast("int") for flag, c in zip(not_null_flags, columns)}
    )
    values_df = unpivot_to_slots(
        flagged_df, [key, *not_null_flags], columns, "_value"
    ).filter("_value IS NOT NULL")
    totals_df = with_running_totals(
        values_df, [SLOT], "_value", not_null_flags, spread_ties_by=key
    )
    ranks_df = pivot_from_slots(
        totals_df.withColumn("_ranks", array(*map(mean_position, not_null_flags))),
        [key],
        "_ranks",
        columns,
    )

    pairs = get_column_pairs(columns)
    pair_structs = (
        f"struct({quoted(a)}[{columns.index(b)}] AS x, {quoted(b)}[{columns.index(a)}] AS y)"
        for a, b in pairs
    )
    pair_values_df = ranks_df.selectExpr(
        f"posexplode(array({', '.join(pair_structs)})) AS (_pair, _both)"
    ).select("_pair", "_both.*")
    return _correlate(pair_values_df, pairs)


def _correlate(pair_values_df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    correlations_df = (
        pair_values_df.filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("_pair")
        .agg(
            count("*").alias("applications"), correlation("x", "y").alias("correlation")
        )
    )
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pair_names_df = create_constant_table(
        pair_values_df.sparkSession,
        indexed_pairs,
        "_pair int, first string, second string",
    )
    return (
        pair_names_df.join(correlations_df, "_pair", "left")
        .drop("_pair")
        .fillna(0, ["applications"])
    )
