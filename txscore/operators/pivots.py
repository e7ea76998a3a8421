"""Pivot a measure by a single categorical column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    map_from_entries,
    struct,
    when,
)

from txscore.functions.sql import literal, quoted
from txscore.operators.aggregates import (
    VALUE,
    Aggregate,
    CellAggregator,
    aggregate_name,
)
from txscore.operators.categories import CELL_STATISTICS
from txscore.operators.skew import apply_with_skew_split, skew_aware_join
from txscore.runtime import materialize
from txscore.sources.versions import Table


def pivot_column_name(aggregate: Aggregate, column: str, code: int | str) -> str:
    """Return the name of a pivoted column."""
    return f"{aggregate_name(aggregate)}_{column}_{code}"


def pivot(
    events: DataFrame,
    keys: Sequence[str],
    column: str,
    codes: Sequence[int | str],
    measure: str,
    aggregates: Sequence[Aggregate] = ("mean", "count"),
    fill_value: int | None = 0,
) -> DataFrame:
    """Return one row per key, with a `{aggregate}_{column}_{code}` column for every aggregate and code.

    See `operators.aggregates` for the supported aggregates. All are exact for histories of any size. Null cells are
    set to `fill_value`. Rows whose code is not in `codes` are not aggregated, but their key still appears in the output.
    """
    aggregator = CellAggregator(aggregates)
    cell_keys = [*keys, "_cell"]
    cases = " ".join(
        f"WHEN {literal(code)} THEN {slot}" for slot, code in enumerate(codes)
    )
    indexed_df = events.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    ).selectExpr(
        *map(quoted, keys),
        f"CASE {quoted(column)} {cases} ELSE -1 END AS _cell",
        f"{quoted(measure)} AS {VALUE}",
    )
    indexed_df = indexed_df.withColumn(VALUE, when(col("_cell") >= 0, col(VALUE)))

    def collect_cell_maps(cells_df: DataFrame) -> DataFrame:
        map_exprs = (
            map_from_entries(collect_list(struct("_cell", name))).alias(name)
            for name in aggregator.columns
        )
        return cells_df.groupBy(*keys).agg(*map_exprs)

    def aggregate_skew_safe(df: DataFrame) -> DataFrame:
        return collect_cell_maps(
            aggregator.of_any_cells(df, cell_keys).repartition(*keys)
        )

    def aggregate_small_keys(df: DataFrame) -> DataFrame:
        return collect_cell_maps(
            aggregator.of_small_cells(df.repartition(*keys), cell_keys)
        )

    cell_maps_df = (
        aggregate_skew_safe(indexed_df)
        if aggregator.all_native
        else apply_with_skew_split(
            indexed_df, keys[0], aggregate_small_keys, aggregate_skew_safe
        )
    )
    pivot_exprs = (
        f"coalesce({map_col}[{slot}], {'NULL' if fill_value is None else fill_value}) AS {quoted(pivot_column_name(name, column, code))}"
        for name, map_col in zip(aggregator.names, aggregator.columns)
        for slot, code in enumerate(codes)
    )
    return cell_maps_df.selectExpr(*map(quoted, keys), *pivot_exprs)


def backfill_pivot(
    table: Table,
    events: DataFrame,
    column: str,
    codes: Sequence[int | str],
    measure: str,
    aggregates: Sequence[Aggregate],
) -> Table:
    """Add any missing `pivot` columns to a stored table, using 0 for keys without events.

    Existing columns and rows are unchanged, and the new version is published atomically. The backfill is therefore
    idempotent and safe to rerun after an interruption.
    """
    existing_df = table.read()
    existing_cols = set(existing_df.columns)
    missing_aggs = [
        agg
        for agg in aggregates
        if any(
            pivot_column_name(agg, column, code) not in existing_cols for code in codes
        )
    ]
    if not missing_aggs:
        return table
    pivot_df = pivot(events, table.key, column, codes, measure, missing_aggs)
    new_col_exprs = (
        f"coalesce({quoted(name)}, 0) AS {quoted(name)}"
        for name in pivot_df.columns
        if name not in existing_cols
    )
    backfilled_df = existing_df.join(pivot_df, table.key, "left").selectExpr(
        *map(quoted, existing_df.columns), *new_col_exprs
    )
    return table.replace(backfilled_df, **table.notes())


def pivot_per_part(
    events: DataFrame,
    part_col: str,
    key: str,
    column: str,
    codes: Sequence[int | str],
    measure: str,
) -> DataFrame:
    """Compute counts and means as if each `part_col` value (e.g. an export file) were pivoted separately and unioned.

    An empty cell is 0 if its code occurs anywhere in the part, and null otherwise. Codes absent from every part get
    no columns. This runs as a single pivot joined to each part's code set, regardless of how the parts differ.
    """
    requested_code = when(col(column).isin(list(codes)), col(column))
    part_codes_df = materialize(
        events.filter(isnotnull(key))
        .groupBy(part_col)
        .agg(collect_set(requested_code).alias("_held"))
    )
    observed_codes = {
        row[0] for row in part_codes_df.select(explode("_held")).distinct().collect()
    }
    code_by_column = {
        f"{name}_{column}_{code}": code
        for name in CELL_STATISTICS
        for code in codes
        if code in observed_codes
    }
    masked_exprs = (
        f"IF(array_contains(_held, {literal(code)}), {quoted(name)}, NULL) AS {quoted(name)}"
        for name, code in code_by_column.items()
    )
    pivot_df = pivot(events, [key, part_col], column, codes, measure, CELL_STATISTICS)
    return skew_aware_join(pivot_df, part_codes_df, part_col).selectExpr(
        quoted(part_col), quoted(key), *masked_exprs
    )
