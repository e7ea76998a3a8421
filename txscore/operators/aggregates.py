"""Exact aggregation of a measure per cell (a group of rows with the same keys), for cells of any size.

An aggregate is one of:

- a name: `count`, `size`, `sum`, `mean`, `min`, `max`, `std`, `var`, `sem`, `skew`, `kurt`, `median`, `mode`,
  `nunique`, `zero_count` or `zero_share`, following pandas semantics where pandas has an equivalent;
- a `Quantile`;
- a `Mergeable`, which runs user-defined Python code;
- a function from a column to a Spark aggregate, such as `F.product`, whose name is used for the result;
- a `Formula` computed from other aggregates, or a `SecondPass` that depends on them.
  See `operators.robust` for examples.

Cells of non-skewed keys are collected and aggregated in one step. Cells of hot keys are never collected into one task:
order statistics are computed from value frequencies, and user-defined code runs map-side on the input partitions.
"""

import pickle
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    isnotnull,
    mode,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from txscore.functions.arrays import sorted_array_quantile
from txscore.operators.measures import MERGEABLE_STATISTICS_SQL
from txscore.operators.ordering import compute_exact_quantiles
from txscore.operators.reshape import join_on_keys
from txscore.operators.skew import skew_aware_join
from txscore.runtime import fits_broadcast, materialize
from txscore.sources.schemas import extend_schema

VALUE, ORIGINAL = "_value", "_original"
# Number of intermediate groups used to merge a hot cell's partial states before the final merge.
MERGE_GROUPS = 256
# A task flushes its partial states once it has buffered this many cells.
MAX_OPEN_CELLS = 100_000

# Skewness and kurtosis are bias-corrected for sample size, and are 0 when all values are equal.
_NAMED = MERGEABLE_STATISTICS_SQL | {
    "size": "count(*)",
    "var": "var_samp({x})",
    "sem": "sqrt(try_divide(var_samp({x}), {n}))",
    "skew": "IF({n} > 2, nvl(skewness({x}), 0) * sqrt({n} * ({n} - 1)) / ({n} - 2), NULL)",
    "kurt": "IF({n} > 3, nvl((({n} + 1) * kurtosis({x}) + 6) * ({n} - 1) / ({n} - 2) / ({n} - 3), 0), NULL)",
}
# Spark's built-in order statistics buffer a whole group in one task, so they are detected and computed here instead.
_SPARK_ORDER_STATISTIC = re.compile(
    rf"Column<'(?:(?P<named>median|mode)\({VALUE}(?:, true|, false)?\)"
    rf"|percentile\({VALUE}, (?P<share>[\d.E-]+)(?:, 1)?\))'>"
)


@dataclass(frozen=True)
class Quantile:
    """The value at index `share` * (n - 1) of n values in ascending order, with linear interpolation."""

    name: str
    share: float

    def __post_init__(self):
        if not 0 <= self.share <= 1:
            raise ValueError(
                f"a quantile's share must be from 0 to 1, got {self.share}"
            )


@dataclass(frozen=True)
class Mergeable:
    """A user-defined aggregate whose result must not depend on how the values are partitioned or ordered.

    `partial` reduces a subset of a cell's values, a non-empty NumPy array of doubles, to a small picklable state.
    `merge` combines two states, and `finish` converts the final state to a number.
    """

    name: str
    partial: Callable[[np.ndarray], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], float | None]


@dataclass(frozen=True, eq=False)
class Formula:
    """A Spark expression over a cell's other aggregates. `combine` receives one column for each of the `inputs`."""

    name: str
    inputs: Sequence["Aggregate"]
    combine: Callable[..., Column]


@dataclass(frozen=True, eq=False)
class SecondPass:
    """An aggregate that transforms values using their cell's `given` aggregates, then aggregates them with `then`.

    `change` receives a non-null value and one column for each of `given`. Values that it maps to null are excluded.
    `given` and `then` may be any aggregates, so passes can be chained.
    """

    name: str
    given: Sequence["Aggregate"]
    change: Callable[..., Column]
    then: "Aggregate"


Aggregate = (
    str | Quantile | Mergeable | Formula | SecondPass | Callable[[Column], Column]
)


class CellAggregator:
    """Aggregates the `VALUE` column using either of two equivalent plans. Both return `columns`, one row per cell."""

    def __init__(self, aggregates: Sequence[Aggregate]):
        self.names = [aggregate_name(aggregate) for aggregate in aggregates]
        if not self.names or len(set(self.names)) < len(self.names):
            raise ValueError(
                f"one or more aggregates with different names are needed, got {self.names}"
            )
        self.columns = [f"_aggregate_{n}" for n in range(len(aggregates))]
        passes = []
        results = _plan_passes(aggregates, col(ORIGINAL), passes)
        self._results = [
            result.alias(column) for result, column in zip(results, self.columns)
        ]
        self._first, *self._later = (
            _AggregationPass(value, pass_aggregates)
            for value, pass_aggregates in passes
        )

    @property
    def all_native(self) -> bool:
        """Whether Spark's native partial aggregation is sufficient, so hot keys need no special handling."""
        return self._first.all_native and not self._later

    def of_small_cells(self, rows: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
        """Aggregate cells whose values fit in memory. Later passes reuse the collected values without a shuffle."""
        cells = self._first.of_small_cells(
            rows.withColumnRenamed(VALUE, ORIGINAL), cell_keys
        )
        for agg_pass in self._later:
            group_cols = cells.drop("_rows").columns
            cells = agg_pass.of_small_cells(
                cells.select(*group_cols, inline("_rows")), group_cols
            )
        return cells.select(*cell_keys, *self._results)

    def of_any_cells(self, rows: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
        """Aggregate cells of any size. Each later pass rescans the rows, joined to the results of earlier passes."""
        rows = rows.withColumnRenamed(VALUE, ORIGINAL)
        cells = self._first.of_any_cells(rows, cell_keys)
        for agg_pass in self._later:
            previous_df = materialize(cells)
            cells = join_on_keys(
                [
                    previous_df,
                    agg_pass.of_any_cells(
                        _join_cell_results(rows, previous_df, cell_keys), cell_keys
                    ),
                ],
                cell_keys,
            )
        return cells.select(*cell_keys, *self._results)


class _AggregationPass:
    """The aggregates of `value` that can be computed in one pass over the rows, keyed by output column name."""

    def __init__(self, value: Column, aggregates: Mapping[str, Aggregate]):
        self._value = value
        self.columns = list(aggregates)
        resolved = {
            column: _resolve_aggregate(aggregate)
            for column, aggregate in aggregates.items()
        }
        self._native, self._by_frequency, self._quantiles, self._own = (
            {
                column: agg
                for column, agg in resolved.items()
                if isinstance(agg, agg_type)
            }
            for agg_type in (Column, str, Quantile, Mergeable)
        )

    @property
    def all_native(self) -> bool:
        return len(self._native) == len(self.columns)

    def of_small_cells(self, rows: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
        """Return each cell's aggregates, with its original values collected in `_rows`."""
        # Adding zero normalizes -0.0 to 0.0.
        frequency_exprs = {
            "mode": mode(col(VALUE) + 0, deterministic=True),
            "nunique": count_distinct(VALUE),
        }
        agg_exprs = self._native | {
            column: frequency_exprs[name] for column, name in self._by_frequency.items()
        }
        sorted_values = sort_array(collect_list(col(VALUE).cast("double"))).alias(
            "_sorted"
        )
        agg_exprs["_rows"] = collect_list(struct(ORIGINAL))
        grouped = rows.withColumn(VALUE, self._value).groupBy(*cell_keys)
        aggregated_df = grouped.agg(
            sorted_values, *(expr.alias(column) for column, expr in agg_exprs.items())
        )
        derived_exprs = {
            column: sorted_array_quantile("_sorted", quantile.share)
            for column, quantile in self._quantiles.items()
        }
        derived_exprs |= {
            column: _make_whole_cell_aggregate(agg)("_sorted")
            for column, agg in self._own.items()
        }
        return aggregated_df.withColumns(derived_exprs).select(
            *cell_keys, *self.columns, "_rows"
        )

    def of_any_cells(self, rows: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
        """Return each cell's aggregates without collecting its rows into one task."""
        rows = rows.withColumn(VALUE, self._value)
        result_dfs = [
            rows.groupBy(*cell_keys).agg(
                count("*"),
                *(expr.alias(column) for column, expr in self._native.items()),
            )
        ]
        non_null_df = rows.where(isnotnull(VALUE))
        if self._by_frequency or self._quantiles:
            frequencies_df = materialize(
                non_null_df.groupBy(*cell_keys, VALUE).agg(count("*").alias("_times"))
            )
        if self._by_frequency:
            frequency_exprs = {
                "mode": F.min(struct(-col("_times"), VALUE))[VALUE] + 0,
                "nunique": count("*"),
            }
            agg_exprs = (
                frequency_exprs[name].alias(column)
                for column, name in self._by_frequency.items()
            )
            result_dfs.append(frequencies_df.groupBy(*cell_keys).agg(*agg_exprs))
        if self._quantiles:
            probabilities = {
                column: quantile.share for column, quantile in self._quantiles.items()
            }
            result_dfs.append(
                compute_exact_quantiles(
                    frequencies_df, cell_keys, VALUE, "_times", probabilities
                )
            )
        if self._own:
            result_dfs.append(
                _aggregate_with_partial_merge(non_null_df, cell_keys, self._own)
            )
        nunique_cols = [
            column for column, name in self._by_frequency.items() if name == "nunique"
        ]
        return (
            join_on_keys(result_dfs, cell_keys, "left")
            .fillna(0, nunique_cols)
            .select(*cell_keys, *self.columns)
        )


def aggregate_name(aggregate: Aggregate) -> str:
    """Return the output name of an aggregate."""
    return (
        aggregate
        if isinstance(aggregate, str)
        else aggregate.__name__ if callable(aggregate) else aggregate.name
    )


def _plan_passes(
    aggregates: Sequence[Aggregate], value: Column, passes: list[tuple[Column, dict]]
) -> list[Column]:
    """Append the passes needed to aggregate `value` to `passes`, in execution order.

    Returns one expression per aggregate, defined over the output columns of those passes.
    """
    pass_index, pass_aggregates = len(passes), {}
    passes.append((value, pass_aggregates))

    @cache
    def build_expr(aggregate: Aggregate) -> Column:
        if isinstance(aggregate, Formula):
            return aggregate.combine(*map(build_expr, aggregate.inputs))
        if isinstance(aggregate, SecondPass):
            transformed = when(
                isnotnull(value),
                aggregate.change(value, *map(build_expr, aggregate.given)),
            )
            return _plan_passes([aggregate.then], transformed, passes)[0]
        column = f"_pass_{pass_index}_{len(pass_aggregates)}"
        pass_aggregates[column] = aggregate
        return col(column)

    return list(map(build_expr, aggregates))


def _join_cell_results(
    rows: DataFrame, cells: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Join rows to their cell's materialized results without shuffling a hot cell into one partition."""
    if fits_broadcast(cells):
        return rows.join(broadcast(cells), list(cell_keys))
    join_key = to_json(struct(*cell_keys))
    return skew_aware_join(
        rows.withColumn("_name", join_key),
        cells.withColumn("_name", join_key).drop(*cell_keys),
        "_name",
    )


def _resolve_aggregate(aggregate: Aggregate) -> Column | str | Quantile | Mergeable:
    """Resolve an aggregate to a mergeable Spark expression, 'mode', 'nunique', `Quantile` or `Mergeable`."""
    if callable(aggregate):
        column = aggregate(col(VALUE))
        if not (match := _SPARK_ORDER_STATISTIC.fullmatch(repr(column))):
            return column
        return _resolve_aggregate(
            match["named"] or Quantile(aggregate.__name__, float(match["share"]))
        )
    if not isinstance(aggregate, str) or aggregate in ("mode", "nunique"):
        return aggregate
    if aggregate == "median":
        return Quantile(aggregate, 0.5)
    if aggregate not in _NAMED:
        raise ValueError(f"unknown aggregate: {aggregate}")
    return F.expr(
        _NAMED[aggregate].format(x=VALUE, zero=VALUE, n=f"double(count({VALUE}))")
    )


def _make_whole_cell_aggregate(agg: Mergeable) -> Callable[[str], Column]:
    @arrow_udf("double")
    def aggregate(cells: pa.Array) -> pa.Array:
        cell_values = np.split(
            cells.flatten().to_numpy().copy(),
            np.cumsum(cells.value_lengths().to_numpy())[:-1],
        )
        return pa.array(
            [
                agg.finish(agg.partial(values)) if len(values) else None
                for values in cell_values
            ],
            pa.float64(),
        )

    return aggregate


def _aggregate_with_partial_merge(
    rows: DataFrame, cell_keys: Sequence[str], aggregates: Mapping[str, Mergeable]
) -> DataFrame:
    """Compute partial states per input partition, then merge each cell's states in two stages."""
    steps = list(aggregates.values())

    def reduce_states(states: pa.ListScalar) -> list:
        return reduce(partial(_merge, steps), map(pickle.loads, states.as_py()))

    @arrow_udf("binary")
    def merge(state_lists: pa.Array) -> pa.Array:
        return pa.array(
            [cloudpickle.dumps(reduce_states(states)) for states in state_lists],
            pa.binary(),
        )

    @arrow_udf("array<double>")
    def finish(state_lists: pa.Array) -> pa.Array:
        results = [
            [agg.finish(state) for agg, state in zip(steps, reduce_states(states))]
            for states in state_lists
        ]
        return pa.array(results, pa.list_(pa.float64()))

    values_df = rows.select(*cell_keys, col(VALUE).cast("double"))
    states_df = values_df.mapInArrow(
        partial(_partial_states, steps),
        extend_schema(rows.schema, cell_keys, "_state binary"),
    )
    grouped = states_df.withColumn(
        "_group", spark_partition_id() % MERGE_GROUPS
    ).groupBy(*cell_keys, "_group")
    merged_df = grouped.agg(merge(collect_list("_state")).alias("_state"))
    results_df = merged_df.groupBy(*cell_keys).agg(
        finish(collect_list("_state")).alias("_results")
    )
    return results_df.select(
        *cell_keys,
        *(col("_results")[n].alias(column) for n, column in enumerate(aggregates)),
    )


def _partial_states(
    steps: Sequence[Mergeable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pickled lists of partial states for a partition's cells. Expects the cell keys first and the value last."""
    states_by_cell = {}

    def flush() -> pa.RecordBatch:
        schema = pa.schema([*list(batch.schema)[:-1], ("_state", pa.binary())])
        rows = [
            dict(zip(schema.names, (*key, cloudpickle.dumps(states))))
            for key, states in states_by_cell.items()
        ]
        states_by_cell.clear()
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        cells = (
            pa.table(batch)
            .group_by(batch.schema.names[:-1], use_threads=False)
            .aggregate([(VALUE, "list")])
        )
        keys = zip(*(cells[name].to_pylist() for name in batch.schema.names[:-1]))
        for key, values in zip(keys, cells[f"{VALUE}_list"]):
            states = [agg.partial(values.values.to_numpy().copy()) for agg in steps]
            states_by_cell[key] = (
                _merge(steps, states_by_cell[key], states)
                if key in states_by_cell
                else states
            )
        if len(states_by_cell) >= MAX_OPEN_CELLS:
            yield flush()
    if states_by_cell:
        yield flush()


def _merge(steps: Sequence[Mergeable], firsts: list, seconds: list) -> list:
    return [
        agg.merge(first, second) for agg, first, second in zip(steps, firsts, seconds)
    ]
