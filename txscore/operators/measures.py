"""Per-entity statistics for numeric columns, including exact medians."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from txscore.functions.arrays import sorted_array_median
from txscore.functions.sql import quoted
from txscore.operators.ordering import with_running_totals
from txscore.operators.reshape import SLOT, pivot_from_slots, unpivot_to_slots
from txscore.runtime import materialize

NUMERIC_STATISTICS = (
    "count",
    "mean",
    "max",
    "min",
    "sum",
    "median",
    "std",
    "zero_count",
    "zero_share",
)

# Avoid `count_if`: it makes Spark sort all of an aggregation's arrays in one method that is too long to JIT-compile.
_ZERO_COUNT_SQL = "count(IF({zero} = 0, true, NULL))"
# Aggregates over a measure {x} that support partial aggregation; {zero} is the column tested for 0.
MERGEABLE_STATISTICS_SQL = {
    "count": "count({x})",
    "mean": "avg({x})",
    "max": "max({x})",
    "min": "min({x})",
    "sum": "coalesce(sum({x}), 0)",
    "std": "stddev_samp({x})",
    "zero_count": _ZERO_COUNT_SQL,
    "zero_share": f"try_divide({_ZERO_COUNT_SQL}, count({{x}}))",
}


class NumericFeature(NamedTuple):
    """One of `NUMERIC_STATISTICS` for a column. Zeros are counted in `zero_column` if one is given."""

    column: str
    statistic: str
    zero_column: str | None = None

    @property
    def name(self) -> str:
        return f"{self.column}_{self.statistic}"


def aggregate_short_histories(
    events: DataFrame,
    keys: Sequence[str],
    specs: Sequence[NumericFeature],
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute the features per key in one aggregation, for groups known to be small enough to sort in memory.

    Spark sorts the events for every aggregation that collects lists, so `extra_aggregates` run in this one too.
    """
    medians = [spec for spec in specs if spec.statistic == "median"]
    sorted_arrays = (
        expr(
            f"sort_array(collect_list(double({quoted(m.column)}))) AS {quoted(m.name)}"
        )
        for m in medians
    )
    aggregated_df = events.groupBy(*keys).agg(
        *_mergeable_aggregates(specs), *sorted_arrays, *extra_aggregates
    )
    return aggregated_df.withColumns(
        {median.name: sorted_array_median(median.name) for median in medians}
    )


def aggregate_unbounded_histories(
    events: DataFrame, keys: Sequence[str], specs: Sequence[NumericFeature]
) -> DataFrame:
    """Compute the features per key for groups of any size, deriving medians from cumulative value frequencies."""
    aggregated_df = events.groupBy(*keys).agg(*_mergeable_aggregates(specs))
    medians = [spec for spec in specs if spec.statistic == "median"]
    if not medians:
        return aggregated_df
    values_df = unpivot_to_slots(
        events, keys, [median.column for median in medians], "_value"
    ).filter("_value IS NOT NULL")
    frequencies_df = values_df.groupBy(
        *keys, SLOT, expr("double(_value) AS _value")
    ).agg(count("*").alias("_n"))
    totals_df = with_running_totals(
        materialize(frequencies_df), [*keys, SLOT], "_value", ["_n"]
    )
    # The middle values are those with at most half of the rows below them and at most half above.
    middle_df = totals_df.filter(
        "2 * (_n_through - _n) <= _n_total AND 2 * _n_through >= _n_total"
    )
    medians_df = middle_df.groupBy(*keys, SLOT).agg(
        expr("min(_value) / 2 + max(_value) / 2 AS _median")
    )
    return aggregated_df.join(
        pivot_from_slots(
            medians_df, keys, "_median", [median.name for median in medians]
        ),
        list(keys),
        "left",
    )


def _mergeable_aggregates(specs: Sequence[NumericFeature]) -> list[Column]:
    """Build the aggregates for the mergeable statistics, starting with a row count so the list is never empty."""
    aggregates = [expr("count(*) AS _rows")]
    for spec in specs:
        if template := MERGEABLE_STATISTICS_SQL.get(spec.statistic):
            agg_sql = template.format(
                x=quoted(spec.column), zero=quoted(spec.zero_column or spec.column)
            )
            aggregates.append(expr(f"{agg_sql} AS {quoted(spec.name)}"))
    return aggregates
