"""Per-entity statistics and pivot cells for categorical columns.

These can be computed from a code frequency table for a history of any length. For short histories that table has more
rows than the input, so they are aggregated directly where possible.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
)

from txscore.functions.sql import literal, quoted
from txscore.operators.reshape import SLOT, unpivot_to_slots
from txscore.operators.skew import Transform, apply_with_skew_split

# A struct summarizing a categorical column's frequencies, and the statistics derived from that struct {s}.
_SUMMARY = """struct(
    count(code) AS variety,
    sum(IF(code IS NULL, 0, row_count)) AS filled,
    min(IF(code IS NULL, NULL, struct(-row_count AS rarity, code))) AS commonest)"""
_FROM_SUMMARY = {
    "nunique": "{s}.variety",
    "most_pop": "{s}.commonest.code",
    "most_pop_share": "try_divide(-{s}.commonest.rarity, {s}.filled)",
}
CATEGORY_STATISTICS = tuple(_FROM_SUMMARY)
CELL_STATISTICS = ("count", "mean")
# Up to this many cells, conditional aggregation is cheaper than building a frequency table.
MAX_DIRECT_CELLS = 200
# Whole-stage codegen needs an aggregation to have at most this many keys and buffer fields, none of them a list.
MAX_COMPILED_FIELDS = 100
# Spark finalizes all means of an aggregation in one method; more than this many make it too long to JIT-compile.
MAX_COMPILED_MEANS = 36

# The same statistics from a sorted array of {codes}. {ends} holds the 1-based end position of each run of equal codes.
# The first {longest} run is packed into a bigint: negated length in the high 32 bits, end position in the low 32 bits.
_RUN_ENDS = "filter(sequence(1, size({codes})), (at, before) -> NOT get({codes}, before) <=> get({codes}, at))"
_LONGEST_RUN = "array_min(transform({ends}, (at, n) -> shiftleft(bigint(nvl(get({ends}, n - 1), 0) - at), 32) + at))"
# Fast path: a majority code always occupies the middle position, which can then replace the end of the longest run.
# Spark counts that code in generated code, whereas the run search is interpreted element by element.
_MIDDLE = "int(size({codes}) / 2)"
_MIDDLE_COUNT = (
    f"size({{codes}}) - size(array_remove({{codes}}, get({{codes}}, {_MIDDLE})))"
)
_HAS_MAJORITY = "{middle_count} > size({codes}) / 2"
_MAJORITY_RUN = f"shiftleft(bigint(-{{middle_count}}), 32) + {_MIDDLE} + 1"
_FROM_RUNS = {
    "nunique": "bigint(size({ends}))",
    "most_pop": "get({codes}, int({longest} & 4294967295L) - 1)",
    "most_pop_share": "try_divide(-shiftright({longest}, 32), size({codes}))",
}
_DIRECT_CELLS = {"count": "count({values})", "mean": "coalesce(avg({values}), 0D)"}
# For doubles, sum / count equals avg exactly and lets Spark reuse the count aggregate of the same cell.
_DOUBLE_CELLS = _DIRECT_CELLS | {
    "mean": "coalesce(try_divide(sum({values}), count({values})), 0D)"
}


class CategoricalFeature(NamedTuple):
    """One of `CATEGORY_STATISTICS` for a column. Ties for the mode resolve to the smallest value."""

    column: str
    statistic: str

    @property
    def name(self) -> str:
        return f"{self.column}_{self.statistic}"


class PivotCell(NamedTuple):
    """One of `CELL_STATISTICS` for `measure` over the rows where `column` equals `code`; 0 if there are no values."""

    column: str
    statistic: str
    code: int | str
    measure: str

    @property
    def name(self) -> str:
        return f"{self.statistic}_{self.column}_{self.code}"

    @property
    def value(self) -> str:
        """Name of the `aggregate_sparse_cells` output column that holds this cell's value."""
        return f"{self.measure}_{self.statistic}"


def build_pivot_cells(
    domains: Mapping[str, Sequence[int | str]], measure: str
) -> list[PivotCell]:
    """Build the cell specs that pivot `measure` by each column in `domains`, over that column's codes."""
    return [
        PivotCell(column, statistic, code, measure)
        for column, codes in domains.items()
        for statistic in CELL_STATISTICS
        for code in codes
    ]


def aggregate_sparse_cells(
    events: DataFrame,
    key: str,
    columns: Sequence[str],
    measures: Sequence[str] = (),
    entities: DataFrame | None = None,
) -> DataFrame:
    """Return one row per observed combination of key, column index (`SLOT`) and non-null `code`.

    Each row has `row_count`, plus `M_count` and `M_mean` for each measure M; the mean is 0 if there are no values.
    If a narrow `entities` table is given, only its keys are aggregated and its columns are included in the result.
    """
    keys = [key] if entities is None else entities.columns
    aggregate = partial(
        _aggregate_code_frequencies, keys=keys, columns=columns, measures=measures
    )
    cells = apply_with_skew_split(
        events,
        key,
        ordinary=lambda df: aggregate(df.repartition(key)),
        hot=aggregate,
        per_key=entities,
    )
    return cells.filter("code IS NOT NULL")


class CategorySummary:
    """Compact intermediate columns for computing features over categorical columns of one data type.

    Each is a map keyed by column index: one holds the distinct count and mode, and the others hold only
    the requested pivot cells, so their size is independent of history length.
    With few enough cells, `direct` is true and short histories are aggregated without these columns.
    """

    def __init__(self, name: str, outputs: Iterable[CategoricalFeature | PivotCell]):
        self.name = name
        self.outputs = list(outputs)
        self.columns = list(dict.fromkeys(output.column for output in self.outputs))
        self.cells = [
            output for output in self.outputs if isinstance(output, PivotCell)
        ]
        self.direct = len(self.cells) <= MAX_DIRECT_CELLS

    def build(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per key with the summary columns."""
        agg_exprs = {self.name: _SUMMARY}
        value_columns = list(dict.fromkeys(cell.value for cell in self.cells))
        entries = f"collect_list(IF({self._is_requested()}, struct(code, {', '.join(map(quoted, value_columns))}), NULL))"
        # Store cells in separate plain maps: the optimizer compares every pair of struct field accesses in a projection.
        for column in value_columns:
            agg_exprs[f"{self.name}_{column}"] = (
                f"map_from_arrays({entries}.code, {entries}.{quoted(column)})"
            )
        measures = list(dict.fromkeys(cell.measure for cell in self.cells))
        return (
            _aggregate_code_frequencies(events, keys, self.columns, measures)
            .groupBy(*keys, SLOT)
            .agg(*(expr(sql).alias(name) for name, sql in agg_exprs.items()))
            .groupBy(*keys)
            .agg(
                *(
                    map_from_entries(collect_list(struct(SLOT, name))).alias(name)
                    for name in agg_exprs
                )
            )
        )

    def of_any_histories(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate histories of any length to one row per key: the outputs if `direct`, else the summary columns."""
        summary_df = self.build(events, keys)
        output_exprs = (
            f"{self.read(output)} AS {quoted(output.name)}" for output in self.outputs
        )
        return (
            summary_df.selectExpr(*map(quoted, keys), *output_exprs)
            if self.direct
            else summary_df
        )

    def short_history_blocks(self, keys: Sequence[str]) -> list[Transform]:
        """Return the transforms that aggregate short histories by `keys`, excluding outputs covered by `code_lists`."""
        if not self.direct:
            return [partial(self.build, keys=keys)]
        return [
            partial(_aggregate_cells_directly, keys=keys, cells=cells)
            for cells in _split_cell_blocks(self.cells, len(keys))
        ]

    def code_lists(self) -> list[Column]:
        """Return aggregates that collect codes into sorted arrays, for histories small enough to sort in memory.

        They also count each array's middle code. As a separate step, that would generate a method too long to JIT-compile.
        """
        aggregates = []
        for column, aliases in self._list_names().items():
            codes = f"sort_array(collect_list({quoted(column)}))"
            aggregates.append(expr(codes).alias(aliases["codes"]))
            aggregates.append(
                expr(_MIDDLE_COUNT.format(codes=codes)).alias(aliases["middle_count"])
            )
        return aggregates

    def read_code_lists(self, grouped: DataFrame) -> DataFrame:
        """Replace the `code_lists` columns with the outputs derived from them."""
        if not (aliases_by_column := self._list_names()):
            return grouped
        run_end_exprs, longest_run_exprs = {}, {}
        for column, aliases in aliases_by_column.items():
            needs_runs = (
                "true"
                if CategoricalFeature(column, "nunique") in self.outputs
                else f"NOT {_HAS_MAJORITY}"
            )
            run_end_exprs[aliases["ends"]] = (
                f"IF({needs_runs}, {_RUN_ENDS}, NULL)".format(**aliases)
            )
            longest_run_exprs[aliases["longest"]] = (
                f"IF({_HAS_MAJORITY}, {_MAJORITY_RUN}, {_LONGEST_RUN})".format(
                    **aliases
                )
            )
        output_exprs = {
            quoted(output.name): _FROM_RUNS[output.statistic].format(
                **aliases_by_column[output.column]
            )
            for output in self.outputs
            if isinstance(output, CategoricalFeature)
        }
        for exprs in (run_end_exprs, longest_run_exprs, output_exprs):
            grouped = grouped.selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in exprs.items())
            )
        return grouped.drop(
            *(
                name
                for aliases in aliases_by_column.values()
                for name in aliases.values()
            )
        )

    def read(self, output: CategoricalFeature | PivotCell) -> str:
        """Return the SQL expression that extracts `output` from the summary columns."""
        slot = self.columns.index(output.column)
        if isinstance(output, CategoricalFeature):
            return _FROM_SUMMARY[output.statistic].format(
                s=f"{quoted(self.name)}[{slot}]"
            )
        return f"coalesce({quoted(f'{self.name}_{output.value}')}[{slot}][{literal(output.code)}], 0)"

    def _list_names(self) -> dict[str, dict[str, str]]:
        """Map each collected column to the aliases of its code array and the intermediate columns derived from it."""
        collected = {
            output.column
            for output in self.outputs
            if isinstance(output, CategoricalFeature) and self.direct
        }
        return {
            column: {
                part: f"{self.name}_{part}_{slot}"
                for part in ("codes", "middle_count", "ends", "longest")
            }
            for slot, column in enumerate(self.columns)
            if column in collected
        }

    def _is_requested(self) -> str:
        """Return a SQL predicate matching the frequency rows that belong to a requested pivot cell."""
        codes_by_slot = defaultdict(set)
        for cell in self.cells:
            codes_by_slot[self.columns.index(cell.column)].add(literal(cell.code))
        cases = " ".join(
            f"WHEN {slot} THEN code IN ({', '.join(sorted(codes))})"
            for slot, codes in codes_by_slot.items()
        )
        return f"CASE {SLOT} {cases} END"


def _split_cell_blocks(
    cells: Iterable[PivotCell], key_count: int
) -> list[list[PivotCell]]:
    """Split cells into blocks within the codegen limits, keeping each count with the mean that reuses it."""
    cell_groups = defaultdict(list)
    blocks = []
    remaining_fields = 0
    remaining_means = 0
    for cell in cells:
        cell_groups[cell.column, cell.code, cell.measure].append(cell)
    for group in cell_groups.values():
        num_means = sum(cell.statistic == "mean" for cell in group)
        if 1 + num_means > remaining_fields or num_means > remaining_means:
            blocks.append([])
            remaining_fields = MAX_COMPILED_FIELDS - key_count
            remaining_means = MAX_COMPILED_MEANS
        blocks[-1] += group
        remaining_fields -= 1 + num_means
        remaining_means -= num_means
    return blocks


def _aggregate_cells_directly(
    events: DataFrame, keys: Sequence[str], cells: Sequence[PivotCell]
) -> DataFrame:
    """Compute the cells per key by conditional aggregation, testing each event against every cell."""
    aggregates, dtypes = [], dict(events.dtypes)
    for cell in cells:
        values = f"IF({quoted(cell.column)} = {literal(cell.code)}, {quoted(cell.measure)}, NULL)"
        templates = (
            _DOUBLE_CELLS if dtypes.get(cell.measure) == "double" else _DIRECT_CELLS
        )
        aggregates.append(
            expr(
                f"{templates[cell.statistic].format(values=values)} AS {quoted(cell.name)}"
            )
        )
    return events.groupBy(*keys).agg(*aggregates)


def _aggregate_code_frequencies(
    events: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    aggregates = [count("*").alias("row_count")]
    for measure in measures:
        aggregates.append(count(measure).alias(f"{measure}_count"))
        aggregates.append(coalesce(avg(measure), lit(0.0)).alias(f"{measure}_mean"))
    return (
        unpivot_to_slots(events, [*keys, *measures], columns, "code")
        .groupBy(*keys, SLOT, "code")
        .agg(*aggregates)
    )
