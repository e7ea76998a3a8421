"""Aggregate an event log into one wide row per entity: numeric statistics, categorical statistics and pivot cells.

Only the requested features are computed. Non-skewed entities are shuffled once, by key. Hot keys are
pre-aggregated map-side, so no single task ever holds a long history.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, element_at, struct

from txscore.functions.packing import ByteCodePacker
from txscore.functions.sql import quoted
from txscore.operators.categories import (
    CATEGORY_STATISTICS,
    CELL_STATISTICS,
    CategoricalFeature,
    CategorySummary,
    PivotCell,
)
from txscore.operators.measures import (
    NUMERIC_STATISTICS,
    NumericFeature,
    aggregate_unbounded_histories,
    aggregate_short_histories,
)
from txscore.operators.reshape import join_on_keys
from txscore.operators.skew import HotKeys, apply_with_skew_split

FeatureSpec = NumericFeature | CategoricalFeature | PivotCell
_SUPPORTED_STATISTICS = {
    NumericFeature: NUMERIC_STATISTICS,
    CategoricalFeature: CATEGORY_STATISTICS,
    PivotCell: CELL_STATISTICS,
}


def describe(
    events: DataFrame,
    key: str,
    measures: Sequence[str] = (),
    categories: Sequence[str] = (),
) -> DataFrame:
    """Compute all numeric statistics of `measures` and all categorical statistics of `categories`, per `key`."""
    numeric_specs = [
        NumericFeature(column, statistic)
        for column in measures
        for statistic in NUMERIC_STATISTICS
    ]
    categorical_specs = [
        CategoricalFeature(column, statistic)
        for column in categories
        for statistic in CATEGORY_STATISTICS
    ]
    return build_profile(events, [key], numeric_specs + categorical_specs)


def build_profile(
    events: DataFrame,
    keys: Sequence[str],
    specs: Iterable[FeatureSpec],
    entities: DataFrame | None = None,
    how: str = "inner",
    hot: HotKeys | None = None,
    derived_measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per value of `keys`, with one column per feature spec. The first key identifies the entity.

    Nulls are ignored. For groups with no values, counts and sums are 0 and other statistics are null.

    `entities` is joined before the summaries are expanded into columns, and its columns come last. With an inner
    join, unmatched entities are not profiled; `how="left"` keeps them. Pass `hot` to reuse precomputed hot keys
    and skip the key count. `derived_measures` are evaluated after the shuffle, from columns that the specs
    already read.
    """
    specs = list(dict.fromkeys(specs))
    if unsupported := [
        spec.name
        for spec in specs
        if spec.statistic not in _SUPPORTED_STATISTICS[type(spec)]
    ]:
        raise ValueError(f"unknown statistics: {', '.join(unsupported)}")
    numeric_specs = [spec for spec in specs if isinstance(spec, NumericFeature)]
    summaries = _build_category_summaries(
        events, [spec for spec in specs if not isinstance(spec, NumericFeature)]
    )

    entity_keys_df = (
        entities.select(keys[0]) if entities is not None and how == "inner" else None
    )
    compact_df = _build_compact_profile(
        events,
        list(keys),
        numeric_specs,
        summaries,
        entity_keys_df,
        hot,
        derived_measures or {},
    )
    passthrough_cols = []
    if entities is not None:
        compact_df = compact_df.join(entities, keys[0], how)
        passthrough_cols = entities.drop(keys[0]).columns

    summary_exprs = {
        spec: summary.read(spec)
        for summary in summaries
        if not summary.direct
        for spec in summary.outputs
    }
    feature_exprs = (
        f"{summary_exprs.get(spec, quoted(spec.name))} AS {quoted(spec.name)}"
        for spec in specs
    )
    return compact_df.selectExpr(
        *map(quoted, keys), *feature_exprs, *map(quoted, passthrough_cols)
    )


def _build_category_summaries(
    events: DataFrame, specs: list[CategoricalFeature | PivotCell]
) -> list[CategorySummary]:
    dtypes = dict(events.dtypes)
    specs_by_dtype = defaultdict(list)
    for spec in specs:
        specs_by_dtype[dtypes[spec.column]].append(spec)
    return [
        CategorySummary(f"_categories_{i}", dtype_specs)
        for i, dtype_specs in enumerate(specs_by_dtype.values())
    ]


def _build_compact_profile(
    events: DataFrame,
    keys: list[str],
    numeric_specs: list[NumericFeature],
    summaries: list[CategorySummary],
    entity_keys_df: DataFrame | None,
    hot: HotKeys | None,
    derived_measures: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key with the numeric features and the category summaries."""
    needs_measures = numeric_specs or not summaries
    required_cols = _get_required_columns(numeric_specs, summaries)
    derived_measures = {
        name: column
        for name, column in derived_measures.items()
        if name in required_cols
    }
    needs_shuffle = not (hot and (hot.grouped or hot.only_hot))
    packer = ByteCodePacker(
        events,
        [
            name
            for summary in summaries
            for name in summary.columns
            if needs_shuffle and name not in keys
        ],
    )
    code_lists = [
        aggregate for summary in summaries for aggregate in summary.code_lists()
    ]

    def aggregate_measures_and_codes(df: DataFrame) -> DataFrame:
        aggregated_df = aggregate_short_histories(df, keys, numeric_specs, code_lists)
        return reduce(
            lambda acc, summary: summary.read_code_lists(acc), summaries, aggregated_df
        )

    def aggregate_small_keys(df: DataFrame) -> DataFrame:
        blocks = [
            block
            for summary in summaries
            for block in summary.short_history_blocks(keys)
        ]
        if needs_measures or code_lists:
            blocks.append(aggregate_measures_and_codes)
        # A short history has more cells than rows, so shuffling raw rows is cheaper than pre-aggregating.
        if needs_shuffle:
            shuffle_cols = required_cols.difference(
                packer.names, derived_measures
            ).union(packer.columns)
            df = (
                _repartition_packed(df, keys, shuffle_cols)
                if len(blocks) > 1
                else df.repartition(*keys)
            )
        df = packer.unpack(df).withColumns(derived_measures)
        return join_on_keys([block(df) for block in blocks], keys)

    def aggregate_skew_safe(df: DataFrame) -> DataFrame:
        df = packer.unpack(df).withColumns(derived_measures)
        summary_dfs = [summary.of_any_histories(df, keys) for summary in summaries]
        return join_on_keys(
            (
                [*summary_dfs, aggregate_unbounded_histories(df, keys, numeric_specs)]
                if needs_measures
                else summary_dfs
            ),
            keys,
        )

    events = packer.pack(
        events.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    )
    if summaries or any(spec.statistic == "median" for spec in numeric_specs):
        return apply_with_skew_split(
            events,
            keys[0],
            ordinary=aggregate_small_keys,
            hot=aggregate_skew_safe,
            per_key=entity_keys_df,
            known=hot,
        )
    return aggregate_skew_safe(events)


def _get_required_columns(
    numeric_specs: list[NumericFeature], summaries: list[CategorySummary]
) -> set[str]:
    measures = {
        name
        for spec in numeric_specs
        for name in (spec.column, spec.zero_column)
        if name
    }
    return measures.union(
        *(
            {*summary.columns, *(cell.measure for cell in summary.cells)}
            for summary in summaries
        )
    )


def _repartition_packed(df: DataFrame, keys: list[str], columns: set[str]) -> DataFrame:
    """Repartition `columns` by `keys` in a single shuffle that all aggregation blocks reuse.

    The columns are packed for the shuffle. Otherwise column pruning would give each block its own scan and shuffle.
    """
    packed_df = df.select(
        *keys, array(struct(*sorted(columns - set(keys)))).alias("_row")
    )
    return (
        packed_df.repartition(*keys)
        .withColumn("_row", element_at("_row", 1))
        .select(*keys, "_row.*")
    )
