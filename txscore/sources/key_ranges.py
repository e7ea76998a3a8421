"""Pushdown range filters that let a scan of sorted Parquet files skip pages without the requested keys.

Parquet checks a page's min/max statistics against each range in a filter, but reduces a long `IN` list to its overall
min and max. The keys are therefore covered by a small number of ranges that exclude the widest gaps between them.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, isnotnull

from txscore.functions.sql import quoted

# Keys are aggregated into this many equal-width bins to limit the rows collected to the driver.
MAX_SPANS_PER_GROUP = 2048
# With more ranges, the per-row filter cost would outweigh the savings from skipped pages.
MAX_RANGES = 48


class KeySpan(NamedTuple):
    """The inclusive bounds, `low` and `high`, of a subset of the keys in one `group`."""

    low: int
    high: int
    group: int


def compute_key_spans(
    keys: DataFrame, column: str, low: int, high: int, group: Column
) -> list[KeySpan]:
    """Cover the integers in `column`, ranging from `low` to `high`, with up to about `MAX_SPANS_PER_GROUP` spans per group."""
    bin_index = floor(
        (col(column).cast("double") - float(low))
        * (MAX_SPANS_PER_GROUP / (high - low + 1))
    )
    bins = keys.filter(isnotnull(column)).groupBy(group.alias("_group"), bin_index)
    spans_df = bins.agg(
        F.min(column).alias("_low"), F.max(column).alias("_high")
    ).select("_low", "_high", "_group")
    return [KeySpan(*row) for row in spans_df.collect()]


def compute_covering_ranges(
    spans: Iterable[KeySpan], max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Merge one or more `spans` into at most `max_ranges` ascending ranges that cover them as tightly as possible."""
    (min_key, max_key, _), *remaining_spans = sorted(spans)
    gaps = []
    for low, high, _ in remaining_spans:
        if low > max_key + 1:
            gaps.append((max_key, low))
        max_key = max(max_key, high)
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = [
        min_key,
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max_key,
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def build_range_filter(column: str, spans: Iterable[KeySpan]) -> Column:
    """Build a predicate that matches every key in `spans` and can be pushed down for Parquet page skipping."""
    name = quoted(column)
    return expr(
        " OR ".join(
            f"({name} >= {low} AND {name} <= {high})"
            for low, high in compute_covering_ranges(spans)
        )
    )
