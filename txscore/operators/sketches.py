"""Approximate table-wide quantiles using sketches merged in two levels.

Each input partition is sketched independently, so task size does not depend on table size. The sketches
are merged in parallel buckets, and each bucket emits a fixed number of weighted points.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, struct

from txscore.functions.numeric import equal_frequency_quantiles

MERGE_BUCKETS = 128


class QuantileSketch(NamedTuple):
    """A column's exact non-null `count`, with sorted sample `values` and their cumulative weights in `through`."""

    count: int
    values: np.ndarray
    through: np.ndarray

    def quantiles(self, probabilities: Sequence[float]) -> list[float]:
        """Return the quantiles at the given probabilities, or an empty list if the column has no values."""
        if not self.count:
            return []
        return self.values[
            np.searchsorted(self.through, np.multiply(probabilities, self.through[-1]))
        ].tolist()


def build_quantile_sketches(
    df: DataFrame, columns: Sequence[str], num_points: int
) -> list[QuantileSketch]:
    """Build a sketch of each column in a single pass. The rank error is at most 0.6 / `num_points` of the rows."""
    sketch_exprs = (
        struct(F.count(column), equal_frequency_quantiles(column, num_points))
        for column in columns
    )
    buckets_df = (
        df.withColumn("_lane", spark_partition_id() % MERGE_BUCKETS)
        .groupBy("_lane")
        .agg(*sketch_exprs)
    )
    sketches = []
    for column in buckets_df.drop("_lane").toArrow().columns:
        counts, quantile_lists = column.combine_chunks().flatten()
        counts = counts.to_numpy()
        values = quantile_lists.flatten().to_numpy()
        sort_order = np.argsort(values)
        sketches.append(
            QuantileSketch(
                int(counts.sum()),
                values[sort_order],
                counts[counts > 0].repeat(num_points)[sort_order].cumsum(),
            )
        )
    return sketches
