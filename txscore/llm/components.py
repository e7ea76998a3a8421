"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join. The edge count never increases, and the number of steps is logarithmic in
the size of the largest component. Adjacency lists are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from txscore.llm.corpus import salted_left_join
from txscore.llm.scratch import Scratch


def component_roots(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `pairs` is an undirected edge list with two long columns; duplicates are allowed. The result is stored in `scratch`.
    """
    ordered_pairs = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = scratch.store(ordered_pairs.filter(col("high") != col("low")).distinct())
    steps = [_large_star, _small_star]
    unchanged_steps = 0
    while unchanged_steps < len(steps):
        edges = scratch.store(
            steps[0](edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        unchanged_steps = (
            unchanged_steps + 1 if edges.filter("moved").count() == 0 else 0
        )
        steps.reverse()
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller neighbour."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return salted_left_join(edges, min_neighbours, ["low"], spread_by="high").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    is_moved = col("low") != col("smallest")
    return salted_left_join(edges, min_neighbours, ["high"], spread_by="low").select(
        is_moved.alias("moved"),
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
    )
