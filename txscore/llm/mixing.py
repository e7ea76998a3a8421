"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions.

A source's rate is its target size in the mix divided by its current size. Each document's copy count is drawn from
a Poisson distribution with that mean, by inverse transform sampling on a hash of the document. The same rule
therefore downsamples large sources and upsamples small ones, and a retried task draws the same counts.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from txscore.functions.sql import quoted
from txscore.llm.corpus import (
    salted_left_join,
    row_hash,
    text_or_empty,
    explode_repeats,
)
from txscore.llm.scratch import materialize
from txscore.runtime import BROADCAST_ROWS_CONF, fits_broadcast, get_size_limit
from txscore.sources.tables import create_constant_table

UNIFORM_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Resample and shuffle the rows of `docs` so that each `source` has its target share in expectation.

    See `repetition_rates` for the targets. The result has the columns of `docs`. If `numbered`, `copy_no` (0-based)
    and the sort key `shuffle_key` are appended, replacing any columns of the same name. Counts and order depend only
    on `doc_id`, `source`, `text` and `seed`. Rows with a null id are included. Rows that match on all three columns
    are distinguished by their other columns and then by a sequence number, so each gets its own count and positions.
    """
    cdf_df = materialize(
        poisson_tables(
            repetition_rates(
                docs, weights, temperature=temperature, epochs=epochs, size=size
            )
        )
    )
    num_cdf_entries = cdf_df.agg(F.sum(F.size("cumulative"))).first()[0] or 0
    can_broadcast = num_cdf_entries <= get_size_limit(
        docs.sparkSession, BROADCAST_ROWS_CONF
    )
    # Alias the input columns by position to avoid name collisions with intermediate columns.
    column_aliases = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    joined_df = salted_left_join(
        _add_sampling_hash(docs, column_aliases, seed),
        cdf_df,
        ["source"],
        spread_by="draw",
        small=can_broadcast,
    )

    uniform = shiftrightunsigned("draw", 64 - UNIFORM_BITS) / float(2**UNIFORM_BITS)
    num_copies = col("lowest") + array_size(
        F.filter("cumulative", lambda prob: prob <= uniform)
    )
    counts_df = joined_df.select(
        *column_aliases.values(), "draw", num_copies.alias("count")
    )
    copy_numbers = when(col("count") > 0, sequence(lit(0), col("count") - 1))
    copies_df = counts_df.withColumn("copy_no", explode(copy_numbers))
    shuffled_df = copies_df.withColumn(
        "shuffle_key", xxhash64("draw", "copy_no")
    ).orderBy("shuffle_key")
    extra_cols = ["copy_no", "shuffle_key"] if numbered else []
    return shuffled_df.select(
        *(
            col(column_aliases[name]).alias(name)
            for name in docs.drop(*extra_cols).columns
        ),
        *extra_cols,
    )


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the `size`, target `share` of the mix and required mean repetition `rate` for each `source`.

    `size` measures a document and defaults to the text's byte length plus one for the terminator. The mix is
    `epochs` times as large as the corpus. Shares are `weights` normalized over the sources present, and
    unlisted sources get zero. Without `weights`, shares are proportional to size ** (1 / `temperature`),
    which upweights small sources. A null source is treated as its own group. A source of size zero gets no share.
    """
    if (
        not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
        or not temperature > 0
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature positive"
        )
    size = octet_length(text_or_empty()) + 1 if size is None else greatest(size, lit(0))
    doc_sizes_df = docs.select(_source_column(), size.cast("double").alias("size"))
    sources_df = materialize(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("size"))
    )
    if weights is None:
        sources_df = sources_df.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = create_constant_table(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
        sources_df = salted_left_join(
            sources_df, weights_df, ["source"], spread_by="source"
        )

    weight = when(col("size") > 0, coalesce("weight", lit(0.0))).otherwise(0.0)
    total_size, total_weight = sources_df.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    rate = coalesce(
        try_divide(share * (epochs * (total_size or 0.0)), col("size")), lit(0.0)
    )
    return sources_df.select("source", "size", share.alias("share"), rate.alias("rate"))


def poisson_tables(rates_df: DataFrame) -> DataFrame:
    """Build the Poisson CDF, `cumulative`, starting at count `lowest`, for each `source` with a positive `rate`.

    The table extends far enough into both tails that the truncated mass is below double precision.
    Masses are computed in log space, so rates in the thousands do not underflow.
    """
    rate = col("rate")
    half_width = 10 * sqrt(rate) + 20
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    support_df = rates_df.filter(rate > 0).select(
        "source", "rate", explode(counts).alias("count")
    )

    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    log_ratio = when(col("count") > 0, log(rate) - log("count")).otherwise(0.0)
    mass_df = support_df.withColumn("mass", exp(F.sum(log_ratio).over(running_window)))
    cumulative_mass_df = mass_df.withColumn("below", F.sum("mass").over(running_window))
    cdf_df = cumulative_mass_df.withColumn(
        "chance", col("below") / F.max("below").over(source_window)
    )
    cumulative = sort_array(collect_list("chance"))
    return cdf_df.groupBy("source").agg(
        F.min("count").alias("lowest"), cumulative.alias("cumulative")
    )


def _add_sampling_hash(
    docs: DataFrame, column_aliases: Mapping[str, str], seed: int
) -> DataFrame:
    """Rename the columns using `column_aliases`, and add `source` and a distinct per-row sampling hash, `draw`.

    If many duplicate rows shared a hash, they would all be kept or dropped together, and one task would sort their copies.
    """
    sampling_hash = xxhash64(lit(seed), "doc_id", "source", text_or_empty())
    aliased_cols = (
        col(quoted(name)).alias(alias) for name, alias in column_aliases.items()
    )
    hashed_df = docs.select(
        *aliased_cols,
        _source_column(),
        sampling_hash.alias("draw"),
        row_hash(docs).alias("digest"),
    )
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("draw").count().filter(col("count") > 1)
    )
    if duplicate_hashes_df.isEmpty():
        return hashed_df
    with_partition_df = hashed_df.withColumn("part", spark_partition_id())
    joined_df = salted_left_join(
        with_partition_df,
        duplicate_hashes_df,
        ["draw"],
        spread_by="part",
        small=fits_broadcast(duplicate_hashes_df),
    )
    duplicate_groups = joined_df.filter(isnotnull("count")).groupBy(
        "source", "draw", "digest"
    )
    deduplicated_df = materialize(
        duplicate_groups.agg(
            count("*").alias("repeats"),
            *(first(name).alias(name) for name in column_aliases.values()),
        )
    )
    rehashed_df = explode_repeats(deduplicated_df, ["digest"]).withColumn(
        "draw", xxhash64("draw", "digest", "repeat_no")
    )
    return (
        joined_df.filter(isnull("count"))
        .select(*hashed_df.columns)
        .union(rehashed_df.select(*hashed_df.columns))
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")
