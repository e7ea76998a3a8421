"""A Bloom filter in Spark expressions that lets most rows skip the shuffle when a join has too many keys to broadcast.

The filter is stored as a table of blocks. A key sets one bit per word of one block (Putze, Sanders and Singler, 2007).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from txscore.functions.sql import quoted
from txscore.runtime import BROADCAST_ROWS_CONF, get_size_limit

BLOOM_WORDS_PER_BLOCK = 8
# The false positive rate is about 1% at KEYS_PER_BLOCK and about one third at MAX_KEYS_PER_BLOCK.
KEYS_PER_BLOCK, MAX_KEYS_PER_BLOCK = 48, 128


def can_use_bloom_filter(spark: SparkSession, num_keys: int) -> bool:
    """Return whether a Bloom filter small enough to broadcast is still selective with `num_keys` keys."""
    return num_keys <= MAX_KEYS_PER_BLOCK * get_size_limit(spark, BROADCAST_ROWS_CONF)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, columns: Sequence[str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that definitely have no match in `keys` on `columns`, and rows that might.

    `num_keys` is the approximate number of keys. The columns must have the same types on both sides.
    Null is treated as a regular key value.
    """
    num_blocks = max(
        min(
            math.ceil(num_keys / KEYS_PER_BLOCK),
            get_size_limit(df.sparkSession, BROADCAST_ROWS_CONF),
        ),
        1,
    )
    masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(BLOOM_WORDS_PER_BLOCK)
    }

    def assign_block(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.withColumn("_hash", xxhash64(*map(quoted, columns)))
        return hashed_df.withColumn("_block", pmod(xxhash64("_hash"), lit(num_blocks)))

    bloom_df = (
        assign_block(keys)
        .groupBy("_block")
        .agg(*(expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()))
    )
    joined_df = assign_block(df).join(broadcast(bloom_df), "_block", "left")
    might_match = expr(
        " AND ".join(f"(nvl({word}, 0L) & {mask}) != 0" for word, mask in masks.items())
    )
    return tuple(
        joined_df.filter(cond).select(*map(quoted, df.columns))
        for cond in (~might_match, might_match)
    )
