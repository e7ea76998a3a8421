"""DataFrame and column helpers shared by the corpus operators."""

import math
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from txscore.functions.sql import quoted
from txscore.llm.scratch import materialize
from txscore.runtime import (
    HOT_KEY_ROWS_CONF,
    MAX_HOT_KEYS_CONF,
    RANGE_ROWS_CONF,
    broadcast_if_small,
    get_size_limit,
)
from txscore.sources.tables import create_constant_table, get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, table))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and any `extra_cols`, dropping null ids and replacing null text with the empty string."""
    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )
    return texts_df.filter(isnotnull("doc_id"))


def exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` to `excluded_df` on `doc_id`. Texts are shuffled only if the ids are too many to broadcast."""
    ids_df = materialize(excluded_df.select("doc_id"))
    return docs.join(
        broadcast_if_small(ids_df), docs["doc_id"] == ids_df["doc_id"], "left_anti"
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, to distinguish rows that share an id."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        # Spark cannot hash maps or variants and skips nulls, so serialize nested values to JSON and add null flags.
        column = col(quoted(name))
        hash_inputs += [
            to_json(column) if "<" in dtype or dtype == "variant" else column,
            column.isNull(),
        ]
    return xxhash64(*hash_inputs)


def explode_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replicate each row of a materialized DataFrame `repeats` times, numbering the copies from 1 in `repeat_no`.

    `keys` must uniquely identify a row. A row with a very high repeat count is exploded across several tasks.
    """
    spark = df.sparkSession
    total_rows = df.agg(F.sum("repeats")).first()[0] or 0
    rows_per_task = get_size_limit(spark, RANGE_ROWS_CONF)
    num_partitions = max(
        math.ceil(total_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )
    chunks_df = df.withColumn(
        "first_no", explode(sequence(lit(1), "repeats", lit(rows_per_task)))
    )
    repeat_numbers = sequence(
        "first_no", least(col("first_no") + (rows_per_task - 1), "repeats")
    )
    return (
        chunks_df.repartition(num_partitions, *keys, "first_no")
        .withColumn("repeat_no", explode(repeat_numbers))
        .drop("first_no")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element of any array that `body` iterates over."""
    return transform(array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    small: bool = False,
) -> DataFrame:
    """Left join `df`, whose join keys may be skewed, to `lookup_df` using null-safe equality.

    Set `small` if `lookup_df` is known to fit in a broadcast. Otherwise the keys of `df` are counted,
    and each hot key is salted with a hash of the `spread_by` column to distribute its rows across tasks.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    # Struct equality is null-safe. A key that is already a struct is not wrapped, which preserves its partitioning.
    is_struct_key = [type(df.schema[name].dataType) for name in keys] == [StructType]
    join_key = col(keys[0]) if is_struct_key else struct(*keys)
    left_df, right_df = df.withColumn("_key", join_key), lookup_df.select(
        join_key.alias("_key"), *value_cols
    )
    if small:
        joined_df = left_df.join(broadcast(right_df), "_key", "left")
    elif hot_key_salts := _get_hot_key_salts(left_df):
        salts_df = broadcast(
            create_constant_table(
                df.sparkSession, hot_key_salts, "_hash long, _salts int"
            )
        )
        left_df, right_df = (
            side.join(salts_df, xxhash64("_key") == col("_hash"), "left")
            for side in (left_df, right_df)
        )
        num_salts = coalesce("_salts", lit(1))
        left_df = left_df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
        right_df = right_df.select(
            "_key", *value_cols, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
        )
        joined_df = left_df.join(right_df, ["_key", "_salt"], "left")
    else:
        joined_df = left_df.join(right_df, "_key", "left")
    return joined_df.select(*df.columns, *value_cols)


def _get_hot_key_salts(df: DataFrame) -> list[tuple[int, int]]:
    """Return (key hash, salt count) for the hottest keys. Any other key has a negligible share of the rows."""
    spark = df.sparkSession
    rows_per_task = get_size_limit(spark, HOT_KEY_ROWS_CONF)
    key_counts_df = (
        df.groupBy(xxhash64("_key")).count().filter(col("count") > rows_per_task)
    )
    hot_keys = (
        key_counts_df.orderBy(desc("count"))
        .limit(get_size_limit(spark, MAX_HOT_KEYS_CONF))
        .collect()
    )
    return [
        (key_hash, math.ceil(count / rows_per_task)) for key_hash, count in hot_keys
    ]
