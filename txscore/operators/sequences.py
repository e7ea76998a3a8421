"""Convert an event log into one ordered, encoded and padded sequence per entity.

The log is shuffled once, by key. Hot keys are first trimmed map-side, so the collected lists are bounded
regardless of history length. Each step's codes are bit-packed into a few words for the shuffle, sort and collect,
and are only unpacked in the final sequence.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    expr,
    least,
    lit,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from txscore.functions.arrays import pad_right, lookup_padded_length, transpose
from txscore.functions.numeric import bin_index, valid_code_or_zero
from txscore.functions.packing import BitFieldPacker
from txscore.functions.sql import array_literal, quoted
from txscore.layout import CODE_BITS, KEY, MAX_SEQUENCE_LENGTH, ORDER
from txscore.operators.skew import HotKeys, apply_with_skew_split
from txscore.runtime import materialize
from txscore.sources.release import Release
from txscore.sources.versions import Table

TRIM_SALT_BUCKETS = 128


@dataclass(frozen=True)
class Encoding:
    """Transaction encoding settings: each feature's maximum code, in model input order, and the bin edges."""

    cardinalities: Mapping[str, int]
    bin_edges: Mapping[str, Sequence[float]]
    max_length: int = MAX_SEQUENCE_LENGTH

    @classmethod
    def of(cls, release: Release) -> "Encoding":
        """Return the encoding that a release's networks expect."""
        return cls(release.cardinalities, release.bin_edges)

    @property
    def features(self) -> list[str]:
        """Names of the per-step features. Excludes `product`, which is an application-level feature."""
        return [name for name in self.cardinalities if name != "product"]

    @property
    def bits(self) -> dict[str, int]:
        """Bit width of each feature's code."""
        max_codes = dict(self.cardinalities) | {
            name: len(edges) for name, edges in self.bin_edges.items()
        }
        return {name: max_codes[name].bit_length() for name in self.features}

    def encode(self, transactions: DataFrame) -> DataFrame:
        """Replace every feature with its code: numeric values become their bin index and invalid codes become 0."""
        code_exprs = {
            name: valid_code_or_zero(name, self.cardinalities[name])
            for name in self.features
        }
        return transactions.withColumns(
            code_exprs
            | {name: bin_index(name, edges) for name, edges in self.bin_edges.items()}
        )


def get_latest_events(
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    keep: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the latest `keep` rows per key by `order_by`, with `step` numbering them from 1, oldest first."""
    return _number_steps(
        _trim_hot_keys(events, key, order_by, keep), key, order_by, keep
    )


def build_sequence_steps(transactions: DataFrame, encoding: Encoding) -> DataFrame:
    """Return unpadded sequences in long format: one row per `app_id` and `step`, with one code column per feature."""
    return _number_steps(
        _encode_steps(transactions, encoding), KEY, ORDER, encoding.max_length
    )


def collect_event_lists(
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    keep: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return one row per key with `sequence_length` and an array of each column's latest `keep` values by `order_by`.

    Nulls sort first and are preserved, so an index refers to the same event in every array.
    """
    array_exprs = (f"_events.{quoted(name)} AS {quoted(name)}" for name in columns)
    collected_df = _collect_latest_events(
        _trim_hot_keys(events, key, order_by, keep), key, order_by, columns, keep
    )
    return collected_df.selectExpr(quoted(key), "sequence_length", *array_exprs)


def build_sequences(
    transactions: DataFrame,
    encoding: Encoding,
    applications: DataFrame | None = None,
    hot: HotKeys | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return one row per `app_id` with `sequence_length` and `sequences` (one code array per feature, oldest first).

    If `applications` is given, only their sequences are built and their columns are appended. Pass `hot` to reuse
    precomputed hot keys. If `packed` is true, there is one array per packed word, plus a `CODE_BITS` column.
    """
    packer = BitFieldPacker(encoding.bits)
    if packed:
        return _with_code_bits(
            _build_from_packed_words(
                transactions, encoding, applications, hot, packer.words
            ),
            encoding,
        )
    array_exprs = (
        f"transform({word}, _word -> {packer.unpacked(name, '_word')})"
        for name, word in packer.word_of.items()
    )
    return _build_from_packed_words(
        transactions, encoding, applications, hot, array_exprs
    )


def extend_sequences(
    existing_df: DataFrame | None, transactions: DataFrame, encoding: Encoding
) -> DataFrame:
    """Incrementally merge transactions into this function's previous output, which may have been padded since.

    The result includes `step_order`, the sort key of every step. This allows late-arriving rows to be inserted
    without rereading the log, with the same result as a full rebuild.
    """
    steps_df = _encode_steps(transactions, encoding)
    if existing_df is not None:
        code_exprs = (
            f"sequences[{i}][_step] AS {quoted(name)}"
            for i, name in enumerate(encoding.features)
        )
        exploded_df = existing_df.selectExpr(
            KEY, "sequences", "posexplode(step_order) AS (_step, _order)"
        )
        steps_df = steps_df.unionByName(
            exploded_df.selectExpr(KEY, "_order.*", *code_exprs)
        )
    return _assemble_sequences(steps_df, encoding)


def with_padded_length(
    sequences: DataFrame, length_map: Mapping[int, int]
) -> DataFrame:
    """Add `padded_length` from `length_map`. This is sufficient for scoring, which pads inside the scoring task."""
    return sequences.withColumn(
        "padded_length", lookup_padded_length(col("sequence_length"), length_map)
    )


def pad_sequences(sequences: DataFrame, length_map: Mapping[int, int]) -> DataFrame:
    """Add `padded_length` from `length_map` and right-pad every array with zeros to that length."""
    with_length_df = with_padded_length(sequences, length_map)
    return with_length_df.withColumn(
        "sequences", pad_right("sequences", col("padded_length"))
    )


def padded_sequences(
    transactions: DataFrame,
    release: Release,
    applications: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run `build_sequences` with the encoding and padding that a release's networks expect."""
    return pad_sequences(
        build_sequences(transactions, Encoding.of(release), applications, hot),
        release.length_map,
    )


def scoring_sequences(
    transactions: DataFrame,
    release: Release,
    applications: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Checkpoint an unpadded equivalent of `padded_sequences`, for scoring or training jobs without a sequence store.

    `sequences` holds one array per packed word rather than per feature. The scoring task unpacks them using `CODE_BITS`.
    """
    packed_df = build_sequences(
        transactions, Encoding.of(release), applications, hot, packed=True
    )
    return materialize(with_padded_length(packed_df, release.length_map))


def pack_sequences(padded_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Checkpoint stored sequences in the packed format of `scoring_sequences`, for jobs that read them repeatedly."""
    code_exprs = {
        name: f"sequences[{i}][_step]" for i, name in enumerate(encoding.features)
    }
    word_exprs = BitFieldPacker(encoding.bits).joined(code_exprs)
    arrays_sql = ", ".join(
        f"transform(sequence(0, sequence_length - 1), _step -> {word})"
        for word in word_exprs
    )
    return materialize(
        _with_code_bits(
            padded_df.withColumn("sequences", expr(f"array({arrays_sql})")), encoding
        )
    )


def get_sequence_store(
    spark: SparkSession, path: str, refreshable: bool = False
) -> Table:
    """Return the table of padded sequences, partitioned by `padded_length` so each length can be read separately."""
    return Table(
        spark, path, key=[KEY] if refreshable else [], partition_by=["padded_length"]
    )


def split_by_feature(sequences: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace `sequences` with one int64 array column per feature, the layout that tensor libraries expect."""
    array_exprs = (
        f"CAST(sequences[{i}] AS ARRAY<BIGINT>) AS {quoted(name)}"
        for i, name in enumerate(features)
    )
    return sequences.selectExpr("*", *array_exprs).drop("sequences")


def compute_history_sizes(
    transactions: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return the `row_count`, resulting `sequence_length` and first source file number for each `app_id`."""
    return transactions.groupBy(KEY).agg(
        count("*").alias("row_count"),
        least(count("*"), lit(max_length)).alias("sequence_length"),
        F.min("file_no").alias("first_file_no"),
    )


def _encode_steps(
    transactions: DataFrame, encoding: Encoding, hot: HotKeys | None = None
) -> DataFrame:
    trimmed_df = _trim_hot_keys(transactions, KEY, ORDER, encoding.max_length, hot)
    return encoding.encode(trimmed_df).select(KEY, *ORDER, *encoding.features)


def _build_from_packed_words(
    transactions: DataFrame,
    encoding: Encoding,
    applications: DataFrame | None,
    hot: HotKeys | None,
    array_exprs: Iterable[str],
) -> DataFrame:
    """Collect each history as one array per packed word, then build `sequences` by evaluating the SQL `array_exprs`."""
    packer = BitFieldPacker(encoding.bits)
    steps_df = _encode_steps(transactions, encoding, hot).selectExpr(
        KEY, *ORDER, *packer.packed()
    )
    if applications is not None:
        # Use an inner join because Spark would push a semi join down to the hot keys, before they are trimmed.
        steps_df = steps_df.join(applications.select(KEY), KEY)
    collected_df = _collect_latest_events(
        steps_df,
        KEY,
        ORDER,
        list(packer.words),
        encoding.max_length,
        bool(hot and hot.grouped),
    )
    words_df = collected_df.selectExpr(
        KEY, "sequence_length", *(f"_events.{word} AS {word}" for word in packer.words)
    )
    passthrough_cols = []
    if applications is not None:
        words_df = words_df.join(applications, KEY)
        passthrough_cols = applications.drop(KEY).columns
    return words_df.selectExpr(
        KEY,
        "sequence_length",
        f"array({', '.join(array_exprs)}) AS sequences",
        *map(quoted, passthrough_cols),
    )


def _with_code_bits(packed: DataFrame, encoding: Encoding) -> DataFrame:
    return packed.withColumn(
        CODE_BITS, expr(array_literal(encoding.bits.values(), "tinyint"))
    )


def _assemble_sequences(steps_df: DataFrame, encoding: Encoding) -> DataFrame:
    return _collect_latest_events(
        steps_df, KEY, ORDER, encoding.features, encoding.max_length
    ).select(
        KEY,
        "sequence_length",
        transpose("_events", encoding.features).alias("sequences"),
        arrays_zip(*(col("_events")[name].alias(name) for name in ORDER)).alias(
            "step_order"
        ),
    )


def _number_steps(
    events: DataFrame, key: str, order_by: Sequence[str], keep: int
) -> DataFrame:
    """Return the latest rows per key with their `step` number. Hot keys must already be trimmed."""
    latest_df = _keep_latest_rows(events.repartition(key), [key], order_by, keep)
    step = count("*").over(Window.partitionBy(key)) - col("_recency") + 1
    return latest_df.select(
        key,
        step.cast("int").alias("step"),
        *(name for name in events.columns if name != key),
    )


def _keep_latest_rows(
    events: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], keep: int
) -> DataFrame:
    recency_window = Window.partitionBy(*partition_by).orderBy(*map(desc, order_by))
    return events.withColumn("_recency", row_number().over(recency_window)).filter(
        col("_recency") <= keep
    )


def _trim_hot_keys(
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    keep: int,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Trim each hot key to at most `TRIM_SALT_BUCKETS * keep` rows, always retaining its latest `keep` rows.

    The salt is derived from the input partition ID, so each map task shuffles only its own latest `keep` rows per key.
    """
    if keep < 1:
        raise ValueError(f"keep must be at least 1, got {keep}")

    def trim(df: DataFrame) -> DataFrame:
        salted_df = df.withColumn("_salt", spark_partition_id() % TRIM_SALT_BUCKETS)
        return _keep_latest_rows(salted_df, [key, "_salt"], order_by, keep).drop(
            "_salt", "_recency"
        )

    return apply_with_skew_split(
        events, key, ordinary=lambda df: df, hot=trim, known=hot
    )


def _collect_latest_events(
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    keep: int,
    is_partitioned: bool = False,
) -> DataFrame:
    """Collect the latest rows per key into the sorted array `_events`. Hot keys must already be trimmed."""
    event_struct = struct(*dict.fromkeys([*order_by, *columns]))
    latest_df = _keep_latest_rows(
        events if is_partitioned else events.repartition(key), [key], order_by, keep
    )
    collected_df = latest_df.groupBy(key).agg(
        sort_array(collect_list(event_struct)).alias("_events")
    )
    return collected_df.withColumn("sequence_length", size("_events"))
