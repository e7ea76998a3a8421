"""Score and encode padded sequences with saved recurrent networks.

Padding is not masked, so a score depends on the padded length. Each batch therefore contains sequences
of a single length, which makes a score independent of the other rows in its batch.
Inputs must have a `padded_length` column but may omit the padding itself, which keeps it out of the shuffle.
Bit-packed sequences are also supported.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from txscore.functions.arrays import lookup, pad_right
from txscore.functions.numeric import valid_code_or_zero
from txscore.functions.packing import BitFieldPacker
from txscore.functions.sql import array_literal, quoted
from txscore.layout import CODE_BITS, KEY, SCORING_BATCH_SIZE
from txscore.models import gru
from txscore.sources.release import EmbeddingSize, Release, ReleaseError, Tensors
from txscore.sources.schemas import extend_schema

RECURRENT_UNITS = 128
# A task of this many steps takes about 30 seconds per network, which bounds the work redone after an executor loss.
MAX_TASK_STEPS = 2_000_000
# Approximate fixed cost of one step of a batch, expressed as a number of extra sequences.
BATCH_OVERHEAD = 4

EmbeddingSizes = Mapping[str, EmbeddingSize]


def get_step_features(sizes: EmbeddingSizes) -> list[str]:
    """Return the names of the per-step features, in order."""
    return [feature for feature in sizes if feature != "product"]


def get_tensor_shapes(
    sizes: EmbeddingSizes, hidden_units: int, recurrent_units: int = RECURRENT_UNITS
) -> dict[str, tuple]:
    """Return the expected shape of every network tensor, keyed by name."""
    input_dim = sum(sizes[feature].width for feature in get_step_features(sizes))
    gate_dim = 3 * recurrent_units
    shapes = {
        f"embedding.{feature}": (size.cardinality + 1, size.width)
        for feature, size in sizes.items()
    }
    for direction in gru.DIRECTIONS:
        shapes[f"{direction}.w_input"] = (gate_dim, input_dim)
        shapes[f"{direction}.w_state"] = (gate_dim, recurrent_units)
        shapes[f"{direction}.b_input"] = shapes[f"{direction}.b_state"] = (gate_dim,)
    shapes["hidden.w"] = (hidden_units, 4 * recurrent_units + sizes["product"].width)
    return shapes | {
        "hidden.b": (hidden_units,),
        "output.w": (1, hidden_units),
        "output.b": (1,),
    }


def load_networks(
    release: Release, names: Sequence[str] | None = None
) -> dict[str, Tensors]:
    """Load the named networks (default: all) and validate their shapes against the release's embedding sizes."""
    networks = release.networks(names)
    for name, tensors in networks.items():
        shapes = {tensor_name: tensor.shape for tensor_name, tensor in tensors.items()}
        hidden_units = shapes.get("hidden.b", (0,))[0]
        recurrent_units = shapes.get("forward.w_state", (0,))[-1]
        for tensor_name, expected in get_tensor_shapes(
            release.embedding_sizes, hidden_units, recurrent_units
        ).items():
            if (actual := shapes.get(tensor_name, "missing")) != expected:
                raise ReleaseError(
                    f"{name}: {tensor_name} should be {expected} but is {actual}"
                )
    return networks


def score_sequences(
    sequences: DataFrame,
    networks: Mapping[str, Tensors],
    sizes: EmbeddingSizes,
    keep: Sequence[str] = (KEY,),
) -> DataFrame:
    """Score padded sequences with a `product` in one pass, returning the `keep` columns and one logit per network."""
    features = get_step_features(sizes)
    broadcast_networks = sequences.sparkSession.sparkContext.broadcast(dict(networks))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = {
            name: gru.Encoder(tensors, features)
            for name, tensors in broadcast_networks.value.items()
        }
        for batch in iter_equal_length_batches(batches):
            codes, products = to_code_array(batch), batch["_product"].to_numpy()
            scores = {
                name: gru.compute_logits(
                    tensors, encoders[name].encode(codes), products
                )
                for name, tensors in broadcast_networks.value.items()
            }
            yield pa.record_batch({name: batch[name] for name in keep} | scores)

    input_df = sequences.withColumn(
        "_product", valid_code_or_zero("product", sizes["product"].cardinality)
    )
    score_fields = ", ".join(f"{quoted(name)} double" for name in networks)
    partitioned_df = repartition_sequences(input_df, [*keep, "_product"])
    return partitioned_df.mapInArrow(
        score_partition, extend_schema(sequences.schema, keep, score_fields)
    )


def encode_sequences(
    sequences: DataFrame,
    tensors: Tensors,
    sizes: EmbeddingSizes,
    keep: Sequence[str] = (KEY,),
) -> DataFrame:
    """Encode padded sequences, returning the `keep` columns and the network's pooled `vector`."""
    features = get_step_features(sizes)
    broadcast_tensors = sequences.sparkSession.sparkContext.broadcast(tensors)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = gru.Encoder(broadcast_tensors.value, features)
        for batch in iter_equal_length_batches(batches):
            pooled = encoder.encode(to_code_array(batch))
            offsets = np.arange(0, pooled.size + 1, pooled.shape[1], dtype=np.int32)
            vectors = pa.ListArray.from_arrays(offsets, pooled.ravel())
            yield pa.record_batch(
                {name: batch[name] for name in keep} | {"vector": vectors}
            )

    partitioned_df = repartition_sequences(sequences, keep)
    return partitioned_df.mapInArrow(
        encode_partition, extend_schema(sequences.schema, keep, "vector array<float>")
    )


def score_vectors(vectors: DataFrame, tensors: Tensors) -> DataFrame:
    """Compute a `score` for every combination of stored `vector` and `product`, running only the network's head."""
    broadcast_tensors = vectors.sparkSession.sparkContext.broadcast(tensors)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            for product in range(len(broadcast_tensors.value["embedding.product"])):
                products = np.full(len(batch), product, np.int32)
                scores = gru.compute_logits(broadcast_tensors.value, pooled, products)
                yield pa.record_batch(
                    {KEY: batch[KEY], "product": products, "score": scores}
                )

    schema = extend_schema(vectors.schema, [KEY], "product int, score double")
    return vectors.select(KEY, "vector").mapInArrow(score_partition, schema)


def lookup_embeddings(tensors: Tensors, features: Sequence[str]) -> Column:
    """Return the concatenated embeddings of the `features` columns as one array. The codes must be valid."""
    tables = {feature: tensors[f"embedding.{feature}"] for feature in features}
    slice_exprs = (
        f"slice({array_literal(table.ravel(), 'float')}, {quoted(feature)} * {table.shape[1]} + 1, {table.shape[1]})"
        for feature, table in tables.items()
    )
    return expr(f"concat({', '.join(slice_exprs)})")


def get_code_columns(sequences: DataFrame) -> list[str]:
    """Return the columns needed to decode a sequence, whether or not it is bit-packed."""
    return ["padded_length", "sequences", *{CODE_BITS}.intersection(sequences.columns)]


def with_padding(sequences: DataFrame) -> DataFrame:
    """Right-pad sequences to their `padded_length`. Apply after the last shuffle to avoid shuffling the padding."""
    return sequences.withColumn(
        "sequences", pad_right("sequences", col("padded_length"))
    )


def to_code_array(rows: pa.RecordBatch) -> np.ndarray:
    """Convert the `sequences` of equal-length rows to one NumPy array. Zero-copy unless they are bit-packed."""
    codes = rows["sequences"].flatten().flatten().to_numpy()
    if codes.min() < 0:
        raise ValueError("a sequence holds a negative code")
    codes = codes.reshape(len(rows), -1, rows["padded_length"][0].as_py())
    if CODE_BITS not in rows.schema.names:
        return codes
    return BitFieldPacker(
        {str(i): bits for i, bits in enumerate(rows[CODE_BITS][0].as_py())}
    ).split(codes)


def iter_equal_length_batches(
    parts: Iterable[pa.RecordBatch], size: int = SCORING_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield batches of up to `size` rows, starting a new batch wherever `padded_length` changes."""
    for batch in parts:
        boundaries = np.flatnonzero(np.diff(batch["padded_length"].to_numpy())) + 1
        for run_start, run_end in pairwise([0, *boundaries, len(batch)]):
            yield from (
                batch[start : min(start + size, run_end)]
                for start in range(run_start, run_end, size)
            )


def compute_task_count(spark: SparkSession, steps: int) -> int:
    """Return the task count for `steps`, rounded up to a multiple of the core count so none idles in the last wave."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(steps / MAX_TASK_STEPS / cores), 1)


def repartition_sequences(
    sequences: DataFrame, columns: Sequence[str], num_passes: int = 1
) -> DataFrame:
    """Repartition stored sequences by estimated cost, then sort each partition by length and pad the sequences.

    The cumulative cost of the length buckets is split into equal ranges, one per partition. A large bucket spans
    many partitions, while a small one stays together and fills its batches. A higher `num_passes` over each sequence
    gives smaller partitions. Sorting by `sequence_length` lets the sequences in a batch share their padding.
    """
    bucket_counts = dict(sorted(sequences.groupBy("padded_length").count().collect()))
    cumulative_cost = np.cumsum(
        [
            0,
            *(
                length * (count + BATCH_OVERHEAD)
                for length, count in bucket_counts.items()
            ),
        ]
    )
    num_partitions = compute_task_count(
        sequences.sparkSession, num_passes * cumulative_cost[-1]
    )
    boundaries = (
        cumulative_cost / max(cumulative_cost[-1], 1) * num_partitions
    ).tolist()
    bucket = array_position(
        lit(list(bucket_counts)).cast("array<long>"), col("padded_length")
    ).cast("int")
    start = lookup(boundaries, "double", bucket - 1)
    end = lookup(boundaries, "double", bucket)
    partition_id = start + (end - start) * shiftrightunsigned(xxhash64(KEY), 32) / 2**32

    length_cols = [
        name
        for name in ("padded_length", "sequence_length")
        if name in sequences.columns
    ]
    pruned_df = sequences.select(
        *dict.fromkeys([KEY, *columns, *length_cols, *get_code_columns(sequences)])
    )
    return with_padding(
        pruned_df.repartitionById(
            num_partitions, partition_id.cast("int")
        ).sortWithinPartitions(*length_cols, KEY)
    )
