"""On-disk token storage: one concatenated id array with Elias-Fano encoded document boundaries.

The array is split at document boundaries into segments, one Parquet row each, under `<path>/segments`:

| Column | Content |
|---|---|
| `segment` | Monotonically increasing segment id |
| `first_id`, `last_id` | Min and max `doc_id`, used for data skipping |
| `doc_ids` | Elias-Fano encoding of each `doc_id` minus `first_id` |
| `boundaries` | Elias-Fano encoding of each document's start offset and the final end offset |
| `n_tokens`, `id_bytes`, `ids` | Token count, bytes per id (2 or 4), and the little-endian ids |

`<path>/index` holds the global `start` offset of each segment. No global offset is stored per document.
Spark writes both tables, so any file system it supports works and task retries leave no partial output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from txscore.llm import elias_fano
from txscore.llm.batches import lengths_to_offsets, split_batches
from txscore.llm.corpus import select_texts
from txscore.llm.elias_fano import EliasFano
from txscore.llm.scratch import LARGE_CELL_PARQUET_OPTIONS, write_table
from txscore.llm.token_encoder import TokenEncoder
from txscore.operators.ordering import with_running_totals
from txscore.runtime import broadcast_if_small

SEGMENT_TEXT_BYTES = 4 * 2**20
SEGMENT_SCHEMA = "first_id long, last_id long, doc_ids binary, boundaries binary, n_tokens long, id_bytes long, ids binary"
FULL_ID_RANGE = (-(2**63), 2**63 - 1)


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes tokenized documents in the directory `path`."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        segment_text_bytes: int = SEGMENT_TEXT_BYTES,
    ) -> "TokenStore":
        """Tokenize `docs`, append `end_id` to each, and write them sorted by `doc_id`. The store must not exist yet.

        No other special tokens are added, so a null or empty text encodes to just `end_id`. Rows that share an id
        are all stored, ordered by text hash. A text longer than `segment_text_bytes` gets its own segment.
        """
        encoder = TokenEncoder(self.spark, tokenizer_file, end_id)
        sort_cols = ["doc_id", "tie"]
        texts = select_texts(docs).withColumn("tie", xxhash64("text"))
        sorted_texts = texts.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        encoded = sorted_texts.mapInArrow(
            partial(_encode_segments, encoder, segment_text_bytes), SEGMENT_SCHEMA
        )
        with_segment_id = encoded.withColumn("segment", monotonically_increasing_id())
        segments = write_table(
            with_segment_id, f"{self.path}/segments", **LARGE_CELL_PARQUET_OPTIONS
        )

        running_totals = with_running_totals(
            segments.select("segment", "n_tokens"), [], "segment", ["n_tokens"]
        )
        write_table(
            running_totals.selectExpr(
                "segment", "n_tokens_through - n_tokens AS start"
            ),
            f"{self.path}/index",
        )
        return self

    def read(
        self, id_range: tuple[int, int] = FULL_ID_RANGE, as_bytes: bool = False
    ) -> DataFrame:
        """Read the documents in the inclusive `id_range` as `doc_id`, `segment`, `offset`, `n_tokens` and `ids`.

        `offset` is relative to the segment. `ids` is an array, or with `as_bytes` a binary value of little-endian
        unsigned 32-bit integers. Reading does not shuffle.
        """
        min_id, max_id = id_range
        segments = self.spark.read.parquet(f"{self.path}/segments")
        matching_segments = segments.filter(
            (col("last_id") >= min_id) & (col("first_id") <= max_id)
        )
        schema = f"doc_id long, segment long, offset long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
        return matching_segments.mapInArrow(
            partial(_decode_segments, id_range, as_bytes), schema
        )

    def with_starts(self, df: DataFrame) -> DataFrame:
        """Replace `segment` and `offset` with `start`, the document's global token offset in the store.

        For a very large store the index join requires a shuffle, so drop `ids` first if it is not needed.
        """
        index = broadcast_if_small(self.spark.read.parquet(f"{self.path}/index"))
        joined = df.drop("start").join(index, "segment")
        return joined.withColumn("start", col("start") + col("offset")).drop(
            "segment", "offset"
        )


def _encode_segments(
    encoder: TokenEncoder, text_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, text_bytes):
        doc_ids = batch["doc_id"].to_numpy()
        token_ids, lengths = encoder.encode(batch["text"])
        segment = {
            "first_id": doc_ids[0],
            "last_id": doc_ids[-1],
            "doc_ids": elias_fano.encode((doc_ids - doc_ids[0]).view(np.uint64)),
            "boundaries": elias_fano.encode(lengths_to_offsets(lengths)),
            "n_tokens": len(token_ids),
            "id_bytes": token_ids.itemsize,
            "ids": token_ids.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([segment])


def _decode_segments(
    id_range: tuple[int, int], as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        encoded_doc_ids = EliasFano.open(segment["doc_ids"])
        doc_ids = (
            encoded_doc_ids.select(np.arange(encoded_doc_ids.count)).view(np.int64)
            + segment["first_id"]
        )
        start = np.searchsorted(doc_ids, id_range[0])
        end = np.searchsorted(doc_ids, id_range[1], side="right")
        if start >= end:
            continue
        bounds = (
            EliasFano.open(segment["boundaries"])
            .select(np.arange(start, end + 1))
            .astype(np.int64)
        )
        token_ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")[
            bounds[0] : bounds[-1]
        ].astype("<i4")
        offsets = (bounds - bounds[0]).astype(np.int32)
        if as_bytes:
            buffers = [
                None,
                pa.py_buffer(offsets * token_ids.itemsize),
                pa.py_buffer(token_ids),
            ]
            ids_column = pa.Array.from_buffers(pa.binary(), end - start, buffers)
        else:
            ids_column = pa.ListArray.from_arrays(offsets, token_ids)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "segment": np.full(end - start, segment["segment"]),
                "offset": bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ids_column,
            }
        )
