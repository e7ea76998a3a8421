"""Text tokenization with the tokenizers library, using a cache to encode each distinct word only once.

A byte-level BPE tokenizer pre-tokenizes text into words with a fixed regex, and no token crosses a word boundary.
A text can therefore be split wherever that regex is guaranteed to split it, and the ids of its pieces concatenated.
With other tokenizers, or when a text contains a special token, the text is encoded whole. The ids are the same
either way.
"""

import json
import os
import re
import string
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from txscore.llm.batches import lengths_to_offsets

# Per-worker cache limits. Uncached pieces are re-encoded when they recur.
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_CHARS = 32
PIECES_PER_CALL = 4096

VISIBLE = 1
LETTER = 2
PUNCTUATION = 4
BLANK = 8
NEWLINE = 16
BYTE_CLASSES = {
    VISIBLE: string.ascii_letters + string.digits + string.punctuation,
    LETTER: string.ascii_letters,
    PUNCTUATION: string.punctuation,
    BLANK: " \n",
    NEWLINE: "\n",
}


class TokenEncoder:
    """A tokenizer loaded from a file on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        if not 0 <= end_id < 2**31:
            raise ValueError("end_id must be a 32-bit integer that is not negative")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        self.end_id = end_id
        self.dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        self._by_word = _splits_by_fixed_pattern(config)
        self._special = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        # Workers reuse their copy of a broadcast variable, so the cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null `texts`, appending `end_id` to each. Return the concatenated ids and the count per text."""
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        split_mask = (
            _safe_split_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        if self._special:
            for i in np.flatnonzero(pc.match_substring_regex(texts, self._special)):
                split_mask[text_offsets[i] : text_offsets[i + 1]] = False
        # Discard any split before a text's last byte, since its lookahead crossed into the next text.
        split_mask[text_offsets - 1] = False
        split_mask[text_offsets] = True
        piece_offsets = np.flatnonzero(split_mask)

        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
        )
        dict_array = pieces.dictionary_encode()
        packed_ids = pa.array(
            self._ids_of(dict_array.dictionary.to_pylist()), pa.large_binary()
        ).take(dict_array.indices)
        token_offsets = (
            lengths_to_offsets(pc.binary_length(packed_ids).to_numpy())[
                np.searchsorted(piece_offsets, text_offsets)
            ]
            // self.dtype.itemsize
        )
        ids = np.frombuffer(packed_ids.buffers()[2], self.dtype, token_offsets[-1])
        return (
            np.insert(ids, token_offsets[1:], self.end_id),
            np.diff(token_offsets) + 1,
        )

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        # Disable tokenizer parallelism because each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, cache = self._shared.value
        piece_ids = list(map(cache.get, pieces))
        type_code = self.dtype.char
        for cache_misses in batched(
            (i for i, ids in enumerate(piece_ids) if ids is None), PIECES_PER_CALL
        ):
            encodings = tokenizer.encode_batch_fast(
                [pieces[i] for i in cache_misses], add_special_tokens=False
            )
            for i, encoding in zip(cache_misses, encodings):
                piece_ids[i] = array(type_code, encoding.ids).tobytes()
                if (
                    len(cache) < MAX_CACHED_PIECES
                    and len(pieces[i]) <= MAX_CACHED_PIECE_CHARS
                ):
                    cache[pieces[i]] = piece_ids[i]
        return piece_ids


def _splits_by_fixed_pattern(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_byte_level
        and config["normalizer"] is None
        and not config["model"].get("dropout")
    )


def _safe_split_mask(data: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)` marking where the byte-level regex is guaranteed to split."""
    class_lookup = np.zeros(256, np.uint8)
    for flag, chars in BYTE_CLASSES.items():
        class_lookup[list(chars.encode())] |= flag
    flags = np.frombuffer(
        b"\0" + data.translate(class_lookup.tobytes()) + b"\0\0", np.uint8
    )
    prev_flags = flags[:-2]
    curr_flags = flags[1:-1]
    next_flags = flags[2:]

    split_mask = np.logical_and(curr_flags & BLANK, (prev_flags | next_flags) & VISIBLE)
    split_mask |= np.logical_and(prev_flags & NEWLINE, curr_flags & VISIBLE)
    split_mask |= np.logical_and(prev_flags & LETTER, curr_flags & PUNCTUATION)
    return split_mask
