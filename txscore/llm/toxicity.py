"""Toxicity scoring and toxic span detection with a word-level linear-chain conditional random field (CRF).

The forward-backward algorithm computes each word's marginal probability of being toxic. Consecutive high-probability
words form the toxic spans. The marginals sum to the expected number of toxic words, and the document score is a
logistic calibration of the maximum of that sum over a sliding window, so clean text cannot dilute a toxic passage.
Scoring is a single scan with a fixed-size broadcast model and no shuffle. See `toxicity_training` for model fitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from txscore.llm import crf
from txscore.llm.batches import (
    GOLDEN_RATIO_64,
    merge_intervals,
    split_batches,
    run_start_mask,
)
from txscore.llm.corpus import text_or_empty, select_texts
from txscore.llm.words import WordTokenizer, TokenizedTexts
from txscore.sources.tables import create_constant_table

THRESHOLD = 0.7
SPAN_THRESHOLD = 0.5
# Ignore probabilities below this value, which would otherwise accumulate in very long texts.
NOISE_FLOOR = 0.02
WINDOW_WORDS = 64
FEATURE_BITS = 20
# Features are the whole word and its prefixes of these lengths, which help generalise to other forms of the word.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
MODEL_SCHEMA = "weights array<float>, transitions array<double>, curve array<double>"
SCORE_SCHEMA = "doc_id long, score double, toxic_words double, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """CRF hashed feature `weights` and `transitions`, plus the document-level calibration coefficients (`curve`)."""

    weights: np.ndarray
    transitions: np.ndarray
    curve: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row to `path`, which must not already exist."""
        row = self.weights, self.transitions.ravel(), self.curve
        create_constant_table(spark, [row], MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        columns = spark.read.schema(MODEL_SCHEMA).parquet(path).toArrow().columns
        weights, transitions, curve = (
            column[0].values.to_numpy() for column in columns
        )
        return cls(weights, transitions.reshape(2, 2), curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, the expected number of `toxic_words` and `spans` for each document.

    Spans are code point ranges [`start`, `end`). Only the text is scored, and a text with no words scores 0.
    """
    broadcast_model = _broadcast_model(docs, model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, *columns in _score_batches(broadcast_model, batches):
            yield pa.record_batch(
                [batch["doc_id"], *columns],
                names=["doc_id", "score", "toxic_words", "spans"],
            )

    return select_texts(docs).mapInArrow(score_partition, SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` whose text scores below `threshold`. Requires no document id and no shuffle."""
    broadcast_model = _broadcast_model(docs, model)

    def score_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, scores, *_ in _score_batches(
            broadcast_model, (pa.record_batch({"text": chunk}) for chunk in texts)
        ):
            yield pa.array(scores)

    return docs.filter(arrow_udf(score_texts, "double")(text_or_empty()) < threshold)


def word_features(words: TokenizedTexts) -> np.ndarray:
    """Return hashed feature indices with shape [template, word]. The templates are a bias, the word and its prefixes."""
    features = np.zeros((2 + len(PREFIX_LENGTHS), len(words)), np.int32)
    for template, prefix in enumerate((None, *PREFIX_LENGTHS), start=1):
        features[template] = (
            words.hashes(prefix) + np.uint64(template)
        ) * GOLDEN_RATIO_64 >> np.uint64(64 - FEATURE_BITS)
    return features


def word_marginals(
    words: TokenizedTexts, weights: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each word's marginal probability of being toxic, treating each text as one CRF sequence."""
    return crf.compute_marginals(
        weights[word_features(words)].sum(axis=0),
        transitions,
        run_start_mask(words.owners),
    )


def toxic_word_counts(
    probs: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the expected number of toxic words in each text."""
    return np.bincount(text_indices, probs * (probs >= NOISE_FLOOR), num_texts).astype(
        np.float64
    )


def max_window_toxicity(
    probs: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's maximum expected toxic word count over a sliding window of `WINDOW_WORDS` words."""
    indices = np.flatnonzero(probs >= NOISE_FLOOR)
    # Pad the positions between texts so that no window crosses a text boundary.
    positions = indices + WINDOW_WORDS * text_indices[indices]
    prefix_sums = np.append(0, np.cumsum(probs[indices]))
    maxima = np.zeros(num_texts)
    np.maximum.at(
        maxima,
        text_indices[indices],
        prefix_sums[1:]
        - prefix_sums[np.searchsorted(positions, positions - WINDOW_WORDS + 1)],
    )
    return maxima


def calibration_features(expected_counts: np.ndarray) -> np.ndarray:
    """Build the calibration design matrix (intercept, log count) from each text's maximum window toxicity."""
    return np.column_stack(
        [np.ones(len(expected_counts)), np.log(expected_counts + 0.1)]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _broadcast_model(docs: DataFrame, model: ToxicityModel) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.transitions, model.curve)
    )


def _score_batches(
    broadcast_model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Split the input into small batches and yield each with its scores, expected toxic word counts and spans."""
    (weights, transitions, curve), tokenizer = broadcast_model.value, WordTokenizer()
    for batch in split_batches(batches):
        words = tokenizer.read(batch["text"].to_pylist())
        probs = word_marginals(words, weights, transitions)
        lengths = np.diff(words.bounds)
        scores = sigmoid(
            calibration_features(max_window_toxicity(probs, words.owners, len(batch)))
            @ curve
        ) * (lengths > 0)
        yield batch, scores, toxic_word_counts(
            probs, words.owners, len(batch)
        ), _extract_spans(words, probs)


def _extract_spans(words: TokenizedTexts, probs: np.ndarray) -> pa.ListArray:
    toxic_indices = np.flatnonzero(probs >= SPAN_THRESHOLD)
    _, starts, ends = merge_intervals(
        words.owners[toxic_indices], toxic_indices, toxic_indices + 1
    )
    spans = pa.StructArray.from_arrays(
        words.offsets(starts, ends - 1), ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.bounds).astype(np.int32), spans
    )
