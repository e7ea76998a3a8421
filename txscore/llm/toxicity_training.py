"""Train the toxicity model on a bounded sample of labelled documents.

The CRF is trained on word-level labels, taken from annotated spans where available. If only the document is
labelled, weak labels are derived: a word in a toxic document is labelled toxic if the word, or one of its prefixes,
is significantly over-represented in toxic documents. All words in clean documents are labelled clean.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, xxhash64

from txscore.llm import crf
from txscore.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    mix64,
    split_batches,
    run_start_mask,
)
from txscore.llm.corpus import select_texts
from txscore.llm.scratch import Scratch
from txscore.llm.toxicity import (
    FEATURE_BITS,
    ToxicityModel,
    calibration_features,
    sigmoid,
    word_features,
    max_window_toxicity,
)
from txscore.llm.words import WordTokenizer, TokenizedTexts
from txscore.sources.tables import create_constant_table

MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 16 * 2**20
# Minimum fraction of a marker's occurrences that are in toxic documents, and minimum number of such documents.
MARKER_PURITY = 0.7
MIN_MARKER_DOCUMENTS = 2
MARKER_SEARCH_ROUNDS = 3
SEQUENCE_WORDS = 16
FOLDS = 3
CALIBRATION_RIDGE = 0.1
SCORING_BATCH_WORDS = 2**17


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans_col: str | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    epochs: int = 1,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`). Other label values are ignored.

    `spans_col` optionally names a nullable column of `labels` holding annotated spans in the `score_toxicity` format.
    The sample is the first `max_examples` labelled documents in hash order, limited to those that fit in `max_bytes`.
    Documents are not truncated, and each is trained on at least `epochs` times. For duplicate ids, the toxic label
    takes precedence and the lexicographically smallest text is used. The model is independent of partitioning.
    If there are no toxic examples, all scores are near 0.
    """
    sample = _Sample.of(
        _sample_examples(docs, labels, spans_col, max_examples, max_bytes)
    )
    if not sample.toxic.any():
        clean_weights = np.full(2**FEATURE_BITS, -crf.MAX_SCORE, np.float32)
        return ToxicityModel(
            clean_weights, np.zeros((2, 2)), np.array([-crf.MAX_SCORE, 0])
        )

    # Calibrate on out-of-fold counts, which are representative of unseen texts.
    folds = np.arange(len(sample.toxic)) % FOLDS
    oof_counts = np.zeros(len(sample.toxic))
    for fold in range(FOLDS):
        crf_params = sample.part(folds != fold).fit_field(epochs)
        oof_counts[folds == fold] = sample.part(folds == fold).expected_counts(
            *crf_params
        )
    return ToxicityModel(
        *sample.fit_field(epochs),
        _fit_calibration(calibration_features(oof_counts), sample.toxic),
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    spans_col: str | None,
    max_examples: int,
    max_bytes: int,
) -> pa.Table:
    """Collect the sample's `text`, `toxic` and `spans`. Sampling uses only ids, so unsampled texts are not shuffled."""
    texts = select_texts(docs)
    toxic = col("toxic").cast("int")
    spans = (col(spans_col) if spans_col else lit(None)).cast(
        "array<struct<start: long, end: long>>"
    )
    label = F.max(struct((toxic == 1).alias("toxic"), spans.alias("spans"))).alias(
        "label"
    )
    valid_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(label)
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    with Scratch(docs.sparkSession) as scratch:
        examples = (
            texts.join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )
        examples = scratch.store(
            examples.select(xxhash64("doc_id").alias("draw"), "text", "label.*")
        )
        selected_keys = []
        for id_hash, num_bytes in sorted(
            examples.select("draw", octet_length("text")).collect()
        ):
            if num_bytes <= max_bytes:
                selected_keys.append((id_hash,))
                max_bytes -= num_bytes
        selected_df = create_constant_table(
            docs.sparkSession, selected_keys, "draw long"
        )
        return examples.join(broadcast(selected_df), "draw").toArrow().sort_by("draw")


@dataclass(frozen=True)
class _Sample:
    """Labelled texts. `words` indexes the columns of `features`; `marked` flags in-span words of `annotated` texts."""

    toxic: np.ndarray
    annotated: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    marked: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, examples: pa.Table) -> "_Sample":
        """Tokenize the examples and drop near-duplicates, whose rare words would otherwise appear significant."""
        tokenizer, signatures, lengths = WordTokenizer(), [], []
        word_ids = [np.zeros(0, np.int32)]
        span_masks = [np.zeros(0, bool)]
        features = [word_features(tokenizer.read([]))]
        for batch in split_batches(examples.to_batches()):
            words = tokenizer.read(batch["text"].to_pylist())
            _, first_indices, inverse = np.unique(
                words.hashes(), return_index=True, return_inverse=True
            )
            word_ids.append(
                inverse.astype(np.int32) + sum(chunk.shape[1] for chunk in features)
            )
            features.append(word_features(words)[:, first_indices])
            span_masks.append(_span_mask(words, batch["spans"].to_pylist()))
            lengths += np.diff(words.bounds).tolist()
            signatures += map(
                _minhash_signature, np.split(words.hashes(), words.bounds[1:-1])
            )
        toxic = np.array(examples["toxic"].to_pylist(), bool)
        annotated = np.array(
            [bool(spans) for spans in examples["spans"].to_pylist()], bool
        )
        full_sample = cls(
            toxic,
            annotated,
            np.array(lengths, np.int64),
            *map(np.hstack, (word_ids, span_masks, features)),
        )
        index_by_key = {
            key: text_index for text_index, key in enumerate(zip(signatures, toxic))
        }
        return full_sample.part(
            np.isin(np.arange(len(toxic)), list(index_by_key.values()))
        )

    def part(self, text_mask: np.ndarray) -> "_Sample":
        """Return the subset of texts selected by a boolean mask."""
        word_mask = np.repeat(text_mask, self.lengths)
        per_text = (
            self.toxic[text_mask],
            self.annotated[text_mask],
            self.lengths[text_mask],
        )
        return _Sample(
            *per_text, self.words[word_mask], self.marked[word_mask], self.features
        )

    def fit_field(self, epochs: int) -> tuple[np.ndarray, np.ndarray]:
        """Derive word labels and fit the CRF weights and transitions on short word sequences."""
        text_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        tags = (
            np.where(
                self.annotated[text_indices], self.marked, self._markers(text_indices)
            )
            & self.toxic[text_indices]
        )
        sequence_starts = run_start_mask(text_indices)
        sequence_starts[::SEQUENCE_WORDS] = True
        weights, transitions = crf.fit(
            self.features, self.words, tags, sequence_starts, 2**FEATURE_BITS, epochs
        )
        return weights.astype(np.float32), transitions

    def expected_counts(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Return each text's maximum expected toxic word count per window under the given CRF parameters."""
        counts = np.zeros(len(self.lengths))
        offsets = lengths_to_offsets(self.lengths)
        for batch in bounded_slices(self.lengths, SCORING_BATCH_WORDS):
            text_indices = np.repeat(
                np.arange(batch.start, batch.stop), self.lengths[batch]
            )
            scores = weights[
                self.features[:, self.words[offsets[batch.start] : offsets[batch.stop]]]
            ].sum(axis=0)
            counts += max_window_toxicity(
                crf.compute_marginals(
                    scores, transitions, run_start_mask(text_indices)
                ),
                text_indices,
                len(counts),
            )
        return counts

    def _markers(self, text_indices: np.ndarray) -> np.ndarray:
        """Return a mask of marker words, which indicate toxic texts. Words count once per text to discount repetition.

        Each round excludes the toxic texts that already contain a marker. This lets rarer kinds of abuse, such as
        abuse in an under-represented language, reach significance among the remaining texts.
        """
        _, word_indices = np.unique(
            text_indices << FEATURE_BITS | self.features[1, self.words],
            return_index=True,
        )
        is_marker = np.zeros(len(text_indices), bool)
        for _ in range(MARKER_SEARCH_ROUNDS):
            is_significant = self._significant(text_indices, word_indices)
            if not is_significant.any():
                break
            is_marker |= is_significant
            is_covered = self.toxic & (
                np.bincount(text_indices[is_marker], minlength=len(self.toxic)) > 0
            )
            word_indices = word_indices[~is_covered[text_indices[word_indices]]]
        return is_marker

    def _significant(
        self, text_indices: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return a mask of words with a feature significantly associated with toxic texts among `word_indices`.

        Uses a likelihood-ratio test with a multiple-testing correction for the number of features.
        """
        toxic_indices = word_indices[self.toxic[text_indices[word_indices]]]
        base_rate = (len(toxic_indices) + 1) / (len(word_indices) + 2)
        is_significant = np.zeros(len(text_indices), bool)
        for feature_ids in (template[self.words] for template in self.features[1:]):
            total_counts, toxic_counts = (
                np.bincount(feature_ids[indices], minlength=2**FEATURE_BITS)
                for indices in (word_indices, toxic_indices)
            )
            pairs = np.sort(
                text_indices[toxic_indices] << FEATURE_BITS | feature_ids[toxic_indices]
            )
            doc_freq = np.bincount(
                pairs[run_start_mask(pairs)] % 2**FEATURE_BITS,
                minlength=2**FEATURE_BITS,
            )
            candidates = np.flatnonzero(doc_freq >= MIN_MARKER_DOCUMENTS)
            toxic_counts, clean_counts = (
                toxic_counts[candidates],
                total_counts[candidates] - toxic_counts[candidates],
            )
            purity = np.minimum(toxic_counts / (toxic_counts + clean_counts), 1 - 1e-9)
            log_likelihood_ratio = toxic_counts * np.log(
                purity / base_rate
            ) + clean_counts * np.log((1 - purity) / (1 - base_rate))
            is_pure = purity >= base_rate + MARKER_PURITY * (1 - base_rate)
            is_significant |= np.isin(
                feature_ids,
                candidates[
                    is_pure & (log_likelihood_ratio >= np.log(len(candidates) + 1) + 1)
                ],
            )
        return is_significant


def _minhash_signature(hashes: np.ndarray) -> bytes:
    """Return the two smallest word trigram hashes of a text, which near-duplicates are likely to share."""
    trigrams = mix64(mix64(mix64(hashes) + np.roll(hashes, 1)) + np.roll(hashes, 2))
    return np.sort(trigrams)[:2].tobytes()


def _span_mask(words: TokenizedTexts, spans: list) -> np.ndarray:
    in_span = np.zeros(len(words), bool)
    for text_index, text_spans in enumerate(spans):
        word_indices = np.arange(words.bounds[text_index], words.bounds[text_index + 1])
        starts, ends = words.offsets(word_indices, word_indices)
        for span in filter(None, text_spans or ()):
            if None not in span.values():
                in_span[word_indices] |= (starts < span["end"]) & (ends > span["start"])
    return in_span


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression with damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + CALIBRATION_RIDGE * coefficients
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + CALIBRATION_RIDGE * np.eye(len(coefficients))
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return coefficients
