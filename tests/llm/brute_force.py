"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def simhash(text: str, shingle_words: int = 3) -> int:
    words = WORD_PATTERN.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    num_shingles = max(len(words) - shingle_words + 1, 1) if words else 0
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + shingle_words]), seed=42).intdigest()
        for i in range(num_shingles)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > num_shingles
    )


def connected_components(nodes, is_adjacent) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for root in sorted(nodes):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbours = [
                other
                for other in nodes
                if other not in component_ids and is_adjacent(node, other)
            ]
            component_ids |= dict.fromkeys(neighbours, root)
            frontier += neighbours
    return component_ids


def quality_counts(text: str) -> tuple[int, int, int, int, int]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_spans(
    rows: list[tuple[int, str]], window: int
) -> list[tuple[int, list, bytes]]:
    """Return (doc_id, removed spans, remaining bytes) for each row."""
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(rows):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if first_doc_ids.setdefault(data[i : i + window], doc_id) < doc_id:
                removal_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", bytes(removal_mask))]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sorted(results)


def smith_waterman(left: list, right: list) -> int:
    scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_token in enumerate(left):
        for j, right_token in enumerate(right):
            diagonal = scores[i][j] + (2 if left_token == right_token else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


def periodic_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every periodic run, by trying every period."""
    _, codes = np.unique(np.array(words, object), return_inverse=True)
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        for match in re.finditer(b"\1+", (codes[period:] == codes[:-period]).tobytes()):
            length = len(match[0]) + period
            if length >= max(min_words, 2 * period):
                min_periods.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def bm25_ranking(
    docs: list[tuple], items: list[tuple], top: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    """Return the top (item_id, rank, doc_id, score) rows per item, by scoring every item-document pair."""

    def count_terms(text: str) -> Counter:
        return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()))

    doc_term_freqs = [
        (doc_id, tf) for doc_id, text in docs if (tf := count_terms(text))
    ]
    num_docs = len(doc_term_freqs)
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def score(query_terms: set, tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * num_docs // total_terms
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms & tf.keys()
        )

    ranking = []
    for item_id in sorted({item_id for item_id, _ in items}):
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in count_terms(text)
        }
        top_docs = sorted(
            (-score(query_terms, tf), doc_id) for doc_id, tf in doc_term_freqs
        )[:top]
        ranking += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return ranking


def generalised_jaccard(left: dict, right: dict) -> float:
    pairs = [
        (left.get(term, 0), right.get(term, 0)) for term in left.keys() | right.keys()
    ]
    return sum(map(min, pairs)) / sum(map(max, pairs)) if pairs else 1.0


def path_templates(
    labels: dict[str, bool | None], min_paths: int = 3, min_z: float = 2.58
) -> dict[str, str]:
    """Map each path of one host to its template, traversing the path tree from the root one level at a time."""

    def mask_digits(segment: str) -> str:
        return re.sub("[0-9]+", "{n}", segment)

    def group_by(paths, key) -> dict[str, list]:
        return {
            value: [path for path in paths if key(path) == value]
            for value in set(map(key, paths))
        }

    def z_test_sign(paths: list, branches: list[list]) -> int:
        branch_labels = [labels[path] for path in paths if labels[path] is not None]
        all_labels = [
            labels[path]
            for branch in branches
            for path in branch
            if labels[path] is not None
        ]
        if not 0 < len(branch_labels) < len(all_labels) or len(set(all_labels)) < 2:
            return 0
        pooled_rate = np.mean(all_labels)
        sibling_rate = (sum(all_labels) - sum(branch_labels)) / (
            len(all_labels) - len(branch_labels)
        )
        z = (np.mean(branch_labels) - sibling_rate) / math.sqrt(
            pooled_rate
            * (1 - pooled_rate)
            * (1 / len(branch_labels) + 1 / (len(all_labels) - len(branch_labels)))
        )
        return int(np.sign(z)) * (z * z >= min_z**2 + 2 * math.log(len(branches) - 1))

    def get_common_segment(paths: list, depth: int) -> str:
        segments = {path.split("/")[depth] for path in paths}
        candidates = [
            values
            for values in (segments, set(map(mask_digits, segments)))
            if len(values) == 1
        ]
        return (
            min(candidates[0])
            if candidates and (len(paths) >= min_paths or segments == {""})
            else "*"
        )

    def build_templates(paths: list, prefix: list) -> dict[str, str]:
        terminal_paths = [path for path in paths if path.count("/") < len(prefix)]
        template = "/".join(
            get_common_segment(terminal_paths, depth) if segment is None else segment
            for depth, segment in enumerate(prefix)
        )
        templates = dict.fromkeys(terminal_paths, template)
        keys = {
            path: path.split("/")[len(prefix)]
            for path in paths
            if path not in templates
        }
        for generalise in (mask_digits, lambda _: "*"):
            key_counts = Counter(keys.values())
            keys = {
                path: key if key_counts[key] >= min_paths else generalise(key)
                for path, key in keys.items()
            }
        branches = group_by(keys, keys.get)
        signs = {
            key: z_test_sign(branch, list(branches.values()))
            for key, branch in branches.items()
        }

        def get_merged_key(key: str) -> str | None:
            peers = [
                branch
                for other_key, branch in branches.items()
                if signs[other_key] == signs[key]
            ]
            keep_separate = (
                signs[key]
                and key != "*"
                and (len(peers) == 1 or z_test_sign(branches[key], peers))
            )
            return (
                key
                if keep_separate
                else (
                    ("*", "{worse}", "{cleaner}")[signs[key]]
                    if any(signs.values())
                    else None
                )
            )

        merged_keys = {key: get_merged_key(key) for key in branches}
        for child_key, child_paths in group_by(
            keys, lambda path: merged_keys[keys[path]]
        ).items():
            templates |= build_templates(child_paths, [*prefix, child_key])
        return templates

    return build_templates(list(labels), [])
