"""Document-level quality signals and a quality filter, using only built-in DataFrame functions.

Every signal is computed within the document's own row, so words and lines are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    col,
    collect_list,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from txscore.llm.corpus import salted_left_join, let, select_texts
from txscore.llm.risk_control import Rule, calibrate_cutoffs
from txscore.llm.scratch import materialize
from txscore.runtime import fits_broadcast

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)"),
    Rule("capitals", "try_divide(n_capitals, word_chars)"),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)"),
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column | None = None,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.1,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each document's `doc_id`, `stratum`, `text_signals` counts, `base_failed`, `failed_rules` and `kept`.

    A text fails the base checks if it has fewer than `MIN_WORDS` words, including null and empty texts, or if more
    than `MAX_REPEAT_PERCENT` of its words are in repeated windows. The rest are filtered by `rules`, with cutoffs
    calibrated per stratum on the documents that `labels` (`doc_id`, `quality`) marks as good (1) or bad (0). With
    probability `confidence`, simultaneously across all strata, the rules together reject at most
    `max_false_rejection` of the good texts that pass the base checks. Where there are too few labels to certify
    this, the rules reject nothing.

    Null is treated as its own stratum. Duplicate texts count as one example, which is good if any copy is labeled good.
    """
    stratum = (
        (lit("all") if stratum is None else stratum).cast("string").alias("stratum")
    )
    texts = select_texts(docs, stratum)
    raw_signals = texts.select(
        "doc_id",
        "stratum",
        xxhash64("text").alias("text_hash"),
        inline(text_signals("text")),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    signals = materialize(
        raw_signals.withColumn(
            "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
        )
    )

    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("quality")
    ).filter(col("quality").isin(0, 1))
    examples = signals.filter(~col("base_failed")).join(valid_labels, "doc_id")
    holdout = examples.groupBy(*signals.drop("doc_id").columns).agg(
        (F.max("quality") == 1).alias("good")
    )
    calibrated = calibrate_cutoffs(holdout, rules, max_false_rejection, confidence)
    cutoff_by_rule = map_from_entries(collect_list(struct("rule", "cutoff")))
    cutoffs = materialize(
        calibrated.groupBy("stratum").agg(cutoff_by_rule.alias("cutoffs"))
    )

    evaluated = salted_left_join(
        signals, cutoffs, ["stratum"], spread_by="doc_id", small=fits_broadcast(cutoffs)
    )
    rule_failures = (
        when(rule.value() > col("cutoffs")[rule.name], lit(rule.name)) for rule in rules
    )
    evaluated = evaluated.withColumn(
        "failed_rules", array_compact(array(*rule_failures))
    ).drop("cutoffs", "text_hash")
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def text_signals(text_col: str) -> Column:
    """Compute quality counts for the non-null column `text_col`, as a single-struct array for use with `inline`.

    Words are split on ASCII whitespace.

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols` and `n_capitals`: characters matching `SYMBOL_PATTERN`, and uppercase letters;
    - `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line;
    - `n_repeat_words`: words in a repeated window of `WINDOW_WORDS` words, including its first occurrence.
    """

    def compute_signals(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        signals = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text_col, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_capitals": regexp_count(text_col, lit(r"\p{Lu}")),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    words = regexp_extract_all(text_col, lit(WORD_PATTERN), 0)
    lines = F.filter(
        split(text_col, "\n"), lambda line: btrim(line, lit(" \t\x0b\x0c\r")) != ""
    )
    return transform(
        array(struct(words.alias("words"), lines.alias("lines"))), compute_signals
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting the windows makes duplicates adjacent. A hash-based distinct check skips the sort when there are none.
    """
    num_windows = size(words) - (WINDOW_WORDS - 1)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_words, next_words = (
                get(sorted_windows, i + offset)["words"] for offset in (-1, 1)
            )
            return window["words"].eqNullSafe(prev_words) | window["words"].eqNullSafe(
                next_words
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(WINDOW_WORDS), get(starts, i + 1) - start),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(windows: Column) -> Column:
        indexed_windows = transform(
            windows, lambda window, i: struct(window.alias("words"), i.alias("start"))
        )
        covered_count = let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        )
        return when(
            size(array_distinct(windows)) < num_windows, covered_count
        ).otherwise(0)

    windows = transform(
        sequence(lit(1), num_windows),
        lambda start: concat_ws(" ", F.slice(words, start, WINDOW_WORDS)),
    )
    return when(num_windows > 1, let(windows, count_repeated_words)).otherwise(0)
