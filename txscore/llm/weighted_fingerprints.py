"""Weighted MinHash fingerprints using improved consistent weighted sampling (Ioffe, 2010) in pure Spark expressions.

For each sample, a term's hash seeds r and c from Gamma(2, 1) and an offset b from Uniform(0, 1). With
t = floor(ln(weight) / r + b), the term's hash value is c / exp(r (t - b + 1)), and the term with the minimum value is
selected. Two weighted sets select the same (term, t) pair with probability equal to their generalised Jaccard
similarity: the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.

Terms are counted within each row and hash values are aggregated map-side, so only the signatures are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from txscore.functions.sql import quoted
from txscore.llm.corpus import select_texts

DEFAULT_NUM_SAMPLES = 64
HEX_DIGITS = 8
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The minimum hash value times the total weight is exponentially distributed. Exceeding this threshold is less likely
# than a collision in the fingerprint digits, so values that are guaranteed to exceed it need not be computed.
PRUNING_THRESHOLD = 24


def fingerprint_documents(
    docs: DataFrame, num_samples: int = DEFAULT_NUM_SAMPLES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the narrow passthrough columns in `keep`, and a `fingerprint` for `estimate_jaccard_similarity`.

    Terms are case-sensitive words split on ASCII whitespace and weighted by term frequency, so identical texts have
    identical fingerprints in any table. Texts are never truncated. Null, empty and blank texts share one fingerprint,
    which is not similar to any other. Rows are deduplicated on id, text and the `keep` columns.
    """
    passthrough_cols = [
        col(quoted(name)).alias(f"_kept_{i}") for i, name in enumerate(keep)
    ]
    keys = ["doc_id", "_text", *(f"_kept_{i}" for i in range(len(keep)))]
    word_hashes = sort_array(
        transform(
            regexp_extract_all("text", lit(WORD_PATTERN), 0),
            lambda word: xxhash64(word),
        )
    )
    tokenized = select_texts(docs, *passthrough_cols).withColumns(
        {"_text": xxhash64("text"), "_words": word_hashes}
    )
    # Sorting makes equal words adjacent, so a term's frequency is the difference between consecutive run boundaries.
    run_ends_sql = "filter(sequence(0, size(_words)), n -> NOT get(_words, n - 1) <=> get(_words, n)) AS _ends"
    runs_sql = "arrays_zip(array_distinct(_words), _ends, slice(_ends, 2, size(_ends)))"
    terms = (
        tokenized.selectExpr(*keys, "_words", "size(_words) AS total", run_ends_sql)
        .selectExpr(*keys, "total", f"inline_outer({runs_sql}) AS (term, _start, _end)")
        .withColumn("weight", col("_end") - col("_start"))
    )
    restored_cols = (col(f"_kept_{i}").alias(name) for i, name in enumerate(keep))
    return compute_weighted_minhash(terms, keys, num_samples, total="total").select(
        "doc_id", *restored_cols, "fingerprint"
    )


def compute_weighted_minhash(
    terms: DataFrame,
    keys: Sequence[str],
    num_samples: int = DEFAULT_NUM_SAMPLES,
    total: str | None = None,
) -> DataFrame:
    """Compute a `fingerprint` per weighted set from rows of `keys`, a `term` of any type and a numeric `weight`.

    Terms without a finite, positive weight are ignored, and duplicate terms use their maximum weight.
    `total` optionally names a column with the set's total weight, or a lower bound on it, to skip most logarithms.
    """
    if num_samples < 1:
        raise ValueError(f"a fingerprint needs at least one sample, got {num_samples}")
    weight_sql = (
        "IF(weight > 0 AND weight < double('inf'), double(weight), NULL) AS _weight"
    )
    limit_sql = f"nvl(try_divide({PRUNING_THRESHOLD}, {quoted(total) if total else 0}), double('inf')) AS _limit"
    grouped = terms.selectExpr(
        *map(quoted, keys), "xxhash64(term) AS _term", weight_sql, limit_sql
    ).groupBy(*map(quoted, keys))
    minhashes = grouped.agg(
        *(
            expr(f"min({_minhash_value_sql(sample)}) AS _ticket_{sample}")
            for sample in range(num_samples)
        )
    )
    # Each value depends only on the term and t, so hashing it identifies the (term, t) pair.
    minhash_cols_sql = ", ".join(f"_ticket_{sample}" for sample in range(num_samples))
    digits_sql = f"transform(array({minhash_cols_sql}), ticket -> right(hex(xxhash64(ticket) | {-(2**63)}L), {HEX_DIGITS}))"
    return minhashes.selectExpr(
        *map(quoted, keys), f"lower(array_join({digits_sql}, '')) AS fingerprint"
    )


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two equal-length fingerprints, or null if either is null.

    This is an unbiased estimator of the generalised Jaccard similarity J, with variance J (1 - J) / num_samples.
    """
    left_samples, right_samples = (
        regexp_extract_all(fingerprint, lit(f".{{{HEX_DIGITS}}}"), 0)
        for fingerprint in (left, right)
    )
    matches = zip_with(left_samples, right_samples, lambda x, y: x == y)
    return (
        array_size(F.filter(matches, lambda is_match: is_match))
        * HEX_DIGITS
        / length(left)
    )


def _minhash_value_sql(sample_index: int) -> str:
    """Build SQL for the hash value of `_term` at `_weight`, which is null if its lower bound exceeds `_limit`.

    Given uniform u1 to u4, let c = -ln(u3 u4) and r = -ln(u1 u2). The fraction of r contributed by u2 is uniform and
    independent of r, so it serves as b, and the value is c u1 (u1 u2)^t. Usually t is 0, which needs only one hash.
    """
    first_hash, second_hash = (
        f"xxhash64(_term ^ {2 * sample_index + offset}L)" for offset in (0, 1)
    )
    u1, u2, u3, u4 = (
        f"(((shiftrightunsigned({hash_sql}, {shift}) & {2**bits - 1}L) + 0.5D) * {2.0**-bits}D)"
        for hash_sql, shift, bits in (
            (first_hash, 32, 32),
            (second_hash, 32, 32),
            (first_hash, 16, 16),
            (first_hash, 0, 16),
        )
    )
    t = f"floor(ln({u2} / _weight) / ln({u1} * {u2}))"
    t_is_zero = f"{u1} * _weight < 1 AND (_weight >= 1 OR {u2} <= _weight)"
    lower_bound = f"(1 - {u3} * {u4}) * {u1} * IF({t_is_zero}, 1D, {u2} / _weight)"
    hash_value = (
        f"-ln({u3} * {u4}) * {u1} * IF({t_is_zero}, 1D, power({u1} * {u2}, {t}))"
    )
    return f"IF({lower_bound} <= _limit, {hash_value}, NULL)"
