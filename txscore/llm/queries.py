"""Predefined corpus jobs. Each takes a Spark session and a data directory and returns a report over a full table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length, sha2, size

from txscore.llm.corpus import read_corpus_table
from txscore.llm.decontamination import contamination_report
from txscore.llm.lexical_search import search
from txscore.llm.mixing import mix_sources
from txscore.llm.quality import evaluate_quality
from txscore.llm.sharding import plan_shards
from txscore.llm.simhash import near_duplicate_groups
from txscore.llm.suffix_dedup import remove_duplicate_substrings
from txscore.llm.token_store import TokenStore
from txscore.llm.toxicity import THRESHOLD, score_toxicity
from txscore.llm.toxicity_training import fit_toxicity
from txscore.runtime import resolve_output_dir

SHARDS = 40
TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest `doc_id` in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as token ids, and return each one's offset and checksum as read back from the files.

    The tokenizer defaults to `TOKENIZER_NAME` in the directory set by the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    store = TokenStore(spark, resolve_output_dir(spark, output_dir, "token-files"))
    store.write(read_corpus_table(spark, data_dir, "documents"), tokenizer_path, END_ID)
    checksums = (
        store.read(as_bytes=True).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return store.with_starts(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs certified for its language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, labels, col("lang")).select(
        "doc_id", *signal_cols, "base_failed", "kept", "failed_rules"
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to `SHARDS` shards balanced by byte size, keeping identical texts in the same shard."""
    return plan_shards(read_corpus_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains an exact or fuzzy match of a benchmark item, and locate the closest one."""
    return contamination_report(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, with a digest of the rest."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, from a model trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one epoch of shuffled documents, with each source's share proportional to the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. One third, selected by a checksum of the id, is held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
