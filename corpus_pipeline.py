"""Pipeline that turns raw documents into training shards.

Toxic documents, near-duplicates and benchmark leaks are removed, in that order; the rest is mixed by source and
sharded. Each stage takes a SparkSession, the output of the previous stage, and the data directory.

Null text is treated as empty, and a null source as a separate source. Deduplication keeps one row from each set of
duplicates, and one of all the texts that contain no words. Rows with a null `doc_id` are filtered only for toxicity
and are not assigned to a shard. Extra columns are passed through, but the last stage overwrites `shard` and `slot`.
Empty input produces empty output.

No stage truncates text, however long it is. A single toxic or leaked passage removes the whole document, and a text
larger than the target shard size gets its own shard. Ties are broken by value, never by row order: a score equal to
the toxicity threshold is rejected, each near-duplicate group keeps the row with the smallest id and then text, and
identical rows get independently sampled copy counts and shuffle positions during mixing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from txscore.llm.corpus import read_corpus_table
from txscore.llm.decontamination import drop_contaminated
from txscore.llm.mixing import mix_sources
from txscore.llm.queries import SHARDS, training_labels
from txscore.llm.scratch import run_stages
from txscore.llm.sharding import shard_documents, write_shards
from txscore.llm.simhash import drop_near_duplicates
from txscore.llm.toxicity import drop_toxic
from txscore.llm.toxicity_training import fit_toxicity
from txscore.runtime import build_session, resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the labelled documents and drop the documents it classifies as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, linked at Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size."""
    return mix_sources(docs, numbered=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, balancing shards by bytes and assigning identical texts to the same shard."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table, checkpointing each stage's output as Parquet.

    Only the latest checkpoint is kept, in `work` if given or else in a new directory. Rerunning with the same `work`
    resumes an interrupted run after its last completed stage.
    """
    stages = {
        name: lambda docs, stage=stage: stage(spark, docs, sf_dir)
        for name, stage in STAGES
    }
    documents = read_corpus_table(spark, sf_dir, "documents")
    return run_stages(
        documents, stages, resolve_output_dir(spark, work, "corpus-stages")
    )


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and shard a text corpus."
    )
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--work",
        help="shared folder for the latest stage's result; name it again to resume",
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.data, args.work), args.output)


if __name__ == "__main__":
    main()
