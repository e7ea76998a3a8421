"""Jobs that use the history store, a transaction log hash-partitioned by application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from txscore.layout import KEY, TREE_MEMBERS
from txscore.operators.features import build_application_features
from txscore.operators.reshape import join_on_keys
from txscore.operators.sequences import padded_sequences, get_sequence_store
from txscore.operators.skew import HotKeys
from txscore.plans.end_to_end import score_applications
from txscore.runtime import run_concurrently, resolve_output_dir
from txscore.sources.deliveries import pending_deliveries
from txscore.sources.history_store import DEFAULT_PARTS, PART, HistoryStore
from txscore.sources.release import Release, get_input_list_names
from txscore.sources.tables import read_table
from txscore.sources.versions import Table

SUMMARY_FEATURES = ("amnt_mean", "amnt_median", "mcc_most_pop")
# Sequence checksum: the sum of all codes, each weighted by its 1-based time step.
SEQUENCE_CHECKSUM_SQL = """aggregate(
    flatten(transform(sequences, codes -> transform(codes, (code, step) -> code * (step + 1)))),
    0L, (total, term) -> total + term) AS sequence_check"""


def history_store_build(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    parts: int = DEFAULT_PARTS,
) -> DataFrame:
    """Partition the log by application once, then build model features and sequences from it without a shuffle.

    Writes `histories`, `features` and `sequences` under `output` and returns one summary row per application.
    """
    output = resolve_output_dir(spark, output, "history-store")
    store = HistoryStore(spark, f"{output}/histories").replace(
        read_table(spark, data, "card_transactions"), parts
    )
    applications = read_table(spark, data, "applications")
    features, sequences = write_model_inputs(
        store, applications, Release(spark, data), output
    )
    row_counts = store.per_history(
        lambda df, _: df.groupBy(KEY, PART).agg(count("*").alias("row_count"))
    )
    summaries = row_counts.join(features, KEY).join(
        sequences.selectExpr(KEY, SEQUENCE_CHECKSUM_SQL), KEY
    )
    return summaries.select(
        KEY, PART, "product", "row_count", *SUMMARY_FEATURES, "sequence_check"
    )


def history_store_refresh(
    spark: SparkSession, data: str, output: str | None = None, parts: int | None = None
) -> DataFrame:
    """Ingest new and late-arriving files into `output/histories` and summarise each application's full history.

    The first run loads the earlier files and treats the last chunk as new; later runs process any new files.
    """
    store = HistoryStore(
        spark, f"{resolve_output_dir(spark, output, 'history-refresh')}/histories"
    )
    for delivery in pending_deliveries(
        read_table(spark, data, "card_transactions"), store
    ):
        store.refresh(delivery.rows, parts)

    def build_summaries(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        history_stats = df.groupBy(KEY).agg(
            count("*").alias("row_count"), F.max("file_no").alias("last_file_no")
        )
        return join_on_keys(
            [
                history_stats,
                build_application_features(df, SUMMARY_FEATURES, hot=hot_keys),
            ],
            [KEY],
        )

    return store.per_history(build_summaries)


def history_store_scores(
    spark: SparkSession, data: str, output: str | None = None, parts: int | None = None
) -> DataFrame:
    """Ingest any new files into the store at `output/histories`, then run the full scoring pipeline from it."""
    output = resolve_output_dir(spark, output, "history-scores")
    store = HistoryStore(spark, f"{output}/histories").refresh(
        read_table(spark, data, "card_transactions"), parts
    )
    return score_applications(
        spark, data, data, f"{output}/scores", histories=store.path
    )


def write_model_inputs(
    store: HistoryStore, applications: DataFrame, release: Release, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write the release's tree model features and the padded sequences for every history, then read both back.

    Both outputs include the application's `product`, or null if it has none.
    """
    spark = store.spark
    products = applications.select(KEY, "product")
    tree_inputs = (
        name
        for tree in TREE_MEMBERS
        for name in release.column_list(get_input_list_names(tree.model)[0])
    )
    feature_names = [
        name
        for name in dict.fromkeys([*tree_inputs, *SUMMARY_FEATURES])
        if name != "product"
    ]

    def build_features(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return build_application_features(
            df, feature_names, release.cardinalities, products, "left", hot_keys
        )

    def build_sequences(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return padded_sequences(df, release, hot=hot_keys).join(products, KEY, "left")

    targets = {
        build_features: Table(spark, f"{output}/features"),
        build_sequences: get_sequence_store(spark, f"{output}/sequences"),
    }
    return tuple(
        run_concurrently(
            spark,
            lambda builder: targets[builder].replace(store.per_history(builder)).read(),
            targets,
        )
    )
