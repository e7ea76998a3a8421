"""Jobs that ingest delivered files into validated tables and keep those tables up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, expr

from txscore.functions.numeric import finite_or_null
from txscore.layout import KEY
from txscore.operators.quality import (
    check_scoring_coverage,
    check_history_integrity,
    with_validation_verdict,
)
from txscore.operators.upserts import (
    TRANSACTION_KEY,
    merge_applications,
    merge_transactions,
)
from txscore.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    unsorted_writes,
)
from txscore.sources.census import ExportInventory
from txscore.sources.deliveries import pending_deliveries
from txscore.sources.lines import (
    ACCEPTED,
    get_accepted_lines,
    parse_application_lines,
    read_lines,
    get_rejected_lines,
)
from txscore.sources.release import Release
from txscore.sources.schemas import SCHEMAS
from txscore.sources.tables import create_constant_table, read_table
from txscore.sources.versions import Table


def transactions_load(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Split raw transactions into accepted and quarantined rows, and return counts per file and verdict.

    Both sets are written in one pass and published together, as the `destination=accepted` and
    `destination=quarantine` partitions of `output/transactions`. Read them with `read_loaded_transactions`.
    """
    output = resolve_output_dir(spark, output, "transactions-load")
    validated = with_validation_verdict(
        read_table(spark, data, "card_transactions"), Release(spark, data).cardinalities
    )
    routed = validated.withColumn(
        "destination", expr("IF(verdict = 'accepted', 'accepted', 'quarantine')")
    )
    table = Table(
        spark, f"{output}/transactions", partition_by=["destination", "verdict"]
    )
    with unsorted_writes(spark):
        written = table.replace(routed).read()
    return written.groupBy("file_no", "verdict").agg(
        count("*").alias("row_count"), count_distinct(KEY).alias("applications")
    )


def read_loaded_transactions(
    spark: SparkSession, output: str
) -> tuple[DataFrame, DataFrame]:
    """Read the output of `transactions_load`: accepted rows unchanged, and quarantined rows with their verdict."""
    df = Table(spark, f"{output}/transactions").read()
    accepted = df.filter("destination = 'accepted'").drop("destination", "verdict")
    return accepted, df.filter("destination = 'quarantine'").drop("destination")


def applications_csv_load(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Parse application CSV lines into a typed table, quarantine invalid lines, and return each line's verdict."""
    return _load_lines(
        read_table(spark, data, "application_lines"),
        resolve_output_dir(spark, output, "applications-load"),
    )


def load_application_folder(
    spark: SparkSession, folder: str, output: str, quotes: bool = False
) -> DataFrame:
    """Load the CSV files under `folder` in path order, with the same processing as `applications_csv_load`."""
    return _load_lines(read_lines(spark, folder, by_time=False), output, quotes)


def load_export(
    spark: SparkSession, folder: str, output: str, leading_fields: int = 0
) -> DataFrame:
    """Load a folder of mixed-schema transaction parts and quoted application CSV files, and return a load report.

    Columns are matched by name, narrower types are widened and extra columns are ignored. A part with a missing column
    or an incompatible type is written in full to `output/quarantine`, as is each invalid record. The remaining rows are
    written to `output/transactions` and `output/applications`, with their `entry_name`.

    The report is computed from these three tables. For each entry it lists `missing_columns`, the `loaded` and
    `quarantined` row counts and, for loaded rows, distinct `applications` and the `total` of finite amounts or products.
    """
    inventory = ExportInventory(spark, folder, SCHEMAS["card_transactions"])
    lines = read_lines(spark, folder, by_time=False)
    entry_lines = lines.select(
        inventory.entry_of(concat_ws("/", "folder", "file_name")),
        "line_id",
        "line_no",
        "line_text",
    )
    parsed = materialize(
        parse_application_lines(entry_lines, quotes=True, leading_fields=leading_fields)
    )
    invalid = parsed.filter(col("verdict") != ACCEPTED).select(
        "entry_name", "verdict", "line_text"
    )
    outputs = [
        (
            Table(spark, f"{output}/transactions", partition_by=["entry_name"]),
            inventory.sound_rows(),
        ),
        (
            Table(spark, f"{output}/applications"),
            get_accepted_lines(parsed).drop("line_no", "line_text", "verdict"),
        ),
        (Table(spark, f"{output}/quarantine"), inventory.refused_rows().union(invalid)),
    ]
    with unsorted_writes(spark):
        written = run_concurrently(
            spark,
            lambda table_and_df: table_and_df[0].replace(table_and_df[1]).read(),
            outputs,
        )
    transactions, applications, quarantine = written

    loaded = transactions.select(
        "entry_name", KEY, finite_or_null("amnt").alias("value")
    )
    loaded = loaded.union(applications.select("entry_name", KEY, "product")).groupBy(
        "entry_name"
    )
    agg_exprs = (
        count("*").alias("loaded"),
        count_distinct(KEY).alias("applications"),
        F.sum("value").alias("total"),
    )
    quarantine_counts = quarantine.groupBy("entry_name").agg(
        count("record").alias("quarantined")
    )
    missing_by_entry = {
        entry.entry_name: entry.missing_columns for entry in inventory.entries
    }
    report = create_constant_table(
        spark,
        missing_by_entry.items(),
        "entry_name string, missing_columns array<string>",
    )
    summary = (
        report.join(loaded.agg(*agg_exprs), "entry_name", "left")
        .join(quarantine_counts, "entry_name", "left")
        .fillna(0)
    )
    return summary.select(
        *report.columns, "loaded", "quarantined", "applications", "total"
    )


def applications_upsert(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert new applications, product changes and late-arriving labels into a stored copy of the applications table."""
    output = resolve_output_dir(spark, output, "applications-upsert")
    table = Table(spark, f"{output}/register", key=[KEY])
    if table.latest() is None:
        table.replace(read_table(spark, data, "applications"))
    parsed = parse_application_lines(read_table(spark, data, "application_lines"))
    Table(spark, f"{output}/quarantine").replace(get_rejected_lines(parsed))
    outcomes = merge_applications(table, get_accepted_lines(parsed))
    return table.read().join(outcomes, KEY, "left").fillna({"outcome": "kept"})


def transactions_upsert(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert late, duplicate and corrected rows, keeping the latest version of each transaction.

    The first run loads the earlier files and then merges the last chunk. Later runs merge only new files.
    """
    output = resolve_output_dir(spark, output, "transactions-upsert")
    table = Table(spark, f"{output}/current_transactions", key=TRANSACTION_KEY)
    for delivery in pending_deliveries(
        read_table(spark, data, "card_transactions"), table
    ):
        merge_transactions(table, delivery)
    return table.read()


def history_integrity(spark: SparkSession, data: str) -> DataFrame:
    """Check each transaction history for gaps, duplicates and corrections, and count the files it spans."""
    return check_history_integrity(read_table(spark, data, "card_transactions"))


def scoring_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Report which applications the inner joins in scoring and blending would silently drop, and why."""
    tables = ("applications", "card_transactions", "model_scores")
    return check_scoring_coverage(
        *run_concurrently(spark, lambda table: read_table(spark, data, table), tables)
    )


def _load_lines(lines: DataFrame, output: str, quotes: bool = False) -> DataFrame:
    spark = lines.sparkSession
    parsed = parse_application_lines(lines, quotes)
    columns = ["line_id", "verdict", KEY, "product", "flag"]
    accepted = Table(spark, f"{output}/applications").replace(
        get_accepted_lines(parsed).select(*columns)
    )
    quarantine = Table(spark, f"{output}/quarantine").replace(
        get_rejected_lines(parsed)
    )
    return accepted.read().unionByName(
        quarantine.read().select("line_id", "verdict"), allowMissingColumns=True
    )
