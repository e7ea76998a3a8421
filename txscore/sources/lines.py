"""Parse incoming CSV files line by line, so that malformed lines are quarantined instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from txscore.functions.numeric import finite_or_null
from txscore.functions.text import (
    parse_double,
    field,
    parse_csv_fields,
    parse_signed_long,
    unescaped_path,
    parse_unsigned_int,
)
from txscore.layout import KEY
from txscore.runtime import broadcast_if_small, materialize

ACCEPTED = "accepted"
QUARANTINE_COLUMNS = (
    "line_id",
    "folder",
    "file_name",
    "line_no",
    "line_text",
    "verdict",
)
MAX_ID_DIGITS = 18
MAX_PRODUCT_DIGITS = 9


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], by_time: bool = True
) -> DataFrame:
    """Read the CSV files at or under `paths` as one row per line, like `application_lines` and `score_lines`.

    `line_id` is ordered by file modification time (if `by_time`), then by path. Large files are read as
    parallel blocks; only the per-block line counts need a global sort.
    """
    text_df = spark.read.text(
        paths, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    block_keys = ["file_modification_time"] * by_time + [
        "file_path",
        "file_block_start",
    ]
    metadata_cols = (f"_metadata.{name}" for name in block_keys)
    lines_df = materialize(
        text_df.select(
            "value", monotonically_increasing_id().alias("row"), *metadata_cols
        )
    )
    blocks_df = lines_df.groupBy(*block_keys).agg(
        F.max("row").alias("last_row"), count("*").alias("lines")
    )
    offsets_df = blocks_df.select(
        *block_keys,
        "last_row",
        F.sum("lines").over(Window.orderBy(*block_keys)).alias("last_id"),
        F.sum("lines")
        .over(Window.partitionBy("file_path").orderBy(*block_keys))
        .alias("last_no"),
    )
    path = unescaped_path(col("file_path"))
    return lines_df.join(
        broadcast_if_small(materialize(offsets_df)), block_keys
    ).select(
        expr("last_id - (last_row - row) AS line_id"),
        regexp_replace(path, "/[^/]*$", "").alias("folder"),
        substring_index(path, "/", -1).alias("file_name"),
        expr("last_no - (last_row - row) AS line_no"),
        col("value").alias("line_text"),
    )


def parse_application_lines(
    lines_df: DataFrame, quotes: bool = False, leading_fields: int = 0
) -> DataFrame:
    """Parse and validate each non-header line, adding a `verdict` and, if accepted, `app_id`, `product` and `flag`.

    With `quotes`, double-quoted fields may contain commas and escaped (doubled) quotes. Records never span lines,
    so an unclosed quote affects only its own record. The `leading_fields` fields before the id are skipped.
    """
    fields = col("_fields")
    parsed_df = _split_data_lines(lines_df, quotes, leading_fields).withColumns(
        {
            KEY: parse_unsigned_int(field(fields, 0), MAX_ID_DIGITS, "bigint"),
            "product": parse_unsigned_int(field(fields, 1), MAX_PRODUCT_DIGITS, "int"),
            "flag": field(fields, 2),
        }
    )
    verdict = (
        when(fields.isNull() & isnotnull("line_text"), "bad_quotes")
        .when(fields.isNull() | ~size(fields).isin(2, 3), "bad_shape")
        .when(isnull(KEY), "bad_app_id")
        .when(isnull("product"), "bad_product")
        .when(~col("flag").isin("", "0", "1"), "bad_flag")
        .otherwise(ACCEPTED)
    )
    output_cols = {
        KEY: col(KEY),
        "product": col("product"),
        "flag": col("flag").try_cast("int"),
    }
    is_accepted = col("verdict") == ACCEPTED
    validated_df = parsed_df.withColumn("verdict", verdict).drop("_fields")
    return validated_df.withColumns(
        {name: when(is_accepted, value) for name, value in output_cols.items()}
    )


def parse_score_lines(
    lines_df: DataFrame, any_id: bool = False, quotes: bool = False
) -> DataFrame:
    """Parse and validate each non-header line, adding `verdict`, `app_id` and `score`.

    A line with a valid id but no finite score is accepted with a null score, since the model did process the
    application. Ids are limited to `MAX_ID_DIGITS` digits; `any_id` allows any signed long a scoring job can write.
    See `parse_application_lines` for `quotes`.
    """
    fields = col("_fields")
    app_id = (
        parse_signed_long(field(fields, 0))
        if any_id
        else parse_unsigned_int(field(fields, 0), MAX_ID_DIGITS, "bigint")
    )
    parsed_df = _split_data_lines(lines_df, quotes).withColumns(
        {KEY: app_id, "score": parse_double(field(fields, 1))}
    )
    verdict = (
        when(fields.isNull() & isnotnull("line_text"), "bad_quotes")
        .when(fields.isNull() | (size(fields) != 2), "bad_shape")
        .when(isnull(KEY), "bad_app_id")
        .otherwise(ACCEPTED)
    )
    return parsed_df.withColumns(
        {"verdict": verdict, "score": finite_or_null("score")}
    ).drop("_fields")


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter(col("verdict") == ACCEPTED)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source location, raw text and rejection reason."""
    return parsed_df.filter(col("verdict") != ACCEPTED).select(*QUARANTINE_COLUMNS)


def _split_data_lines(
    lines_df: DataFrame, quotes: bool, leading_fields: int = 0
) -> DataFrame:
    fields = parse_csv_fields(col("line_text")) if quotes else split("line_text", ",")
    if leading_fields:
        fields = F.filter(fields, lambda _, position: position >= leading_fields)
    return lines_df.filter(col("line_no") != 1).withColumn("_fields", fields)
