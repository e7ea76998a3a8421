"""Tests for loading exports. All input files, including the malformed ones, are synthetic."""

import csv
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests import made_up
from txscore import cli
from txscore.functions.text import parse_csv_fields
from txscore.plans.ingest import load_export
from txscore.sources import census
from txscore.sources.census import ExportInventory
from txscore.sources.lines import parse_score_lines
from txscore.sources.parts import read_part_range
from txscore.sources.schemas import SCHEMAS, SchemaError
from txscore.sources.tables import create_constant_table
from txscore.sources.versions import Table

DECLARED_SCHEMA = SCHEMAS["card_transactions"]
ROWS = [
    {"app_id": n // 2, "city": 100, "amnt": amount}
    for n, amount in enumerate([0.5, 0.25, float("nan")])
]


def cast_columns(table: pa.Table, **types: pa.DataType) -> pa.Table:
    return table.cast(
        pa.schema(
            {
                column.name: types.get(column.name, column.type)
                for column in table.schema
            }
        )
    )


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("an export+")
    table = made_up.table("card_transactions", ROWS)
    parquet_files = {
        "part_0.parquet": table,
        "part_1 [%41]/a.parquet": table.select(table.column_names[::-1]).append_column(
            "entry_name", [["x"] * 3]
        ),
        "part_1 [%41]/b.parquet": cast_columns(
            table, app_id=pa.int8(), city=pa.int16(), amnt=pa.float32()
        ),
        "part_2/a.parquet": table,
        "part_2/b.parquet": table.drop_columns(["city", "mcc"]),
        "part_3": cast_columns(table, city=pa.string()),
        "part_4": table[:0],
    }
    text_files = {
        "part_5": "not Parquet",
        "readme.txt": "hello",
        "partner/new.csv": 'note,app_id\n"a, ""b"""," 07\r","2","1"\r\nplain,7,3\n"open,8,1\n"x","9,9","1"\n\n',
        "partner/none.csv": "note,app_id,product\n",
    }
    for name, content in (parquet_files | text_files).items():
        (export_dir / name).parent.mkdir(exist_ok=True)
        (
            (export_dir / name).write_text(content)
            if name in text_files
            else pq.write_table(content, export_dir / name)
        )
    return str(export_dir)


def test_load_export_accounts_for_every_file_and_row(spark, export, tmp_path):
    assert sorted(
        load_export(spark, export, str(tmp_path), leading_fields=1).collect()
    ) == [
        ("part_0.parquet", [], 3, 0, 2, 0.75),
        ("part_1 [%41]", [], 6, 0, 2, 1.5),
        ("part_2", ["mcc", "city"], 0, 6, 0, 0.0),
        ("part_3", [], 0, 3, 0, 0.0),
        ("part_4", [], 0, 0, 0, 0.0),
        ("part_5", [], 0, 0, 0, 0.0),
        ("partner/new.csv", [], 2, 3, 1, 5.0),
        ("partner/none.csv", [], 0, 0, 0, 0.0),
        ("readme.txt", [], 0, 0, 0, 0.0),
    ]
    loaded_df = Table(spark, f"{tmp_path}/transactions").read()
    assert (
        loaded_df.drop("entry_name").schema == DECLARED_SCHEMA
        and loaded_df.filter("city = 100").count() == 9
    )
    quarantine_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert sorted(
        quarantine_df.select("entry_name", "reason").distinct().collect()
    ) == [
        ("part_2", "missing_columns: mcc, city"),
        ("part_3", "mistyped_columns: city"),
        ("part_5", "unreadable"),
        ("partner/new.csv", "bad_app_id"),
        ("partner/new.csv", "bad_quotes"),
        ("partner/new.csv", "bad_shape"),
        ("readme.txt", "unknown_kind"),
    ]
    assert (
        json.loads(quarantine_df.filter("entry_name = 'part_3'").first().record)["city"]
        == "100"
    )


def test_read_part_range_widens_types_and_reports_part_with_missing_column(
    spark, export
):
    assert (
        read_part_range(spark, export, 0, 3, ["app_id", "amnt"])
        .filter("amnt = 0.25")
        .count()
        == 5
    )
    with pytest.raises(SchemaError, match=r"read: part_2 \(missing_columns: city\)$"):
        read_part_range(spark, export, 0, 3, ["app_id", "city"])


def test_inventory_falls_back_to_spark_when_arrow_cannot_read_footers(
    spark, export, monkeypatch
):
    def stub_unreadable_footers(batches):
        return (
            batch.append_column("layout", pa.nulls(len(batch), pa.string()))
            for batch in batches
        )

    expected = ExportInventory(spark, export, DECLARED_SCHEMA).entries
    monkeypatch.setattr(census, "_read_footers", stub_unreadable_footers)
    assert ExportInventory(spark, export, DECLARED_SCHEMA).entries == expected


def test_quoted_field_parsing_matches_csv_module(spark):
    fields = ["", "a", '""', '"a,b"', '""""', '"a"",""b"', '","', '"é ,"""']
    lines = [f"{first},{second}" for first in fields for second in fields]
    long_line = '"' + '""x,' * 200_000 + '"'
    malformed_lines = ['"a', 'a"b', '"a"b,c', '"a"",1', None]
    df = create_constant_table(
        spark,
        [(line,) for line in [*lines, long_line, *malformed_lines]],
        "line string",
    )
    expected = (
        dict(zip(lines, csv.reader(lines)))
        | {long_line: ['"x,' * 200_000]}
        | dict.fromkeys(malformed_lines)
    )
    assert dict(df.select("line", parse_csv_fields(col("line"))).collect()) == expected


def test_score_and_application_readers_support_quotes_option(spark, tmp_path):
    lines_df = create_constant_table(
        spark, [(2, '"5","0.25"')], "line_no int, line_text string"
    )
    assert parse_score_lines(lines_df, quotes=True).select(
        "app_id", "score"
    ).collect() == [(5, 0.25)]
    assert parse_score_lines(lines_df).first().verdict == "bad_app_id"
    (tmp_path / "new.csv").write_text('app_id,product\n"5","1"\n')
    cli.main(
        [
            "load-applications",
            "--quotes",
            "--folder",
            f"{tmp_path}/new.csv",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert Table(spark, f"{tmp_path}/out/applications").read().select(
        "app_id", "product"
    ).collect() == [(5, 1)]
