import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests import made_up
from tests.settings import changed_settings
from txscore.runtime import BROADCAST_ROWS_CONF
from txscore.sources import census
from txscore.sources import release as release_module
from txscore.sources.lines import read_lines
from txscore.sources.parts import read_export, read_part_range
from txscore.sources.release import Release, ReleaseError
from txscore.sources.schemas import SCHEMAS, SchemaError
from txscore.sources.tables import read_table, stream_table


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path, read):
    data_dir = made_up.write_data_folder(
        tmp_path, {"applications": pa.table({"app_id": ["1"], "dataset": ["val"]})}
    )
    expected_error = (
        "app_id should be bigint but is string; product should be int but is missing"
    )
    with pytest.raises(SchemaError, match=expected_error):
        read(spark, data_dir, "applications")


@pytest.fixture
def export(tmp_path):
    export_dir = tmp_path / "an export"
    (export_dir / "part_2 a+b").mkdir(parents=True)
    for app_id, name in enumerate(
        ["backup", "part_1.parquet", "part_10.snappy.parquet", "part_2 a+b/0.parquet"]
    ):
        pq.write_table(
            made_up.table("card_transactions", [{"app_id": app_id}] * 2),
            export_dir / name,
        )
    # Deliberately corrupt part file, which must never be read.
    (export_dir / "part_9.parquet").write_text("not parquet")
    return str(export_dir)


@pytest.mark.parametrize(
    ("start", "count", "expected"),
    [
        (-4, 1, [("part_1", 1)]),
        (1, 2, [("part_10", 2), ("part_2 a+b", 3)]),
        (9, 2, []),
        (0, 0, []),
    ],
)
def test_read_part_range_uses_lexicographic_order(
    spark, export, start, count, expected
):
    df = read_part_range(spark, export, start, count, columns=["app_id"])
    assert df.dtypes == [("entry_name", "string"), ("app_id", "bigint")]
    assert sorted(df.collect()) == sorted(expected * 2)


def test_missing_export_dir_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_part_range(spark, str(tmp_path / "absent"))


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "b/old one.csv": [f"{n},1\r" for n in range(900)],
        "a/new.csv": ["app_id,product", "", "5,2"],
    }
    for mtime, (name, lines) in enumerate(lines_by_file.items(), 1):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / name, (mtime, mtime))
    with changed_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        actual_df = read_lines(spark, str(tmp_path))
    assert (
        actual_df.schema.simpleString() == SCHEMAS["application_lines"].simpleString()
    )
    expected = [
        (f"file:{(tmp_path / name).parent}", Path(name).name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert sorted(actual_df.collect()) == [
        (line_id, *line) for line_id, line in enumerate(expected, 1)
    ]


def test_incomplete_release_reports_missing_table_model_or_column(
    spark, small, tmp_path
):
    with pytest.raises(ReleaseError, match="bin_edges.parquet is missing"):
        _ = Release(spark, str(tmp_path)).bin_edges
    with pytest.raises(ReleaseError, match="lacks the tree model model_11"):
        Release(spark, small).tree_models(["model_9", "model_11"])
    data_dir = made_up.write_data_folder(
        tmp_path, {"bin_edges": pa.table({"feature": ["amnt"]})}
    )
    with pytest.raises(ReleaseError, match="edges is missing"):
        _ = Release(spark, data_dir).bin_edges


def test_oversized_model_table_raises_release_error(spark, small, monkeypatch):
    monkeypatch.setattr(release_module, "MAX_TABLE_BYTES", 1000)
    with pytest.raises(ReleaseError, match="too large"):
        Release(spark, small).networks()


def test_read_export_assigns_file_numbers_without_decoding_paths(
    spark, tmp_path, monkeypatch
):
    transactions = made_up.generate_dirty_tables()["card_transactions"].drop_columns(
        "file_no"
    )
    export_dir = tmp_path / "an export+100%"
    for row_count, name in enumerate(
        ["part a.parquet", "part+b/1.parquet", "part+b/2 %20.parquet"], 1
    ):
        (export_dir / name).parent.mkdir(exist_ok=True)
        pq.write_table(transactions[:row_count], export_dir / name)

    def count_rows_by_file_no() -> dict[int, int]:
        return dict(
            read_export(spark, str(export_dir)).groupBy("file_no").count().collect()
        )

    with changed_settings(spark, {BROADCAST_ROWS_CONF: 2}):
        assert count_rows_by_file_no() == {0: 1, 1: 5}
    monkeypatch.setattr(
        census, "unescaped_path", lambda uri: raise_error(uri).cast("string")
    )
    assert count_rows_by_file_no() == {0: 1, 1: 5}
