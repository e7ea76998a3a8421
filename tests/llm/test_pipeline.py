"""Pipeline tests on synthetic documents, with an invented word standing in for toxic content."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

import corpus_pipeline
from tests.llm.made_up import (
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.settings import changed_settings
from txscore.llm.chat_template import format_chats
from txscore.llm.corpus import salted_left_join, read_corpus_table
from txscore.llm.mixing import mix_sources
from txscore.llm.quality import evaluate_quality
from txscore.llm.scratch import Scratch, materialize
from txscore.llm.url_filter import classify_urls, create_rule_table
from txscore.runtime import HOT_KEY_ROWS_CONF

SCHEMA = "doc_id long, text string, source string"
BENCHMARK_ITEM = generate_text(700, 40)


def write_corpus(spark, data_dir: Path, rows) -> str:
    tables = {
        "documents": documents(spark, rows, SCHEMA),
        "labels": documents(
            spark, [(n, int(n % 5 == 0)) for n in range(150)], "doc_id long, toxic int"
        ),
        "benchmark": documents(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        (
            n,
            (
                replace_words(generate_text(n, 90), 25, "qwerk")
                if n % 5 == 0
                else generate_text(n, 90)
            ),
        )
        for n in range(200)
    ]
    texts += [
        (301, generate_text(1, 90)),
        (302, generate_text(901, 40_000) + " end"),
        (303, f"{generate_text(303, 60)} {replace_words(BENCHMARK_ITEM, 6)}"),
    ]
    rows = [
        (*row, None if n % 4 else "rare")
        for n, row in enumerate(texts + edge_case_rows())
    ]
    data_dir = write_corpus(spark, tmp_path, rows)

    results = [read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    ids = [
        {row.doc_id for row in result.select("doc_id").collect()} for result in results
    ]
    removed_ids = [before - after for before, after in zip(ids, ids[1:4])]
    assert removed_ids == [
        set(range(0, 200, 5)),
        {-4, -3, 301, 10_001, 2**63 - 1},
        {303},
    ]

    mixed_df = results[-2].where("doc_id IS NOT NULL")
    sharded_df = results[-1]
    assert ids[4] <= ids[3] and mixed_df.count() > len(ids[4])
    assert collect_sorted_tuples(
        sharded_df.fillna(""), "doc_id", "text"
    ) == collect_sorted_tuples(mixed_df.fillna(""), "doc_id", "text")
    assert sharded_df.select("shard", "slot").distinct().count() == mixed_df.count()


def test_run_resumes_at_failed_stage_and_deletes_older_checkpoints(
    spark, tmp_path, monkeypatch
):
    def make_stage(name: str):
        def drop_min_id(spark, docs, sf_dir):
            calls.append(name)
            if calls == calls_at_failure:
                raise RuntimeError("stopped")
            return docs.where(col("doc_id") > docs.agg(F.min("doc_id")).first()[0])

        return name, drop_min_id

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    calls = []
    calls_at_failure = stage_names[: stage_names.index("mixing") + 1]
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, stage_names)))
    data_dir = write_corpus(spark, tmp_path, [(n, "a", "b") for n in range(7)])
    work_dir = tmp_path / "work"
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir, str(work_dir))
    assert [path.name for path in work_dir.iterdir()] == ["00000003-decontamination"]
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir, str(work_dir)), "doc_id"
    ) == [(5,), (6,)]
    assert calls == [*calls_at_failure, "mixing", "sharding"]


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, monkeypatch, capsys
):
    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    string_exprs = (f"'{{}}' AS {name}" for name in ("text", "source", "url", "record"))
    df = materialize(
        spark.range(3).selectExpr(
            "id AS doc_id",
            "id AS page_id",
            "1 AS quality",
            "true AS bad",
            *string_exprs,
        )
    )
    results = [mix_sources(df), evaluate_quality(df, df), format_chats(df)]
    for result in [*results, classify_urls(df, create_rule_table(spark, []), df)]:
        materialize(result)
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plans
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS key")
    key_counts_df = df.groupBy("key").count().where("key IS NULL OR key % 2 = 0")
    conf = {
        HOT_KEY_ROWS_CONF: 50,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with changed_settings(spark, conf):
        joined = (
            salted_left_join(df, key_counts_df, ["key"], spread_by="id")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert [row["count"] for row in sorted(joined)] == [
        1000,
        None,
        1,
        1000,
        1,
        None,
    ] * 500
    assert len({row.task for row in joined if row.key is None}) > 4


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        files = [
            Path(file.removeprefix("file://"))
            for file in scratch.store(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        raise ZeroDivisionError
    assert not any(file.exists() for file in files)
