import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import input_file_name, lit, raise_error, spark_partition_id

from tests.compare import assert_same_rows, run_sql
from tests.made_up import POOLED_ACCOUNT
from tests.settings import LARGE_DATA_CONF, changed_settings
from txscore.layout import KEY
from txscore.operators.features import build_application_features
from txscore.operators.sequences import padded_sequences
from txscore.plans.histories import history_store_build, history_store_scores
from txscore.plans.histories_sql import HISTORY_SUMMARIES
from txscore.runtime import MAX_HOT_KEYS_CONF, RANGE_ROWS_CONF
from txscore.sources import history_store
from txscore.sources.history_store import PART, HistoryStore
from txscore.sources.release import Release
from txscore.sources.tables import read_table


@pytest.mark.parametrize("tables", ["messy", "empty"])
def test_history_store_build_matches_reference_sql(spark, request, tables, as_if_large):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        history_store_build(spark, data_dir, parts=4).drop(PART),
        run_sql(data_dir, HISTORY_SUMMARIES),
    )


@pytest.mark.parametrize("late", [[], [3]], ids=["all at once", "with a late file"])
def test_reopened_store_builds_same_features_and_sequences_without_shuffle(
    spark, small, tmp_path, capsys, late
):
    transactions_df = read_table(spark, small, "card_transactions")
    release = Release(spark, small)
    store = HistoryStore(spark, f"{tmp_path}/a store").replace(
        transactions_df.where(~transactions_df.file_no.isin(late)), parts=6
    )
    assert len(store.refresh(transactions_df).segments()) == 1 + len(late)
    for table in spark.catalog.listTables(pattern="txscore_histories_*"):
        spark.sql(f"DROP TABLE {table.name}")

    feature_names = ["amnt_median", "mcc_most_pop", "mean_city_2"]
    jobs = [
        lambda df, hot_keys: build_application_features(
            df, feature_names, hot=hot_keys
        ),
        lambda df, hot_keys: padded_sequences(df, release, hot=hot_keys),
    ]
    for job in jobs:
        actual = HistoryStore(spark, f"{tmp_path}/a store").per_history(job)
        actual.explain()
        plan = capsys.readouterr().out
        assert "Exchange" not in plan and "SelectedBucketsCount: 6 out of 6" in plan
        assert_same_rows(actual, job(transactions_df, None))


@pytest.mark.parametrize(
    "limits",
    [LARGE_DATA_CONF, LARGE_DATA_CONF | {MAX_HOT_KEYS_CONF: 1}],
    ids=["hot keys", "too many to list"],
)
def test_each_history_is_stored_in_one_independently_readable_partition(
    spark, messy, tmp_path, limits
):
    transactions_df = read_table(spark, messy, "card_transactions").repartition(3)
    with changed_settings(spark, limits):
        store = (
            HistoryStore(spark, str(tmp_path))
            .replace(transactions_df.limit(5), parts=2)
            .replace(transactions_df, parts=5)
        )
    assert (
        store.read().drop(PART).exceptAll(transactions_df).isEmpty()
        and store.read().count() == transactions_df.count()
    )
    key_partitions = store.read().select(KEY, PART).distinct().collect()
    assert len(key_partitions) == len(dict(key_partitions)) and set(
        dict(key_partitions).values()
    ) == set(range(5))

    hot_key_partition = dict(key_partitions)[POOLED_ACCOUNT]
    files = (
        store.read(hot_key_partition)
        .select(KEY, input_file_name())
        .distinct()
        .collect()
    )
    assert {re.search(r"part_no=(\d+)", file)[1] for _, file in files} == {
        str(hot_key_partition)
    }
    assert sum(app_id == POOLED_ACCOUNT for app_id, _ in files) == 3


def make_file_df(spark, file_no: int, num_rows: int, app_id_expr: str = "id"):
    select_exprs = (
        f"bigint({app_id_expr}) AS {KEY}",
        "id AS transaction_number",
        f"{file_no} AS file_no",
        "0.5D AS amnt",
    )
    return spark.range(num_rows, numPartitions=2).selectExpr(*select_exprs)


def test_refresh_preserves_base_segment_is_idempotent_and_recovers_from_failure(
    spark, tmp_path
):
    store = HistoryStore(spark, str(tmp_path)).refresh(
        make_file_df(spark, 9, 10_000), parts=2
    )
    base_segment = store.segments()[0]
    with pytest.raises(SparkRuntimeException):
        store.refresh(
            make_file_df(spark, 0, 10).withColumn(
                "amnt", raise_error("stopped").cast("double")
            )
        )
    with pytest.raises(ValueError, match="has the columns"):
        store.refresh(make_file_df(spark, 0, 10).drop("amnt"))
    for file_no in (0, 1, 1, 2, 9, 3):
        store.refresh(make_file_df(spark, file_no, 10))
    assert store.segments()[0] == base_segment and [
        segment.rows for segment in store.segments()
    ] == [10_000, 30, 10]
    assert dict(store.read().groupBy("file_no").count().collect()) == {
        0: 10,
        1: 10,
        2: 10,
        3: 10,
        9: 10_000,
    }


@pytest.mark.parametrize(
    "limits",
    [LARGE_DATA_CONF, LARGE_DATA_CONF | {MAX_HOT_KEYS_CONF: 1}],
    ids=["hot keys", "too many to list"],
)
def test_history_of_key_that_is_hot_in_one_segment_is_not_split(
    spark, tmp_path, limits
):
    initial_df = make_file_df(spark, 0, 600, "IF(id < 500, id % 50, 1)")
    late_df = make_file_df(spark, 1, 150, "IF(id < 50, id, 2 + id % 2)")
    with changed_settings(spark, limits):
        store = (
            HistoryStore(spark, str(tmp_path))
            .replace(initial_df, parts=3)
            .refresh(late_df)
        )
    actual = store.per_history(
        lambda df, hot_keys: df.groupBy(KEY)
        .count()
        .withColumn("hot", lit(hot_keys.only_hot))
    )
    hot_key_counts = {1: 111, 2: 61, 3: 61}
    assert sorted(actual.collect()) == [
        (
            n,
            hot_key_counts.get(n, 11),
            n in hot_key_counts or MAX_HOT_KEYS_CONF in limits,
        )
        for n in range(50)
    ]


def test_partition_count_grows_with_store_unless_set_explicitly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history_store, "DEFAULT_PARTS", 2)
    with changed_settings(spark, {RANGE_ROWS_CONF: 25}):
        for requested_parts, expected_parts in ((None, 7), (3, 3)):
            store = HistoryStore(spark, str(tmp_path)).replace(
                make_file_df(spark, 0, 100), requested_parts
            )
            assert [
                segment.parts
                for segment in store.refresh(make_file_df(spark, 1, 600)).segments()
            ] == [expected_parts]


def test_large_partition_is_split_across_tasks_by_key_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(history_store, "SLICE_ROWS", 1000)
    transactions_df = spark.range(6000).selectExpr(
        "nullif(id % 600, 0) AS app_id", "id AS transaction_number", "0 AS file_no"
    )
    store = HistoryStore(spark, str(tmp_path)).replace(transactions_df, parts=2)
    counts_df = store.per_history(lambda df, _: df.groupBy(KEY).count())
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    actual = counts_df.withColumn("task", spark_partition_id()).toPandas()
    assert (
        list(actual["count"]) == [10] * 600
        and actual.groupby("task")["count"].sum().max() < 1500
    )


def test_auto_partitioned_store_is_scanned_once_per_job(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(history_store, "DEFAULT_PARTS", 2)
    monkeypatch.setattr(history_store, "SLICE_ROWS", 1000)
    transactions_df = spark.range(6000).selectExpr(
        "id % 600 AS app_id", "id AS transaction_number", "0 AS file_no"
    )
    counts_df = (
        HistoryStore(spark, str(tmp_path))
        .replace(transactions_df)
        .per_history(lambda df, _: df.groupBy(KEY).count())
    )
    counts_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert dict(counts_df.collect()) == dict.fromkeys(range(600), 10)
