"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries or replay after a restart."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from tests import brute_force, made_up
from tests.compare import assert_same_rows, run_sql
from txscore.plans import streams, streams_sql
from txscore.sources.files import size_in_bytes
from txscore.sources.versions import Table
from txscore.streaming.runner import STATE_STORE_PROVIDER_KEY

STREAMED_TABLES = {
    "stream_transactions_load": "card_transactions",
    "stream_application_profile": "card_transactions",
    "stream_last_sequences": "card_transactions",
    "stream_tree_scoring": "applications",
    "stream_score_assembly": "model_scores",
}


def run_incrementally(spark, job, source_name: str, base_dir: Path, models_dir: str):
    """Write the synthetic source table as three files and run the job after each one.

    The second run's checkpoint commit is deleted to force a replay of that micro-batch.
    """
    tables = made_up.generate_dirty_tables()
    source_table = tables.pop(source_name)
    data_dir = made_up.write_data_folder(base_dir / "data", tables, models_dir)
    source_dir = Path(data_dir, f"{source_name}.parquet")
    source_dir.mkdir()
    for batch_id in range(3):
        pq.write_table(source_table[batch_id::3], source_dir / f"{batch_id}.parquet")
        result_df = job(spark, data_dir, f"{base_dir}/out")
        if batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                (base_dir / "out/progress/commits" / commit_file).unlink()
    return result_df


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_with_late_data_and_replay(
    spark, messy, tmp_path, name
):
    actual_df = run_incrementally(
        spark, getattr(streams, name), STREAMED_TABLES[name], tmp_path, messy
    )
    assert_same_rows(actual_df, run_sql(messy, getattr(streams_sql, name.upper())))
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_incremental_rescoring_matches_full_history_score(
    spark, messy, tmp_path, as_if_large
):
    actual_df = run_incrementally(
        spark, streams.stream_network_rescoring, "card_transactions", tmp_path, messy
    )
    expected = brute_force.compute_logits(messy, "nn_model_3")
    assert dict(actual_df.select("app_id", "score").collect()) == pytest.approx(
        expected, abs=3e-6
    )
    sizes_sql = """
        SELECT app_id, row_count, padded_length
        FROM (SELECT app_id, count(*) AS row_count FROM card_transactions JOIN applications USING (app_id) GROUP BY ALL)
        JOIN length_buckets ON sequence_length = least(row_count, 750)"""
    assert_same_rows(actual_df.drop("score"), run_sql(messy, sizes_sql))


def test_duplicates_are_partially_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def record_and_stop(query):
        progress.extend(query.recentProgress)
        query.explain()
        original_stop(query)

    original_stop, progress = StreamingQuery.stop, []
    monkeypatch.setattr(StreamingQuery, "stop", record_and_stop)
    duplicates = made_up.table(
        "card_transactions",
        [{"app_id": 1, "transaction_number": 1, "file_no": 0}] * 30_000,
    )
    data_dir = made_up.write_data_folder(tmp_path, {"card_transactions": duplicates})
    assert streams.stream_transactions_load(spark, data_dir).collect() == [
        (1, 1, 1, 0.0)
    ]
    assert progress[0].stateOperators[0].numRowsUpdated == 1
    plan = capsys.readouterr().out
    assert plan.rindex("Exchange") < plan.index("partial_min") and "Python" not in plan


def test_deduplication_state_partitions_scale_with_input_size(
    spark, messy, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        streams,
        "VERSION_TASK_BYTES",
        size_in_bytes(spark, f"{messy}/card_transactions.parquet") // 11,
    )
    actual_df = streams.stream_transactions_load(spark, messy, str(tmp_path))
    assert_same_rows(actual_df, run_sql(messy, streams_sql.STREAM_TRANSACTIONS_LOAD))
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 11
    assert (
        spark.conf.get(streams.SHUFFLE_TASKS) == "8"
        and spark.conf.get(streams.SCAN_BYTES, None) is None
    )


def test_rescoring_skips_lookup_for_newly_built_sequences(spark, messy, monkeypatch):
    monkeypatch.delattr(Table, "lookup")
    actual_df = streams.stream_network_rescoring(spark, messy).select("app_id", "score")
    assert dict(actual_df.collect()) == pytest.approx(
        brute_force.compute_logits(messy, "nn_model_3"), abs=3e-6
    )
