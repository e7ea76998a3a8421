from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from tests.settings import changed_settings
from tests.shuffles import get_shuffle_schemas
from txscore.layout import KEY, ORDER
from txscore.operators.batching import assign_scoring_batches, plan_shuffled_batches
from txscore.operators.sequences import (
    Encoding,
    build_sequences,
    get_latest_events,
    pad_sequences,
    padded_sequences,
)
from txscore.sources.release import Release
from txscore.sources.tables import create_constant_table, read_table


@pytest.fixture
def log(spark):
    rows = [
        (1, 3, 0.5, 2),
        (1, 1, 0.0, 9),
        (1, 4, 0.75, 2),
        (1, 2, 0.25, 9),
        (2, 1, 0.5, 5),
    ]
    rows += [(3, 9, None, 99), (3, 5, 0.0, None)]
    df = create_constant_table(
        spark, rows, "app_id int, transaction_number int, amnt double, mcc int"
    )
    return df.withColumn("file_no", lit(0))


def test_sequences_are_encoded_truncated_and_padded(log):
    encoding = Encoding({"mcc": 9, "amnt": 2}, {"amnt": [0.125, 0.5]}, max_length=3)
    padded_df = pad_sequences(build_sequences(log, encoding), {1: 2, 2: 2, 3: 4})
    assert sorted(
        padded_df.select(KEY, "sequence_length", "padded_length", "sequences").collect()
    ) == [
        (1, 3, 4, [[9, 2, 2, 0], [1, 2, 2, 0]]),
        (2, 1, 2, [[5, 0], [2, 0]]),
        (3, 2, 2, [[0, 0], [0, 2]]),
    ]


def test_get_latest_events_applies_and_validates_row_limit(log):
    latest_df = get_latest_events(log, KEY, ORDER, keep=2).select(
        KEY, "step", "transaction_number"
    )
    assert sorted(latest_df.collect()) == [
        (1, 1, 3),
        (1, 2, 4),
        (2, 1, 1),
        (3, 1, 5),
        (3, 2, 9),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        get_latest_events(log, KEY, ORDER, keep=0)


def test_scoring_batches_have_uniform_padded_length(spark):
    df = create_constant_table(
        spark,
        [(n, 8 if n % 3 else 16) for n in range(8, 0, -1)],
        "app_id int, padded_length int",
    )
    batches_df = assign_scoring_batches(df, size=4).select("batch_no", "slot", KEY)
    expected = [
        (1, 1, 1),
        (1, 2, 2),
        (1, 3, 4),
        (1, 4, 5),
        (2, 1, 7),
        (2, 2, 8),
        (3, 1, 3),
        (3, 2, 6),
    ]
    assert sorted(batches_df.collect()) == expected


def test_batch_shuffling_keeps_chunks_and_blocks_contiguous(spark):
    examples_df = spark.range(700).selectExpr(
        "id AS app_id", "id % 7 AS chunk", "8 * (1 + id % 5) AS padded_length"
    )
    batch_plan = plan_shuffled_batches(examples_df, [1, 2], size=8).toPandas()
    order_by_epoch = {}
    for epoch, epoch_pdf in batch_plan.groupby("epoch"):
        assert sorted(epoch_pdf.app_id) == list(range(700))
        batches = (
            epoch_pdf.drop(columns=["app_id", "slot"])
            .drop_duplicates()
            .sort_values("batch_no")
        )
        assert batches.batch_no.tolist() == list(range(1, 106))
        assert batches.batch_in_block.tolist() == [1, 2, 3] * 35
        assert (batches.chunk.diff() != 0).sum() == 7
        assert (batches[["chunk", "padded_length"]].diff() != 0).any(axis=1).sum() == 35
        order_by_epoch[epoch] = (
            batches.chunk.tolist(),
            batches[batches.chunk == 0].padded_length.tolist(),
        )
    assert all(
        first != second for first, second in zip(order_by_epoch[1], order_by_epoch[2])
    )


def test_batch_shuffling_depends_on_seed_not_partitioning(spark):
    examples_df = spark.range(60).selectExpr(
        "id AS app_id", "id % 7 AS chunk", "8 AS padded_length"
    )
    batch_plan = sorted(plan_shuffled_batches(examples_df, [1]).collect())
    assert (
        sorted(plan_shuffled_batches(examples_df.repartition(3), [1]).collect())
        == batch_plan
    )
    assert (
        sorted(plan_shuffled_batches(examples_df, [1], seed=1).collect()) != batch_plan
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_shuffle_schema_has_only_key_sort_columns_and_two_packed_words(
    spark, small, broadcast_bytes
):
    transactions, applications = (
        read_table(spark, small, name) for name in ("card_transactions", "applications")
    )
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        schemas = get_shuffle_schemas(
            padded_sequences(transactions, Release(spark, small), applications)
        )
    assert max(schema.count(":") for schema in schemas) == 5


def test_bit_packing_round_trips_codes_of_any_cardinality(spark):
    max_codes = {"a": 2**31 - 1, "b": 0, "c": 2**31 - 1, "d": 1, "e": 256, "f": 255}
    rows = [(1, 2, 0, *max_codes.values()), (1, 1, 0, 5, 1, None, 0, 255, 256)]
    df = create_constant_table(
        spark, rows, ", ".join(f"{name} int" for name in (KEY, *ORDER, *max_codes))
    )
    actual = build_sequences(df, Encoding(max_codes, {})).first().sequences
    assert actual == [
        [5, 2**31 - 1],
        [0, 0],
        [0, 2**31 - 1],
        [0, 1],
        [255, 256],
        [0, 255],
    ]
