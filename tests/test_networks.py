import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from tests import brute_force, made_up
from tests.settings import changed_settings
from txscore.models import gru, networks
from txscore.models.networks import load_networks, score_sequences, get_tensor_shapes
from txscore.sources.release import EmbeddingSize, Release, ReleaseError
from txscore.sources.tables import create_constant_table

EMBEDDING_SIZES = {
    "a": EmbeddingSize(3, 2),
    "b": EmbeddingSize(4, 3),
    "product": EmbeddingSize(2, 2),
}
SEQUENCE_SCHEMA = (
    "app_id int, product int, padded_length int, sequences array<array<int>>"
)


@pytest.fixture
def tiny():
    rng = np.random.default_rng(0)
    return {
        name: rng.normal(0, 0.7, shape)
        for name, shape in get_tensor_shapes(
            EMBEDDING_SIZES, 5, recurrent_units=3
        ).items()
    }


def test_gradients_match_finite_differences(tiny):
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 4, (3, 2, 6))
    channel_scale = rng.integers(0, 3, (3, 5))
    batch = (["a", "b"], codes, np.array([0, 2, 2]), np.array([1, 0, 1]), channel_scale)
    _, gradients = gru.compute_loss_and_gradients(tiny, *batch)
    assert gradients.keys() == tiny.keys()
    for name, tensor in tiny.items():
        perturbations = 1e-6 * np.eye(tensor.size).reshape(-1, *tensor.shape)
        losses_plus = [
            gru.compute_loss_and_gradients(tiny | {name: perturbed}, *batch)[0]
            for perturbed in tensor + perturbations
        ]
        losses_minus = [
            gru.compute_loss_and_gradients(tiny | {name: perturbed}, *batch)[0]
            for perturbed in tensor - perturbations
        ]
        assert gradients[name].any()
        assert gradients[name].ravel() == pytest.approx(
            np.subtract(losses_plus, losses_minus) / 2e-6, abs=1e-6
        ), name


def test_scores_are_independent_of_batching(spark, tiny):
    rng = np.random.default_rng(2)
    rows = [
        (n, n % 5 - 1, length, rng.integers(0, 4, (2, length)).tolist())
        for n, length in enumerate([1, 4, 9] * 30)
    ]
    expected = {
        app_id: brute_force.compute_head_logit(
            tiny,
            brute_force.compute_pooled_vector(tiny, np.array(codes), ["a", "b"]),
            product,
        )
        for app_id, product, _, codes in rows
    }
    for arrow_batch_size in (2, 10_000):
        with changed_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_batch_size}
        ):
            scores_df = score_sequences(
                create_constant_table(spark, rows, SEQUENCE_SCHEMA),
                {"score": tiny},
                EMBEDDING_SIZES,
            )
            assert dict(scores_df.collect()) == pytest.approx(expected)


def test_unpadded_and_padded_sequences_get_same_score(spark, tiny):
    rows = [
        (1, 0, 4, [[1, 2], [3, 1]]),
        (2, 0, 4, [[1, 2, 0, 0], [3, 1, 0, 0]]),
        (3, 0, 2, [[1, 2], [3, 1]]),
    ]
    scores = dict(
        score_sequences(
            create_constant_table(spark, rows, SEQUENCE_SCHEMA),
            {"score": tiny},
            EMBEDDING_SIZES,
        ).collect()
    )
    assert scores[1] == pytest.approx(scores[2]) != scores[3]


def test_tasks_are_balanced_by_timesteps_and_grouped_by_length(spark, tiny):
    lengths = [2] * 6000 + [5] * 500 + [9] * 300 + [12] * 200
    df = create_constant_table(
        spark,
        [(n, 0, length, [[1], [1]]) for n, length in enumerate(lengths)],
        SEQUENCE_SCHEMA,
    )
    scores_df = score_sequences(
        df, {"score": tiny}, EMBEDDING_SIZES, ["padded_length"]
    ).withColumn("task", spark_partition_id())
    task_stats_df = scores_df.groupBy("task").agg(
        F.sum("padded_length"), count_distinct("padded_length")
    )
    _, step_counts, distinct_length_counts = zip(*task_stats_df.collect())
    assert len(step_counts) == spark.sparkContext.defaultParallelism and max(
        step_counts
    ) < 1.3 * np.mean(step_counts)
    assert sum(distinct_length_counts) < len(step_counts) + len(set(lengths))


def test_load_networks_rejects_shape_mismatch_and_missing_tensor(
    spark, small, tmp_path
):
    sizes = pq.read_table(f"{small}/embedding_sizes.parquet")
    wider_sizes = sizes.set_column(
        3, "width", pc.add(sizes["width"], pa.scalar(1, pa.int32()))
    )
    with pytest.raises(
        ReleaseError, match=r"embedding.currency should be \(12, 7\) but is \(12, 6\)"
    ):
        load_networks(
            Release(
                spark,
                made_up.write_data_folder(
                    tmp_path / "wider", {"embedding_sizes": wider_sizes}, small
                ),
            )
        )

    incomplete_weights = pq.read_table(f"{small}/network_weights.parquet").filter(
        pc.field("tensor_name") != "output.b"
    )
    with pytest.raises(ReleaseError, match="output.b .* is missing"):
        load_networks(
            Release(
                spark,
                made_up.write_data_folder(
                    tmp_path / "headless",
                    {"network_weights": incomplete_weights},
                    small,
                ),
            )
        )


def test_shared_workspace_reuses_memory_without_overwriting_gradients():
    rng = np.random.default_rng(3)
    workspace = gru.Workspace()
    tensors = {
        name: rng.normal(0, 0.1, shape)
        for name, shape in get_tensor_shapes(EMBEDDING_SIZES, 5, 32).items()
    }

    def make_batch(batch_size: int, num_steps: int) -> tuple:
        codes = rng.integers(0, 4, (batch_size, 2, num_steps))
        return (
            tensors,
            ["a", "b"],
            codes,
            np.zeros(batch_size, int),
            np.arange(batch_size) % 2,
            np.ones((batch_size, 5)),
        )

    batches = [make_batch(32, 200), make_batch(40, 150)]
    results = []
    peak_bytes = []
    for batch in batches:
        tracemalloc.start()
        results.append(gru.compute_loss_and_gradients(*batch, workspace))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < peak_bytes[0] / 10
    for batch, (loss, gradients) in zip(batches, results):
        expected_loss, expected_gradients = gru.compute_loss_and_gradients(*batch)
        assert loss == pytest.approx(expected_loss, abs=1e-12)
        assert all(
            np.allclose(gradients[name], expected_gradients[name], rtol=0, atol=1e-12)
            for name in tensors
        )


@pytest.mark.parametrize(
    "table_rows", [1, 20], ids=["a table per feature", "a shared table"]
)
def test_reused_encoder_matches_reference_network_across_batches(
    tiny, monkeypatch, table_rows
):
    monkeypatch.setattr(gru, "MAX_TABLE_ROWS", table_rows)
    rng = np.random.default_rng(4)
    encoder = gru.Encoder(tiny, ["a", "b"])
    for batch_size, num_steps in ((3, 100), (130, 2), (1, 1)):
        codes = rng.integers(0, [[4], [5]], (batch_size, 2, num_steps))
        expected = [
            brute_force.compute_pooled_vector(tiny, sequence, ["a", "b"])
            for sequence in codes
        ]
        np.testing.assert_allclose(encoder.encode(codes), expected, rtol=0, atol=1e-12)


@pytest.mark.parametrize("filled", [0, 3])
def test_backward_direction_processes_padding_once_per_batch(tiny, monkeypatch, filled):
    def tanh_spy(values, **kwargs):
        row_counts.append(len(values))
        return original_tanh(values, **kwargs)

    codes = np.pad(
        np.random.default_rng(5).integers(1, 4, (6, 2, filled)),
        ((0, 0), (0, 0), (0, 40 - filled)),
    )
    variants = [codes * mask for mask in ([[0], [1]], [[1], [0]], 1)]
    expected = [
        [
            brute_force.compute_pooled_vector(tiny, sequence, ["a", "b"])
            for sequence in variant
        ]
        for variant in variants
    ]
    row_counts, original_tanh = [], np.tanh
    monkeypatch.setattr(np, "tanh", tanh_spy)
    np.testing.assert_allclose(
        gru.encode_with_feature_ablation(tiny, ["a", "b"], codes),
        expected,
        rtol=0,
        atol=1e-12,
    )
    np.testing.assert_allclose(
        gru.Encoder(tiny, ["a", "b"]).encode(codes), expected[-1], rtol=0, atol=1e-12
    )
    assert sum(row_counts) < 1.2 * (len(variants) + 1) * 6 * 40


def test_scoring_task_count_is_multiple_of_default_parallelism(
    spark, tiny, monkeypatch
):
    df = create_constant_table(
        spark, [(n, 0, 4, [[1], [1]]) for n in range(396)], SEQUENCE_SCHEMA
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr(networks, "MAX_TASK_STEPS", 400)
    partition_ids = (
        score_sequences(df, {"score": tiny}, EMBEDDING_SIZES)
        .select(spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == 396 and len(set(partition_ids)) == 6


def test_large_batch_is_encoded_with_small_matmuls_and_chunked_lookups(monkeypatch):
    def matmul_spy(left, right, **kwargs):
        matmul_sizes.append(left.size * right.shape[-1])
        return original_matmul(left, right, **kwargs)

    rng = np.random.default_rng(6)
    matmul_sizes = []
    original_matmul = np.matmul
    tensors = {
        name: rng.normal(0, 0.1, shape)
        for name, shape in get_tensor_shapes(EMBEDDING_SIZES, 5).items()
    }
    codes = rng.integers(0, [[4], [5]], (127, 2, 70))
    expected = [
        brute_force.compute_pooled_vector(tensors, sequence, ["a", "b"])
        for sequence in codes
    ]
    monkeypatch.setattr(np, "matmul", matmul_spy)
    np.testing.assert_allclose(
        gru.Encoder(tensors, ["a", "b"]).encode(codes), expected, rtol=0, atol=1e-12
    )
    assert max(matmul_sizes) <= 1_000_000
