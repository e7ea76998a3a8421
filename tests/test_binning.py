import pandas as pd
from hypothesis import given
from txscore.plans.exploration import bin_edges_fit, length_buckets_fit
from txscore.sources.release import Release


def test_fitted_length_map_is_reported_and_written(spark, messy, tmp_path):
    lengths = (
        pd.read_parquet(f"{messy}/card_transactions.parquet")
        .groupby("app_id")
        .size()
        .clip(upper=750)
    )
    stored_length_map = Release(spark, messy).length_map
    actual = (
        length_buckets_fit(spark, messy, str(tmp_path))
        .toPandas()
        .set_index("sequence_length")
    )
    assert (
        actual.applications.to_dict()
        == dict.fromkeys(range(1, 751), 0) | lengths.value_counts().to_dict()
    )
    assert actual.padded_length.nunique() <= len(set(stored_length_map.values()))
    assert set(actual.total_padding) == {
        (lengths.map(actual.padded_length) - lengths).sum()
    }
    assert set(actual.stored_padding) == {
        (lengths.map(stored_length_map) - lengths).sum()
    }
    assert (
        Release.latest(spark, f"{tmp_path}/models").length_map
        == actual.padded_length.to_dict()
    )


def test_fitted_edges_are_written_as_lists(spark, messy, tmp_path):
    fitted_edges = (
        bin_edges_fit(spark, messy, str(tmp_path)).toPandas().sort_values("edge_no")
    )
    written_edges = Release.latest(spark, f"{tmp_path}/models").bin_edges
    assert written_edges == fitted_edges.groupby("feature").edge.agg(list).to_dict()
