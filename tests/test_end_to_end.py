from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from txscore import cli
from txscore.layout import KEY, NETWORK_MEMBERS, TREE_MEMBERS
from txscore.operators.features import build_model_inputs
from txscore.plans.features_sql import NUMERIC_PROFILE_LEGACY_LABELS
from txscore.plans.ingest_sql import HISTORY_INTEGRITY, TRANSACTIONS_UPSERT
from txscore.sources.tables import read_table
from txscore.sources.versions import Table


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("run"))


def holdout_aucs(scores: pd.DataFrame, data_dir: str) -> dict:
    joined_pdf = scores.rename(columns={"flag": "blend"}).join(
        brute_force.applications(data_dir), on=KEY
    )
    val_pdf = joined_pdf.query("dataset == 'val' and flag in (0, 1)")
    scores_by_model = {
        member.model: val_pdf[member.column]
        for member in TREE_MEMBERS + NETWORK_MEMBERS
    } | {"blend": val_pdf.blend}
    return {
        name: brute_force.pairwise_auc(val_pdf.flag, column)
        for name, column in scores_by_model.items()
    }


def test_model_inputs_support_legacy_feature_labels(spark, messy):
    tables = read_table(spark, messy, "card_transactions"), read_table(
        spark, messy, "applications"
    )
    inputs_df = build_model_inputs(
        *tables, ["product", "amnt_std"], legacy_labels=True
    ).select(KEY, "product", "amnt_std")
    expected_sql = f"""
        SELECT app_id, product, amnt_std FROM ({NUMERIC_PROFILE_LEGACY_LABELS}) JOIN applications USING (app_id)"""
    assert_same_rows(inputs_df, run_sql(messy, expected_sql))


def test_cli_lists_and_runs_jobs(spark, small, tmp_path, capsys):
    cli.main(["list"])
    assert "history_integrity" in capsys.readouterr().out
    cli.main(["run", "history_integrity", "--data", small, "--output", str(tmp_path)])
    assert_same_rows(
        Table(spark, f"{tmp_path}/result").read(), run_sql(small, HISTORY_INTEGRITY)
    )
