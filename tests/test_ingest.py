import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tests.compare import assert_same_rows, run_sql
from tests.writes import get_write_plans
from txscore.layout import KEY
from txscore.plans import ingest_sql
from txscore.plans.features import feature_table_build, feature_table_refresh
from txscore.plans.ingest import (
    applications_upsert,
    read_loaded_transactions,
    transactions_load,
    transactions_upsert,
)
from txscore.runtime import OPEN_FILES
from txscore.sources.lines import QUARANTINE_COLUMNS
from txscore.sources.release import Release
from txscore.sources.tables import read_table
from txscore.sources.versions import Table


def test_transactions_load_is_idempotent_and_accounts_for_every_row(
    spark, messy, tmp_path
):
    transactions_load(spark, messy, str(tmp_path))
    assert_same_rows(
        transactions_load(spark, messy, str(tmp_path)),
        run_sql(messy, ingest_sql.TRANSACTIONS_LOAD),
    )
    accepted_df, quarantine_df = read_loaded_transactions(spark, str(tmp_path))
    assert {row.verdict for row in quarantine_df.collect()} == {
        "missing_value",
        "bad_code",
    }
    assert_same_rows(
        accepted_df.unionByName(quarantine_df.drop("verdict")),
        read_table(spark, messy, "card_transactions"),
    )


def test_applications_upsert_is_idempotent(spark, messy, tmp_path):
    first_run_df = applications_upsert(spark, messy, str(tmp_path))
    version = Table(spark, f"{tmp_path}/register").current()
    second_run_df = applications_upsert(spark, messy, str(tmp_path))
    assert_same_rows(second_run_df, first_run_df.withColumn("outcome", lit("kept")))
    assert Table(spark, f"{tmp_path}/register").current() == version

    rejected_sql = f"""
        SELECT {", ".join(QUARANTINE_COLUMNS)}
        FROM application_lines JOIN ({ingest_sql.APPLICATIONS_CSV_LOAD}) USING (line_id) WHERE verdict <> 'accepted'"""
    assert_same_rows(
        Table(spark, f"{tmp_path}/quarantine").read(), run_sql(messy, rejected_sql)
    )


def test_wide_feature_table_has_allowlisted_columns_first(spark, small, tmp_path):
    selected = {
        row.feature
        for row in feature_table_build(spark, small, str(tmp_path)).collect()
    }
    allowlisted = [
        name
        for name in dict.fromkeys(Release(spark, small).column_list("good_cols"))
        if name in selected
    ]
    key_col, *feature_cols, product_col = (
        Table(spark, f"{tmp_path}/features").read().columns
    )
    assert (
        key_col,
        feature_cols[: len(allowlisted)],
        set(feature_cols),
        product_col,
    ) == (KEY, allowlisted, selected, "product")


def test_transactions_load_writes_without_sort_or_shuffle(spark, messy, tmp_path):
    transactions_load(spark, messy, str(tmp_path))
    (plan,) = get_write_plans(spark, tmp_path)
    assert "Sort" not in plan and "Exchange" not in plan
    assert spark.conf.get(OPEN_FILES, None) is None
