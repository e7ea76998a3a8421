import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr
from txscore.layout import KEY
from txscore.operators.category_rates import TargetEncoder
from txscore.sources.tables import create_constant_table


def expected_rates(rows: list[dict], categories: list) -> dict[int, tuple]:
    """Compute `peers` and `rates` by id in one pass: training rows in hash order, then unlabeled rows."""

    def sort_key(row: dict) -> tuple:
        return (
            row["flag"] not in (0, 1),
            hashlib.sha256(str(row[KEY]).encode()).hexdigest(),
        )

    peer_counts = Counter()
    default_counts = Counter()
    expected = {}
    for row in sorted(rows, key=sort_key):
        keys = [
            (i, *(row[name] for name in category))
            for i, category in enumerate(categories)
        ]
        expected[row[KEY]] = [peer_counts[k] for k in keys], [
            (default_counts[k] + 0.5) / (peer_counts[k] + 1) for k in keys
        ]
        if row["flag"] in (0, 1):
            peer_counts.update(keys)
            default_counts.update(keys * row["flag"])
    return expected


def collect_by_id(df) -> dict[int, tuple]:
    return {
        row[KEY]: (row.peers, row.rates)
        for row in df.select(KEY, "peers", "rates").collect()
    }


def test_encodes_skewed_null_and_unseen_values_with_large_data_plans(
    spark, as_if_large
):
    labels = [0, 1, 0, 0, None] * 180
    rows = [
        (n - 50, n % 3 or None, ("a", None, "null", f"s{n}")[n % 4], label)
        for n, label in enumerate(labels)
    ]
    df = create_constant_table(
        spark, rows, "app_id long, code int, shop string, flag int"
    )
    encoder = TargetEncoder([["code"], ["shop"], ["shop", "code"]])
    train_df = df.filter("flag IS NOT NULL")
    actual = collect_by_id(encoder.of_examples(train_df)) | collect_by_id(
        encoder.of_others(df.filter("flag IS NULL"), encoder.counts(train_df))
    )
    assert actual == expected_rates(df.collect(), encoder.categories)

    flipped_df = train_df.withColumn("flag", expr("IF(app_id = 10, 1 - flag, flag)"))
    changed_ids = {
        app_id
        for app_id, encoding in collect_by_id(encoder.of_examples(flipped_df)).items()
        if encoding != actual[app_id]
    }
    assert changed_ids and 10 not in changed_ids
