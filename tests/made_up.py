"""Small test tables covering edge cases. All data, including the malformed CSV lines, is synthetic."""

import math
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from txscore.layout import (
    CARDINALITIES,
    FEATURES,
    NETWORK_MEMBERS,
    SCORE_COLUMNS,
    TREE_SCORE_COLUMNS,
    TREE_MEMBERS,
)
from txscore.sources.schemas import SCHEMAS

MODEL_TABLES = (
    "bin_edges",
    "length_buckets",
    "embedding_sizes",
    "column_lists",
    "tree_models",
    "network_weights",
)
POOLED_ACCOUNT = 7
APP_IDS = [-3, 0, *range(1, 150), 2**62, 2**62 + 1, 2**62 + 2]
EDGE_CASE_DOUBLES = [None, math.nan, -math.nan, math.inf, -math.inf, 0.0, -0.0]


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_data_folder(
    folder: Path, tables: dict[str, pa.Table], models_from: str | None = None
) -> str:
    """Write tables to a folder as Parquet, copying the model tables from `models_from` if given."""
    folder.mkdir(exist_ok=True, parents=True)
    for name in MODEL_TABLES if models_from else ():
        shutil.copyfile(f"{models_from}/{name}.parquet", folder / f"{name}.parquet")
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def generate_dirty_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Generate all input tables, keyed by table name."""
    draw = random.Random(seed)
    factories = (
        card_transactions,
        applications,
        application_lines,
        model_scores,
        score_lines,
    )
    return {
        factory.__name__: table(factory.__name__, factory(draw))
        for factory in factories
    } | {"events": events(draw)}


def card_transactions(draw: random.Random) -> list[dict]:
    def generate_features() -> dict:
        codes = {
            name: (
                draw.choice([None, 0, -1, cardinality, cardinality + 1])
                if draw.random() < 0.04
                else draw.randint(1, min(cardinality, 6))
            )
            for name, cardinality in CARDINALITIES.items()
        }
        edge_case_amounts = [*EDGE_CASE_DOUBLES, -0.03, 1.06, 1e-30]
        amount = (
            draw.choice(edge_case_amounts)
            if draw.random() < 0.2
            else draw.randint(1, 1024) / 1024
        )
        days = draw.choice(
            [None, -3, 0, 30, 90, 360, 9999, *draw.choices(range(1, 360), k=9)]
        )
        hours = draw.choice(
            [None, -1, 0, 24, 2**32 - 1, *draw.choices(range(600), k=20)]
        )
        return codes | {"amnt": amount, "days_before": days, "hour_diff": hours}

    rows = []
    sequence_lengths = {POOLED_ACCOUNT: 1500, 8: 750, 9: 1, 10: 3, 11: 2}
    for app_id in APP_IDS:
        if app_id in range(140, 145):
            continue
        default_file_no = draw.choice([-7, 0, 1, 2, 3, 9, 10, 11, 20, 21, 47, 49])
        for index in range(sequence_lengths.get(app_id, draw.randint(1, 24))):
            file_no = (
                draw.choice([0, 10, 45, 49])
                if app_id == POOLED_ACCOUNT or draw.random() < 0.03
                else default_file_no
            )
            features = dict.fromkeys(FEATURES) if app_id == 10 else generate_features()
            row = {
                "app_id": app_id,
                "transaction_number": 2 * index - draw.randint(4, 5),
                "file_no": file_no,
            } | features
            rows += [row] * (400 if app_id == 11 else 1)
            if app_id not in (8, 9) and draw.random() < 0.1:
                redelivery = {"file_no": min(file_no + draw.randint(0, 40), 49)}
                corrections = [
                    {},
                    {"mcc": None},
                    {"amnt": draw.choice(EDGE_CASE_DOUBLES)},
                ]
                rows.append(
                    row
                    | redelivery
                    | (
                        draw.choice(corrections)
                        if redelivery["file_no"] > file_no
                        else {}
                    )
                )
    draw.shuffle(rows)
    return rows


def applications(draw: random.Random) -> list[dict]:
    return [
        {
            "app_id": app_id,
            "product": draw.choice([0, 0, 0, 1, 1, 2, 5, 9, -1, None]),
            "flag": draw.choice([0, 0, 0, 0, 0, 0, 1, 1, 1, None, 2]),
            "dataset": draw.choice(
                ["train"] * 12 + ["val"] * 4 + ["test", "test", "Train"]
            ),
        }
        for app_id in APP_IDS
        if app_id not in range(135, 141)
    ]


def model_scores(draw: random.Random) -> list[dict]:
    def generate_score(model: str) -> float | None:
        if draw.random() < 0.05:
            return draw.choice([*EDGE_CASE_DOUBLES, -800.0, 800.0])
        if draw.random() < 0.35:
            return 0.5
        return (
            round(draw.random(), 2)
            if model in TREE_SCORE_COLUMNS
            else round(draw.gauss(-1, 2), 1)
        )

    return [
        {
            "app_id": app_id,
            "model_name": model,
            "score": None if app_id == 12 else generate_score(model),
        }
        for app_id in [*APP_IDS, 999]
        for model in [*SCORE_COLUMNS, "Sol_9", ""]
        for _ in range(draw.choice([0, 2, 2, *[1] * 60]))
    ]


def application_lines(draw: random.Random) -> list[dict]:
    edge_case_lines = [
        None,
        "",
        ",",
        "5",
        "5;1",
        "5,1,2",
        "5,1,0,0",
        "５,1",
        "5\n,1",
        "5\t,1",
        "-5,1",
        "5,",
    ]
    edge_case_lines += ["5,1234567890", "5,1,01"]
    edge_case_lines += [
        "app_id,product",
        "9" * 19 + ",1",
        "9" * 18 + ",1",
        " 007 , 03 , 1 \r",
        "1,1," + " " * 5000,
    ]
    valid_lines = [
        f"{draw.randint(100, 190)},{draw.randint(0, 2)}{draw.choice(['', ',', ',0', ',1'])}"
        for _ in range(150)
    ]
    return _build_line_rows(
        {
            "requests.csv": ["1,1", *valid_lines[:75], *edge_case_lines],
            "outcomes.csv": ["app_id,product,flag", *valid_lines[75:]],
        }
    )


def score_lines(draw: random.Random) -> list[dict]:
    edge_case_scores = [
        "",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "1e-999",
        "-0",
        "+.5",
        "5.",
        "1E+2",
    ]
    edge_case_scores += ["1d", "0x1p3", ".", "１", "1\n"]
    edge_case_lines = [
        None,
        "",
        "5",
        "5;0.5",
        "5,0.5,1",
        "５,0.5",
        ",0.5",
        "9" * 19 + ",0.5",
    ]
    edge_case_lines += [" 005 , 0.25 \r", "3," + "1" * 5000 + "x"]

    def generate_file_lines() -> list:
        scores = (
            (
                draw.choice(edge_case_scores)
                if draw.random() < 0.3
                else round(draw.random(), 1)
            )
            for _ in range(60)
        )
        return [
            "1,99",
            *(f"{n},{score}" for n, score in enumerate(scores) if draw.random() < 0.97),
            "77,",
            *edge_case_lines,
        ]

    return _build_line_rows(
        {
            name: generate_file_lines()
            for name in [
                *(member.file for member in TREE_MEMBERS + NETWORK_MEMBERS),
                "sol_11.csv",
            ]
        }
    )


def events(draw: random.Random) -> pa.Table:
    rows = [
        {
            "event_id": draw.randint(1, 40),
            "ts": draw.choice(
                [
                    None,
                    *(
                        datetime(2024, 1, 1) + timedelta(hours=hour)
                        for hour in range(5)
                    ),
                ]
            ),
            "user_id": draw.choice([None, 1, 1, 1, 1, 1, 2, draw.randint(3, 90)]),
            "event_type": draw.choice(
                [None, "", " ", "view", "View", "é", "～", "\U0001f600"]
            ),
            "value": draw.choice(
                [*EDGE_CASE_DOUBLES, *(draw.randint(-50, 50) / 4 for _ in range(9))]
            ),
        }
        for _ in range(1400)
    ]
    return pa.Table.from_pylist([*rows, *rows[:20], {"event_id": 1, "user_id": 99}])


def _build_line_rows(lines_by_file: dict[str, list]) -> list[dict]:
    numbered_lines = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [
        {
            "line_id": line_id,
            "folder": "inbox",
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_id, (name, line_no, text) in enumerate(numbered_lines)
    ]
