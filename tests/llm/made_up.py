"""Synthetic documents for the corpus tests. None of the text is real data."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from txscore.sources.tables import create_constant_table

SYLLABLES = "ba be bo da di du fa fe go gu ka ki la lo ma mi na no pa pu ra ré sa so ta tü va vo za ñe".split()
# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = (
    "row draw size count group shard slot fingerprint score spans variant block start end kept stratum copy_no "
    "shuffle_key layout turns formatted host path rule verdict bad n_words quality toxic _key _salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, interval: int, replacement: str = "xyz") -> str:
    """Replace every `interval`-th word of `text` with `replacement`."""
    return " ".join(
        replacement if i % interval == interval - 1 else word
        for i, word in enumerate(text.split(" "))
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short, very long, non-ASCII and duplicate documents, with extreme and null ids."""
    return [
        (-(2**63), generate_text(900, 30)),
        (-5, None),
        (-4, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-2, "One"),
        (-1, "ÉTÉ İstanbul 東京タワー 😀 no\u00a0break\u2028line \x00 nul\x1c\x85"),
        (10_001, generate_text(901, 40_000)),
        (10_002, "y" * 70_000),
        (10_003, generate_text(902, 25)),
        (10_003, generate_text(902, 25)),
        (None, generate_text(903, 20)),
        (2**63 - 1, generate_text(900, 30)),
    ]


def documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Create a three-partition DataFrame of `rows`, with extra columns that collide with the operators' column names."""
    df = create_constant_table(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMN_NAMES if name not in df.columns}
    )


def normalize_rows(rows) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null text with an empty string, as the reports do."""
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()))
