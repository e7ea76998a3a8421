"""Migration matrix of applications between the risk bands of an old and a new score."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from txscore.layout import KEY
from txscore.operators.ordering import with_running_totals
from txscore.operators.reshape import SLOT, pivot_from_slots, unpivot_to_slots
from txscore.runtime import materialize
from txscore.sources.tables import create_constant_table


def compute_band_migration(
    df: DataFrame, old_score: str, new_score: str, num_bands: int = 10
) -> DataFrame:
    """Count `applications`, `labelled` and `defaults` per (`old_band`, `new_band`) pair, including empty pairs.

    `df` must have `app_id`, `flag` and both non-null score columns. Bands are 1-based and determined by the fraction
    of rows with a strictly lower score, so ties fall in the same band.
    """
    scores_df = unpivot_to_slots(
        materialize(df), [KEY, "flag"], [old_score, new_score], "score"
    ).withColumn("n", lit(1))
    totals_df = with_running_totals(
        scores_df, [SLOT], "score", ["n"], spread_ties_by=KEY
    )
    banded_df = totals_df.withColumn(
        "band", expr(f"int(1 + {num_bands} * (n_through - n_tied) DIV n_total)")
    )
    band_columns = ["old_band", "new_band"]
    counts_df = (
        pivot_from_slots(banded_df, [KEY, "flag"], "band", band_columns)
        .groupBy(*band_columns)
        .agg(
            count("*").alias("applications"),
            expr("count_if(flag IN (0, 1)) AS labelled"),
            expr("count_if(flag = 1) AS defaults"),
        )
    )
    grid_df = create_constant_table(
        df.sparkSession,
        product(range(1, num_bands + 1), repeat=2),
        "old_band int, new_band int",
    )
    return grid_df.join(counts_df, band_columns, "left").fillna(0)
