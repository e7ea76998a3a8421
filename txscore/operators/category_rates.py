"""Target encoding of categorical columns of any cardinality, using smoothed default rates.

To prevent target leakage, a training row is encoded using only the rows that precede it in hash order (Prokhorenkova
et al., 2018). Other rows are encoded using the full training set. Category values are never collected to the driver,
and a skewed value, such as one shared by a third of the rows, is aggregated across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from txscore.functions.sql import quoted
from txscore.layout import KEY
from txscore.operators.ordering import with_running_totals
from txscore.operators.reshape import SLOT
from txscore.operators.skew import skew_aware_join
from txscore.runtime import materialize

# The first 120 bits of the SHA-256 of the ID's decimal string, as a number that preserves the digest's sort order.
_HASH_DIGITS_SQL = (
    f"CAST(conv(substr(sha2(string({KEY}), 256), {{}}, 15), 16, 10) AS DECIMAL(19))"
)
HASH_ORDER_SQL = (
    f"{_HASH_DIGITS_SQL.format(1)} * {16**15}BD + {_HASH_DIGITS_SQL.format(16)}"
)


@dataclass(frozen=True)
class TargetEncoder:
    """Ordered target encoder. Each entry of `categories` lists columns encoded jointly; null is a regular value.

    For n rows with the same value and d defaults among them, the rate is
    (d + `prior` * `prior_weight`) / (n + `prior_weight`).
    """

    categories: Sequence[Sequence[str]]
    prior: float = 0.5
    prior_weight: float = 1.0

    def __post_init__(self):
        if (
            not self.categories
            or len(set(self.inputs)) < len(self.categories)
            or self.prior_weight <= 0
        ):
            raise ValueError(
                "one or more different categories and a prior weight above 0 are needed"
            )

    @property
    def inputs(self) -> list[str]:
        """Names of the encoded rate columns."""
        return [f"{'_and_'.join(columns)}_rate" for columns in self.categories]

    def counts(self, train_df: DataFrame) -> DataFrame:
        """Count labelled rows (`peers`) and `defaults` per `value`, a JSON object of a category's columns."""
        grouped = self._values(train_df, "flag").groupBy("value")
        return grouped.agg(count("*").alias("peers"), F.sum("flag").alias("defaults"))

    def of_examples(self, train_df: DataFrame) -> DataFrame:
        """Add the `peers` and `rates` arrays and the `inputs` columns to labelled rows, using only preceding rows."""
        values_df = self._values(
            train_df.withColumn("_order", expr(HASH_ORDER_SQL)), "flag", "_order"
        )
        totals_df = with_running_totals(
            materialize(values_df.withColumn("rows", lit(1))),
            ["value"],
            "_order",
            ["rows", "flag"],
        )
        preceding_df = totals_df.selectExpr(
            KEY, SLOT, "rows_through - 1 AS peers", "flag_through - flag AS defaults"
        )
        return self._with_rates(train_df, preceding_df)

    def of_others(self, df: DataFrame, counts_df: DataFrame) -> DataFrame:
        """Add the same columns as `of_examples` from stored training counts. Unseen values get zero counts."""
        joined_df = skew_aware_join(self._values(df), counts_df, "value", "left")
        return self._with_rates(df, joined_df.fillna(0, ["peers", "defaults"]))

    def _values(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        json_exprs = (
            f"to_json(struct({', '.join(map(quoted, columns))}), map('ignoreNullFields', 'false'))"
            for columns in self.categories
        )
        return df.selectExpr(
            KEY,
            *passthrough_columns,
            f"posexplode(array({', '.join(json_exprs)})) AS ({SLOT}, value)",
        )

    def _with_rates(self, df: DataFrame, counts_df: DataFrame) -> DataFrame:
        rate = (col("defaults") + self.prior * self.prior_weight) / (
            col("peers") + self.prior_weight
        )
        entries = sort_array(collect_list(struct(SLOT, "peers", rate.alias("rate"))))
        rates_df = counts_df.groupBy(KEY).agg(
            entries["peers"].alias("peers"), entries["rate"].alias("rates")
        )
        return df.join(rates_df, KEY).withColumns(
            {name: col("rates")[i] for i, name in enumerate(self.inputs)}
        )
