"""Boosted trees on categories target-encoded as default rates, saved with the category counts used for encoding."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from txscore.layout import KEY
from txscore.models.level_trees import NEW_MODELS, LevelSettings, fit_level_trees
from txscore.models.trees import score_trees
from txscore.operators.category_rates import TargetEncoder
from txscore.runtime import materialize
from txscore.sources.release import (
    Release,
    TreeModel,
    build_column_lists_table,
    get_input_lists,
    build_tree_models_table,
    write_tables,
)
from txscore.sources.tables import get_table_path
from txscore.sources.versions import VersionedFolder

MODEL_NAME = "model_rates"
COUNTS = "category_counts"


@dataclass(frozen=True)
class RateModel:
    """A saved tree model and its target encoder. `counts` stays a DataFrame to support high-cardinality categories."""

    rates: TargetEncoder
    counts: DataFrame
    trees: TreeModel

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RateModel":
        """Load the latest model that `fit_rate_model` published to `folder`."""
        version = VersionedFolder(spark, folder).current()
        trees = Release(spark, version.path).tree_models([MODEL_NAME])[MODEL_NAME]
        return cls(
            TargetEncoder(**version.details),
            spark.read.parquet(get_table_path(version.path, COUNTS)),
            trees,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Encode and score out-of-sample rows, returning `app_id`, `peers`, `rates` and the probability `score`."""
        return self.score_rated(self.rates.of_others(df, self.counts))

    def score_rated(self, encoded_df: DataFrame) -> DataFrame:
        """Score rows that are already target-encoded, returning the same columns as `score`."""
        return score_trees(
            encoded_df, {"score": self.trees}, keep=[KEY, "peers", "rates"]
        )


def fit_rate_model(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    encoder: TargetEncoder,
    folder: str,
    settings: LevelSettings = NEW_MODELS,
) -> DataFrame:
    """Train on a stored or checkpointed DataFrame with a 0/1 `flag` label, and publish the model to `folder`.

    Returns the training rows with the target encodings used for fitting.
    """
    spark = train_df.sparkSession
    encoded_df = materialize(encoder.of_examples(train_df))
    models = fit_level_trees(
        encoded_df, {MODEL_NAME: ([*encoder.inputs, *numeric_cols], [])}, settings
    )
    tables = {
        "tree_models": build_tree_models_table(spark, models),
        "column_lists": build_column_lists_table(spark, get_input_lists(models)),
        COUNTS: encoder.counts(train_df),
    }
    with VersionedFolder(spark, folder).publishing(**asdict(encoder)) as path:
        write_tables(spark, path, tables)
    return encoded_df
