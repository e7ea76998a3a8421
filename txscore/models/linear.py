"""MLlib logistic regression models: a classification head on frozen sequence vectors, and the blend weights."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat

from txscore.functions.numeric import valid_code_or_zero
from txscore.layout import NETWORK_SCORE_COLUMNS, TREE_SCORE_COLUMNS
from txscore.models.networks import lookup_embeddings
from txscore.operators.blending import rank_blend
from txscore.operators.labels import count_classes, require_both_classes
from txscore.operators.metrics import log_loss
from txscore.runtime import materialize
from txscore.sources.release import Tensors
from txscore.sources.tables import create_constant_table

BLEND_WEIGHTS_SCHEMA = (
    "term string, weight double, objective double, applications bigint"
)


def with_head_features(vectors: DataFrame, tensors: Tensors) -> DataFrame:
    """Add a `features` column that concatenates the pooled `vector` with the `product` embedding."""
    cleaned_df = vectors.withColumn(
        "product", valid_code_or_zero("product", len(tensors["embedding.product"]) - 1)
    )
    return cleaned_df.withColumn(
        "features",
        array_to_vector(concat("vector", lookup_embeddings(tensors, ["product"]))),
    )


def fit_head(
    train_df: DataFrame, prior_strength: float = 2000.0
) -> LogisticRegressionModel:
    """Fit a logistic regression of `flag` on `features`. The input should be stored or checkpointed.

    The L2 penalty on the standardized weights is a fixed prior, so its effect shrinks as the training set grows.
    """
    row_count = sum(require_both_classes(train_df, "training"))
    return LogisticRegression(
        labelCol="flag", regParam=prior_strength / row_count, tol=1e-4
    ).fit(train_df)


def with_logit(
    df: DataFrame, model: LogisticRegressionModel, output_col: str = "score"
) -> DataFrame:
    """Add the model's logit for each row's `features` as `output_col`."""
    scored_df = model.transform(df, {model.probabilityCol: "", model.predictionCol: ""})
    return scored_df.select(
        *df.columns, vector_to_array("rawPrediction")[1].alias(output_col)
    )


def fit_blend_weights(
    train_df: DataFrame,
    tree_cols: Sequence[str] = TREE_SCORE_COLUMNS,
    network_cols: Sequence[str] = NETWORK_SCORE_COLUMNS,
    l2_penalty: float = 0.001,
) -> DataFrame:
    """Fit an intercept and one `weight` per blended rank on labeled rows that have every score.

    Ranks are normalized by the row count. The `objective` is the mean cross-entropy plus `l2_penalty`
    times the sum of the squared weights. Returns an empty DataFrame unless both classes are present.
    """
    ranked_df = materialize(rank_blend(train_df, tree_cols, network_cols))
    class_counts = count_classes(ranked_df)
    if not all(class_counts):
        return create_constant_table(train_df.sparkSession, [], BLEND_WEIGHTS_SCHEMA)

    row_count = sum(class_counts)
    scaled_ranks = (
        col(rank) / row_count
        for rank in ["boost_rank", *(f"{name}_rank" for name in network_cols)]
    )
    features_df = ranked_df.select(
        "flag", array_to_vector(array(*scaled_ranks)).alias("features")
    )
    model = LogisticRegression(
        labelCol="flag", regParam=2 * l2_penalty, standardization=False
    ).fit(features_df)
    weights = model.coefficients.toArray()
    objective = (
        log_loss(with_logit(features_df, model)).first().log_loss
        + l2_penalty * weights @ weights
    )
    terms = zip(
        ["intercept", "mean_boosting", *network_cols], [model.intercept, *weights]
    )
    return create_constant_table(
        train_df.sparkSession,
        [(*term, objective, row_count) for term in terms],
        BLEND_WEIGHTS_SCHEMA,
    )
