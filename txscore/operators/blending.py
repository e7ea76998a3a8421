"""Combine model scores per application and blend them by rank averaging.

Tree models output probabilities and networks output logits, so only their ranks are comparable. The tree
scores are averaged first and together carry the same weight as one network.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from txscore.functions.numeric import finite_or_null, row_mean
from txscore.functions.sql import literal, quoted
from txscore.layout import KEY, NETWORK_SCORE_COLUMNS, SCORE_COLUMNS, TREE_SCORE_COLUMNS
from txscore.operators.ranking import rank_columns, softmax_columns
from txscore.operators.reshape import union_by_name


def get_max_scores(scores_df: DataFrame) -> DataFrame:
    """Return the highest finite `score` per `model_name` and `app_id` in a score log, or null if there is none."""
    return scores_df.groupBy("model_name", KEY).agg(
        F.max(finite_or_null("score")).alias("score")
    )


def pivot_scores(
    scores_df: DataFrame, models: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Pivot a batch or streaming score log to one row per `app_id`, with each model's highest finite score.

    `models_seen` counts the models that logged a row for the application, even if the score is null or non-finite.
    """
    filtered_df = scores_df.filter(col("model_name").isin(list(models))).withColumn(
        "score", finite_or_null("score")
    )
    max_score_exprs = [
        f"max(IF(model_name = {literal(model)}, score, NULL)) AS {quoted(model)}"
        for model in models
    ]
    model_count_expr = " + ".join(
        f"max(int(model_name = {literal(model)}))" for model in models
    )
    return filtered_df.groupBy(KEY).agg(
        *map(expr, max_score_exprs), expr(f"{model_count_expr} AS models_seen")
    )


def get_complete_scores(
    scores_df: DataFrame, models: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Return scores for applications logged by every model. Equivalent to an inner join, in a single shuffle."""
    return (
        pivot_scores(scores_df, models)
        .filter(col("models_seen") == len(models))
        .drop("models_seen")
    )


def join_score_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Inner-join per-model tables of (id, score) using `get_complete_scores`."""
    log_dfs = [
        table.toDF(KEY, "score").withColumn("model_name", lit(model))
        for model, table in tables.items()
    ]
    return get_complete_scores(union_by_name(log_dfs), list(tables))


def rank_blend(
    scores_df: DataFrame,
    trees: Sequence[str] = TREE_SCORE_COLUMNS,
    networks: Sequence[str] = NETWORK_SCORE_COLUMNS,
    also_rank: Sequence[str] = (),
    ranker: Callable[[DataFrame, str, Sequence[str]], DataFrame] = rank_columns,
) -> DataFrame:
    """Compute the rank-averaged blend of a DataFrame with one score column per model.

    Adds `mean_boosting` (the mean tree score) and its rank `boost_rank`, `<name>_rank` for each network
    and each column in `also_rank`, and `blend`, the mean of the tree and network ranks. Means ignore nulls.
    """
    averaged_df = scores_df.withColumn("mean_boosting", row_mean(trees))
    ranked_df = ranker(averaged_df, KEY, ["mean_boosting", *networks, *also_rank])
    renamed_df = ranked_df.withColumnRenamed("mean_boosting_rank", "boost_rank")
    return renamed_df.withColumn(
        "blend", row_mean(["boost_rank", *(f"{network}_rank" for network in networks)])
    )


def rank_blend_with_details(
    scores_df: DataFrame,
    trees: Sequence[str] = TREE_SCORE_COLUMNS,
    networks: Sequence[str] = NETWORK_SCORE_COLUMNS,
) -> DataFrame:
    """Run `rank_blend` and include each model's softmax weight and rank. Networks use prefixes `nn_1`, `nn_2`, ..."""
    blended_df = rank_blend(
        softmax_columns(scores_df, [*trees, *networks]),
        trees,
        networks,
        also_rank=trees,
    )
    prefixes = {network: f"nn_{n}" for n, network in enumerate(networks, 1)} | {
        tree: tree for tree in trees
    }
    detail_cols = (
        col(f"{model}_{suffix}").alias(f"{prefix}_{suffix}")
        for model, prefix in prefixes.items()
        for suffix in ("soft", "rank")
    )
    return blended_df.select(
        KEY, *trees, *networks, *detail_cols, "mean_boosting", "boost_rank", "blend"
    )
