"""Isotonic calibration, which maps scores to monotonically non-decreasing default probabilities."""

from typing import NamedTuple

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txscore.functions.arrays import lookup
from txscore.operators.metrics import count_classes_by_score
from txscore.operators.ordering import with_bucket_index
from txscore.runtime import materialize


class CalibrationStep(NamedTuple):
    """The calibrated probability for scores from `lowest_score` up to the start of the next step."""

    lowest_score: float
    probability: float


def fit_isotonic_calibration(
    examples: DataFrame, score_col: str
) -> list[CalibrationStep]:
    """Fit a non-decreasing step function of `score_col` to `flag` by least squares. Empty input returns no steps.

    Rows with equal scores are aggregated first. MLlib then pools adjacent violators within each score range in its
    own task, so only the few remaining steps have to be merged.
    """
    counts = materialize(count_classes_by_score(examples, [], score_col))
    if counts.isEmpty():
        return []
    training_df = counts.selectExpr(
        score_col,
        "double(repaid + defaults) AS weight",
        "defaults / (repaid + defaults) AS label",
    )
    model = IsotonicRegression(featuresCol=score_col, weightCol="weight").fit(
        training_df
    )
    steps: list[CalibrationStep] = []
    for boundary, probability in zip(model.boundaries, model.predictions):
        if not steps or probability > steps[-1].probability:
            steps.append(CalibrationStep(float(boundary), float(probability)))
    return steps


def with_calibrated_probability(
    df: DataFrame, score_col: str, steps: list[CalibrationStep]
) -> DataFrame:
    """Add a calibrated `probability` column. Scores below the first step use that step's probability."""
    if not steps:
        return df.withColumn("probability", lit(None).cast("double"))
    bucketed = with_bucket_index(
        df, score_col, [step.lowest_score for step in steps[1:]], "_step"
    )
    probability = lookup((step.probability for step in steps), "double", col("_step"))
    return bucketed.withColumn("probability", probability).drop("_step")
