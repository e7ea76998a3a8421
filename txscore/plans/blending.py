"""Jobs that rank and blend logged model scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, split

from txscore.layout import KEY, NETWORK_MEMBERS, SCORE_COLUMNS, TREE_MEMBERS
from txscore.models.calibration import (
    fit_isotonic_calibration,
    with_calibrated_probability,
)
from txscore.models.linear import fit_blend_weights
from txscore.operators.blend_analysis import run_forward_selection
from txscore.operators.blending import (
    get_max_scores,
    get_complete_scores,
    rank_blend_with_details,
    rank_blend,
)
from txscore.operators.labels import labelled
from txscore.operators.ranking import average_rank, estimate_rank_columns, softmax
from txscore.runtime import run_concurrently, materialize, resolve_output_dir
from txscore.sources import files
from txscore.sources.csv import FINAL_FILE, ScoreFile
from txscore.sources.lines import (
    get_accepted_lines,
    parse_score_lines,
    read_lines,
    get_rejected_lines,
)
from txscore.sources.tables import create_constant_table, read_table
from txscore.sources.versions import Table

MODEL_BY_FILE = {
    member.file: member.column for member in TREE_MEMBERS + NETWORK_MEMBERS
}


def blend_score_files(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Rank-blend the seven delivered score files into the final file, quarantining malformed lines."""
    lines = read_table(spark, data, "score_lines").filter(
        col("file_name").isin(*MODEL_BY_FILE)
    )
    _require_score_files(
        {row.file_name for row in lines.select("file_name").distinct().collect()}
    )
    return _blend_parsed_lines(
        parse_score_lines(lines), resolve_output_dir(spark, output, "blend")
    )


def blend_score_folder(
    spark: SparkSession, folder: str, output: str, quotes: bool = False
) -> DataFrame:
    """Blend the seven plain or versioned CSV score files in `folder`, quarantining malformed lines."""
    _require_score_files(set(files.list_entry_names(spark, folder)))
    latest_versions = {
        name: ScoreFile(spark, f"{folder}/{name}").latest() for name in MODEL_BY_FILE
    }
    lines = read_lines(
        spark,
        [
            version.path if version else f"{folder}/{name}"
            for name, version in latest_versions.items()
        ],
    )
    entry_name = get(
        split(concat_ws("/", "folder", "file_name"), "/"),
        len(files.qualify_path(spark, folder).split("/")),
    )
    return _blend_parsed_lines(
        parse_score_lines(lines, any_id=True, quotes=quotes), output, entry_name
    )


def rank_blend_detail(spark: SparkSession, data: str) -> DataFrame:
    """Return the blended rank as `flag`, along with the underlying scores, softmax weights and ranks."""
    return rank_blend_with_details(
        get_complete_scores(read_table(spark, data, "model_scores"))
    ).withColumnRenamed("blend", "flag")


def approx_rank_blend(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the blended rank to within 0.1% of the application count, using sketches to avoid a global sort."""
    blended = rank_blend(
        get_complete_scores(read_table(spark, data, "model_scores")),
        ranker=estimate_rank_columns,
    )
    return blended.select(KEY, "mean_boosting", col("blend").alias("flag"))


def score_average_ranks(spark: SparkSession, data: str) -> DataFrame:
    """Compute each application's exact rank per model, assigning tied scores their average rank."""
    scores = get_max_scores(read_table(spark, data, "model_scores"))
    return average_rank(scores, KEY, ["model_name"], "score", "score_rank")


def score_softmax(spark: SparkSession, data: str) -> DataFrame:
    """Convert each model's scores to softmax weights that sum to one across all applications."""
    return softmax(
        get_max_scores(read_table(spark, data, "model_scores")), "model_name", "score"
    )


def blend_weights_fit(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Fit and save weights for the blend's four ranks, as an alternative to equal weighting."""
    weights = fit_blend_weights(_load_fully_scored(spark, data))
    return (
        Table(
            spark, f"{resolve_output_dir(spark, output, 'blend-weights')}/blend_weights"
        )
        .replace(weights)
        .read()
    )


def blend_forward_selection(spark: SparkSession, data: str) -> DataFrame:
    """Run greedy forward selection, adding the model that maximises the blend's validation ROC AUC in each round."""
    return run_forward_selection(
        _load_fully_scored(spark, data, "val")
    ).withColumnRenamed("step", "round_no")


def blend_calibration(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Fit and save an isotonic calibration from blended rank to default probability, then apply it to all rows."""
    output = resolve_output_dir(spark, output, "calibration")
    blended = materialize(load_blended_scores(spark, data))
    steps = fit_isotonic_calibration(
        blended.join(labelled(read_table(spark, data, "applications"), "train"), KEY),
        "blend",
    )
    calibration = create_constant_table(
        spark, steps, "lowest_blend double, probability double"
    )
    Table(spark, f"{output}/calibration").replace(calibration)
    return with_calibrated_probability(blended, "blend", steps)


def load_blended_scores(spark: SparkSession, data: str) -> DataFrame:
    """Load and blend the logged scores, dropping applications whose `blend` is null."""
    blended = rank_blend(get_complete_scores(read_table(spark, data, "model_scores")))
    return blended.select(KEY, "blend").filter("blend IS NOT NULL")


def _require_score_files(delivered_files: set[str]) -> None:
    if missing_files := [name for name in MODEL_BY_FILE if name not in delivered_files]:
        raise FileNotFoundError(
            f"score files were not delivered: {', '.join(missing_files)}"
        )


def _blend_parsed_lines(
    parsed_lines: DataFrame, output: str, file_name_col: Column | str = "file_name"
) -> DataFrame:
    spark = parsed_lines.sparkSession

    def quarantine_rejected_lines() -> None:
        Table(spark, f"{output}/quarantine").replace(get_rejected_lines(parsed_lines))

    def blend_accepted_lines() -> DataFrame:
        scores = (
            get_accepted_lines(parsed_lines)
            .select(KEY, file_name_col, "score")
            .toDF(KEY, "model_name", "score")
        )
        return rank_blend(get_complete_scores(scores.replace(MODEL_BY_FILE))).select(
            KEY, col("blend").alias("flag")
        )

    _, blended = run_concurrently(
        spark, lambda task: task(), [quarantine_rejected_lines, blend_accepted_lines]
    )
    return ScoreFile(spark, f"{output}/{FINAL_FILE}").replace(blended).read()


def _load_fully_scored(spark: SparkSession, data: str, *datasets: str) -> DataFrame:
    labels = labelled(read_table(spark, data, "applications"), *datasets).select(
        KEY, "flag"
    )
    return (
        get_complete_scores(read_table(spark, data, "model_scores"))
        .dropna(subset=list(SCORE_COLUMNS))
        .join(labels, KEY)
    )
