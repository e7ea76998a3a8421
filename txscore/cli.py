"""Command-line interface. See `python -m txscore --help`."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from txscore import plans
from txscore.layout import NETWORK_MEMBERS
from txscore.models.epochs import LocalBatches, TrainingSettings
from txscore.models.optimiser import OPTIMISERS
from txscore.plans.blending import blend_score_folder
from txscore.plans.end_to_end import score_applications, score_export
from txscore.plans.ingest import load_application_folder, load_export
from txscore.plans.training import network_train_resumable
from txscore.runtime import build_session
from txscore.sources.versions import Table


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in `txscore.plans` by name: public functions that require exactly `spark` and `data`."""
    module_names = (
        info.name for info in pkgutil.iter_modules(plans.__path__, "txscore.plans.")
    )
    modules = (
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("_sql")
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _required_parameters(job) == ["spark", "data"]
    }


def run_job(spark: SparkSession, job: str, data: str, output: str) -> DataFrame:
    """Run a job by name and publish its result to `output/result`."""
    job_fn = discover_jobs()[job]
    paths = (
        (data, output) if "output" in inspect.signature(job_fn).parameters else (data,)
    )
    return Table(spark, f"{output}/result").replace(job_fn(spark, *paths)).read()


def train_network(
    spark: SparkSession,
    data: str,
    output: str,
    model: str,
    epochs: int,
    optimiser: str,
    rate: float | None,
    dropout: float,
    **batching,
) -> DataFrame:
    """Run sharded training on a stored network and publish its per-epoch scores to `output/result`."""
    optim = OPTIMISERS[optimiser]() if rate is None else OPTIMISERS[optimiser](rate)
    settings = TrainingSettings(optim, LocalBatches(**batching), dropout)
    scores_df = network_train_resumable(spark, data, output, model, epochs, settings)
    return Table(spark, f"{output}/result").replace(scores_df).read()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
    else:
        command(build_session(), **options).show()


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters
    return [
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txscore", description="Credit-risk scoring from card transactions."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe every job").set_defaults(command=None)

    score = subparsers.add_parser(
        "score", help="score applications from raw transactions and blend the models"
    )
    score.add_argument(
        "--histories",
        help="a split log from history_store_build, to read in place of the log",
    )
    score.set_defaults(command=score_applications)

    export = subparsers.add_parser(
        "score-export", help="the same from a folder of parts and CSV request files"
    )
    export.add_argument(
        "--transactions", required=True, help="folder of Parquet entries named part*"
    )
    export.add_argument(
        "--requests", required=True, help="folder of CSV files of app_id and product"
    )
    export.set_defaults(command=score_export)

    for command in (score, export):
        command.add_argument(
            "--models", required=True, help="folder of a model release"
        )
        command.add_argument(
            "--resume",
            action="store_true",
            help="go on from the stages that the last run finished",
        )
        command.add_argument(
            "--legacy-labels",
            action="store_true",
            help="feed the trees the shifted amount features",
        )

    load = subparsers.add_parser(
        "load-applications",
        help="parse CSV application files and set broken lines aside",
    )
    load.add_argument("--folder", required=True, help="folder of the application files")
    load.add_argument(
        "--quotes", action="store_true", help="fields may be in double quotes"
    )
    load.set_defaults(command=load_application_folder)

    ingest = subparsers.add_parser(
        "load-export",
        help="load parts whose schemas differ, and quoted application files",
    )
    ingest.add_argument(
        "--folder",
        required=True,
        help="folder of Parquet entries named part* and of CSV files",
    )
    ingest.add_argument(
        "--leading-fields", type=int, default=0, help="fields to ignore before app_id"
    )
    ingest.set_defaults(command=load_export)

    train = subparsers.add_parser(
        "train-network", help="train a stored network further; a stopped run is resumed"
    )
    train.add_argument(
        "--model", default=NETWORK_MEMBERS[2].model, help="its name in network_weights"
    )
    train.add_argument("--epochs", type=int, default=1)
    train.add_argument("--optimiser", choices=OPTIMISERS, default="adam")
    train.add_argument(
        "--rate", type=float, help="learning rate, if not the optimiser's own"
    )
    train.add_argument("--dropout", type=float, default=TrainingSettings.dropout)
    batching = train.add_argument_group("batching", LocalBatches.__doc__)
    for name, default in asdict(LocalBatches()).items():
        batching.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )
    train.set_defaults(command=train_network)

    blend = subparsers.add_parser("blend", help="blend seven CSV score files by rank")
    blend.add_argument("--folder", required=True, help="folder of the score files")
    blend.add_argument(
        "--quotes", action="store_true", help="fields may be in double quotes"
    )
    blend.set_defaults(command=blend_score_folder)

    run = subparsers.add_parser("run", help="run any job and publish its result")
    run.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="JOB", help="a name from 'list'"
    )
    run.set_defaults(command=run_job)

    for command in (score, train, run):
        command.add_argument("--data", required=True, help="folder of the input tables")
    for command in (score, export, load, ingest, train, blend, run):
        command.add_argument("--output", required=True, help="folder to publish in")
    return parser
