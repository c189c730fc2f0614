"""Command-line interface: ``python -m evenhand COMMAND``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from evenhand.cluster import session_builder
from evenhand.datasets import DATASETS, Dataset
from evenhand.defaults import LOGIT_MODELS, MITIGATED_MODELS, NUM_TREES
from evenhand.models.base import Model
from evenhand.models.learners import Boosting, Forest, build_model_suite
from evenhand.models.store import ServingLocation
from evenhand.plans import release
from evenhand.plans.fairness import fairness_records
from evenhand.plans.loading import load_csv_folder
from evenhand.plans.preparation import FileSource, Source, TableSource, UploadSource
from evenhand.plans.serving import score_request_table
from evenhand.plans.stage import get_latest_output
from evenhand.plans.study import STAGES, Study
from evenhand.queries.inputs import all_labels
from evenhand.streaming.impact import CompanyImpactMonitor
from evenhand.streaming.requests import RequestScorer, WeeklyParityMonitor
from evenhand.streaming.scores import FairnessMonitor, ScoreUpserter
from evenhand.streaming.uploads import UploadLoader

_STREAM_JOBS = {
    "uploads": UploadLoader,
    "impact": CompanyImpactMonitor,
    "requests": RequestScorer,
    "parity": WeeklyParityMonitor,
    "scores": ScoreUpserter,
    "fairness": FairnessMonitor,
}


def _build_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.tables:
        return TableSource(spark, options.tables)
    if options.lines:
        return UploadSource(spark.read.parquet(options.lines))
    return FileSource(
        spark, {dataset.name: path for dataset, path in zip(DATASETS, options.csv)}
    )


def _served(spark: SparkSession, path: str) -> dict[str, Model]:
    published = ServingLocation(spark, path).load(dataset.name for dataset in DATASETS)
    if not published:
        raise FileNotFoundError(f"No model is published at {path}.")
    return {route: entry.model for route, entry in published.items()}


def _select_datasets(options: argparse.Namespace) -> list[Dataset]:
    datasets_by_table = {dataset.table: dataset for dataset in DATASETS}
    for table, column, privileged in options.protect:
        if table not in datasets_by_table:
            raise ValueError(
                f"--protect takes one of {list(datasets_by_table)}, not {table}."
            )
        datasets_by_table[table] = datasets_by_table[table].protecting(
            column, privileged
        )
    return list(datasets_by_table.values())


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    [dataset] = [dataset for dataset in DATASETS if dataset.table == options.table]
    loaded = load_csv_folder(spark, options.csv, dataset.fields, options.output)
    loaded.table("quarantine").groupBy("problem", "missing_column").count().show(
        truncate=False
    )
    print(loaded.path)


def _run_study(spark: SparkSession, options: argparse.Namespace) -> None:
    learners = build_model_suite(
        trees=options.trees,
        forest_depth=options.forest_depth,
        forest_leaf_size=options.forest_leaf_size,
        boosting_leaf_size=options.boosting_leaf_size,
    )
    source = _build_source(spark, options)
    datasets = _select_datasets(options)
    study = Study(
        spark, source, options.output, datasets, learners, bool(options.tables)
    )
    if options.stage is None:
        study.prepare(rerun=options.rerun)
        study.run().sort("dataset", "model").show(truncate=False)
    else:
        getattr(study, options.stage)(rerun=options.rerun)
        print(get_latest_output(spark, f"{options.output}/{options.stage}").path)


def _run_release(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.job == "evaluate_fairness":
        model_sets = release.load_model_sets(spark, options.tables, LOGIT_MODELS)
        print(release.evaluate_fairness(spark, model_sets, options.output).path)
    elif options.job == "explain":
        model_sets = release.load_model_sets(spark, options.tables)
        print(release.explain(spark, model_sets, options.output).path)
    else:
        model_sets = release.load_model_sets(spark, options.tables, MITIGATED_MODELS)
        release.publish(model_sets, ServingLocation(spark, options.output)).show(
            truncate=False
        )


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    requests = spark.read.parquet(options.requests)
    score_request_table(requests, _served(spark, options.serving), options.output)
    print(f"{get_latest_output(spark, options.output).path}/responses")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_args = []
    if "serving" in options:
        job_args = [_served(spark, options.serving), options.forget_after]
    elif "tables" in options:
        job_args = [all_labels(spark, options.tables)]
    job = _STREAM_JOBS[options.job](spark, options.output, *job_args)
    job.start(
        options.source, options.files_per_batch, options.until_idle
    ).awaitTermination()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    for row in (
        fairness_records(spark, options.location).sort("dataset", "model").collect()
    ):
        print(row.json_record)


def _add_stream_jobs(stream_parser: argparse.ArgumentParser) -> None:
    jobs = stream_parser.add_subparsers(dest="job", required=True)
    for name, job_class in _STREAM_JOBS.items():
        job = jobs.add_parser(name, help=job_class.__doc__.splitlines()[0])
        job.add_argument(
            "--source", required=True, help="folder in which Parquet files arrive"
        )
        job.add_argument(
            "--output", required=True, help="folder for the result and checkpoint"
        )
        job.add_argument("--files-per-batch", type=int, default=1000)
        job.add_argument(
            "--until-idle", action="store_true", help="stop after the present files"
        )
        if job_class in (RequestScorer, WeeklyParityMonitor):
            job.add_argument(
                "--serving", required=True, help="folder of the published models"
            )
            job.add_argument(
                "--forget-after", help="longest wait for a repeat, such as '7 days'"
            )
        if job_class is FairnessMonitor:
            job.add_argument(
                "--tables", required=True, help="folder of the records' tables"
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="evenhand")
    commands = parser.add_subparsers(required=True)

    study = commands.add_parser(
        "study", help="run or resume the study, or one of its stages"
    )
    study.set_defaults(run=_run_study)
    source = study.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tables", help="folder with applications.parquet and candidates.parquet"
    )
    source.add_argument("--lines", help="Parquet table of uploaded CSV lines")
    source.add_argument(
        "--csv", nargs=2, metavar=("APPLICATIONS", "CANDIDATES"), help="CSV files"
    )
    study.add_argument("--output", required=True, help="folder for all stages")
    study.add_argument("--stage", choices=STAGES)
    study.add_argument("--rerun", action="store_true", help="redo finished work")
    study.add_argument("--trees", type=int, default=NUM_TREES)
    study.add_argument(
        "--forest-depth", type=int, default=Forest.depth, help="at most 30"
    )
    study.add_argument("--forest-leaf-size", type=int, default=Forest.min_leaf_size)
    study.add_argument("--boosting-leaf-size", type=int, default=Boosting.min_leaf_size)
    study.add_argument(
        "--protect",
        nargs=3,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN", "PRIVILEGED"),
        help="compare other groups than the genders, as in: candidates age 'age < 40'",
    )

    load = commands.add_parser(
        "load", help="load a folder of CSV files by their headers"
    )
    load.set_defaults(run=_run_load)
    load.add_argument("table", choices=[dataset.table for dataset in DATASETS])
    load.add_argument("--csv", required=True, help="folder of CSV files")
    load.add_argument(
        "--output", required=True, help="folder for the records and the quarantine"
    )

    release_parser = commands.add_parser(
        "release", help="run a job on the stored models"
    )
    release_parser.set_defaults(run=_run_release)
    release_parser.add_argument(
        "job", choices=["evaluate_fairness", "explain", "publish"]
    )
    release_parser.add_argument(
        "--tables", required=True, help="folder of the record and model tables"
    )
    release_parser.add_argument("--output", required=True)

    score = commands.add_parser("score", help="answer a table of requests")
    score.set_defaults(run=_run_score)
    score.add_argument("--requests", required=True, help="Parquet table of requests")
    score.add_argument(
        "--serving", required=True, help="folder of the published models"
    )
    score.add_argument("--output", required=True)

    stream = commands.add_parser("stream", help="run a streaming job")
    stream.set_defaults(run=_run_stream)
    _add_stream_jobs(stream)

    report = commands.add_parser(
        "report", help="print stored fairness metrics as JSON records"
    )
    report.set_defaults(run=_report)
    report.add_argument("location", help="output folder of a fairness evaluation")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), options
        )
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(str(error)) from error
