"""Run any job by name: ``python -m shoptrail <job> --data <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from shoptrail import catalog
from shoptrail.plans.inputs import WAREHOUSE_SETTING, RawLogRequiredError
from shoptrail.session import build_session
from shoptrail.sinks.database import Database
from shoptrail.sinks.reports import JobRun
from shoptrail.sources.feeds import FeedConfig, KafkaTopic
from shoptrail.streaming.runner import StreamConfig
from shoptrail.tasks import InvalidTask, Task

# Converters from CLI strings to job arguments, keyed by the type of the parameter's default.
_CONVERTERS = {int: int, float: float, str: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(settings=dict(options.set))
    if getattr(options, "warehouse", None):
        spark.conf.set(WAREHOUSE_SETTING, options.warehouse)
    try:
        result = options.job(
            spark, options.data, **_build_job_arguments(spark, options)
        )
    except (InvalidTask, RawLogRequiredError) as error:
        parser.error(str(error))
    if result is None:
        return
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream analytics jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(catalog.discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: catalog.Job) -> None:
    add = subparser.add_argument
    parameters = inspect.signature(job).parameters
    add(
        "--data",
        required=True,
        help="the folder of the raw tables, or catalog:<database>",
    )
    add("--save", metavar="FOLDER", help="write the result to this new Parquet folder")
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --save",
    )
    add(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("SPARK_SETTING", "VALUE"),
    )
    if "task" in parameters:
        add(
            "--task",
            type=_task,
            default=parameters["task"].default,
            help="JSON, or @<JSON file>",
        )
    if "run" in parameters:
        add(
            "--task-id",
            help="the id to file the run under; repeat it to resume a failed run",
        )
    if parameters.keys() & {"run", "setup"}:
        add(
            "--output",
            required=True,
            metavar="FOLDER",
            help="for reports, tables and checkpoints",
        )
    if parameters.keys() & {"run", "setup", "database"}:
        add("--jdbc-url", help="keep reports and serving tables in this database")
        add(
            "--jdbc-properties",
            type=Path,
            metavar="FILE",
            help="JSON with user, password, ...",
        )
    if "setup" in parameters:
        add(
            "--interval",
            help="keep running with this pause between batches, such as '5 seconds'",
        )
        add(
            "--files-per-batch",
            type=int,
            help="take at most this many input files per batch",
        )
    else:
        add(
            "--warehouse",
            metavar="FOLDER",
            help="take typed actions from this loaded warehouse",
        )
    if parameters.keys() & {"setup", "topic"}:
        add(
            "--kafka",
            nargs=2,
            metavar=("SERVERS", "TOPIC"),
            help="the topic of the ad feed",
        )
    for name, parameter in parameters.items():
        if converter := _CONVERTERS.get(type(parameter.default)):
            flag = f"--{name.replace('_', '-')}"
            add(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_job_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    cli_args = vars(options)
    param_names = list(inspect.signature(options.job).parameters)[2:]
    dependencies = {
        "database": None,
        "topic": KafkaTopic(*cli_args["kafka"]) if cli_args.get("kafka") else None,
    }
    if cli_args.get("jdbc_url"):
        jdbc_properties = options.jdbc_properties and json.loads(
            options.jdbc_properties.read_text()
        )
        dependencies["database"] = Database(spark, options.jdbc_url, jdbc_properties)
    if "run" in param_names:
        dependencies["run"] = JobRun(
            spark, options.output, options.task_id, dependencies["database"]
        )
        print(f"task id: {dependencies['run'].task_id}")
    if "setup" in param_names:
        feed_config = FeedConfig(
            options.interval, options.files_per_batch, dependencies["topic"]
        )
        dependencies["setup"] = StreamConfig(
            options.output, feed_config, dependencies["database"]
        )
    return {
        name: value
        for name, value in (cli_args | dependencies).items()
        if name in param_names
    }


def _task(text: str) -> Task:
    try:
        return Task.from_json(
            Path(text[1:]).read_text("utf-8") if text.startswith("@") else text
        )
    except (InvalidTask, OSError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
