"""Command-line interface for running jobs and plans."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from ticklake.commands import BATCH_JOBS, STREAMING_JOBS
from ticklake.commands.deployment import Deployment
from ticklake.plans.catalog import PLANS
from ticklake.session import build_session
from ticklake.settings import Settings, SettingsError
from ticklake.streaming.runtime import ProgressLogger, await_all_queries


def main(
    argv: Sequence[str] | None = None, environment: Mapping[str, str] = os.environ
) -> None:
    """Run one job or plan."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ticklake").setLevel(logging.INFO)
    try:
        arguments.run(arguments, Settings(environment))
    except SettingsError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _create_session(name: str, settings: Settings, *paths: str) -> SparkSession:
    """Create a Spark session with access to the configured storage and the given ``paths``."""
    spark_conf = {
        "spark.log.level": settings.get("SPARK_LOG_LEVEL", "WARN"),
        # Wide silver has a column for each JSON key, and keys may differ only by case.
        "spark.sql.caseSensitive": "true",
    }
    if packages := settings.connector_packages(*paths):
        spark_conf["spark.jars.packages"] = ",".join(packages)
    return build_session(
        f"ticklake {name}", spark_conf | settings.spark_settings(*paths)
    )


def _run_streaming_job(arguments: argparse.Namespace, settings: Settings) -> None:
    spark = _create_session(arguments.command, settings)
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        await_all_queries(arguments.job(Deployment(spark, settings, arguments.drain)))
    finally:
        spark.streams.removeListener(listener)


def _run_batch_job(arguments: argparse.Namespace, settings: Settings) -> None:
    spark = _create_session(arguments.command, settings)
    arguments.job(Deployment(spark, settings))


def _run_plan(arguments: argparse.Namespace, settings: Settings) -> None:
    spark = _create_session(
        arguments.name, settings, arguments.data, arguments.output or ""
    )
    result = PLANS[arguments.name](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _list_plans(arguments: argparse.Namespace, settings: Settings) -> None:
    for name, plan in PLANS.items():
        print(f"{name:28}{_docstring_summary(plan)}")


def _describe_plan(arguments: argparse.Namespace, settings: Settings) -> None:
    print(inspect.getdoc(PLANS[arguments.name]))


def _build_parser() -> argparse.ArgumentParser:
    description = "Run a job of the tick lake. Settings come from the environment."
    parser = argparse.ArgumentParser(prog="ticklake", description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, summary: str, **defaults) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(**defaults)
        return subparser

    for name, job in STREAMING_JOBS.items():
        stream_parser = add_command(
            name, _docstring_summary(job), run=_run_streaming_job, job=job
        )
        stream_parser.add_argument(
            "--drain", action="store_true", help="stop once caught up"
        )
    for name, job in BATCH_JOBS.items():
        add_command(name, _docstring_summary(job), run=_run_batch_job, job=job)

    add_command("plans", "List the plans.", run=_list_plans)
    describe_parser = add_command(
        "describe", "Say what a plan returns and why.", run=_describe_plan
    )
    describe_parser.add_argument("name", choices=PLANS, metavar="PLAN")
    run_parser = add_command(
        "run", "Run a plan over recorded data or over silver.", run=_run_plan
    )
    run_parser.add_argument("name", choices=PLANS, metavar="PLAN")
    run_parser.add_argument("data", help="a folder of recordings, or the silver folder")
    run_parser.add_argument(
        "--output", help="a new folder for the result; else some rows are shown"
    )
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
