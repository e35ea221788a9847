"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import Any, get_args, get_origin

from marketbars.registry import Job, get_all_jobs
from marketbars.session import build_session
from marketbars.sources.catalog_tables import CatalogTable
from marketbars.sources.inputs import Inputs
from marketbars.sources.jdbc import JdbcTable
from marketbars.sources.tables import FolderTable, Table
from marketbars.sources.topics import PRICE_TOPIC, FolderTopic, KafkaTopic, Topic

_KAFKA_SCHEME = "kafka://"
_TABLE_HELP = "a JDBC URL or a folder written by a job"
_TOPIC_HELP = f"{_KAFKA_SCHEME}HOST:PORT[,HOST:PORT] or a folder of records"
_PARAMETER_HELP = {
    "out_dir": "folder for the job's tables and checkpoint",
    "table": f"the table to write: {_TABLE_HELP}",
    "topic": f"the topic to publish to: {_TOPIC_HELP}",
    "schema_file": "the message schema as a JSON file",
    "register_as": "name of the bucketed table in Spark's catalog",
    "model_dir": "a new folder to save the trained model in",
    "follow": "keep running until stopped",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show the first rows of its result or save it all as Parquet."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketbars").setLevel(logging.INFO)
    job = get_all_jobs()[options.job]
    result_df = job(
        build_session(f"marketbars {options.job}"), **get_job_arguments(job, options)
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each registered job."""
    parser = argparse.ArgumentParser(
        prog="marketbars", description="Jobs on daily stock prices."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            allow_abbrev=False,
        )
        for param in _get_job_parameters(job):
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_build_option_kwargs(param)
            )
        _add_common_options(subparser)
    return parser


def get_job_arguments(job: Job, options: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments, including `source`, from the parsed options."""
    job_kwargs = {
        param.name: getattr(options, param.name) for param in _get_job_parameters(job)
    }
    for name, resolve in (("table", _table), ("topic", _resolve_topic)):
        if name in job_kwargs:
            job_kwargs[name] = resolve(job_kwargs[name], options)
    job_kwargs["source"] = Inputs(
        folder=options.data_dir,
        prices=options.from_catalog or _table(options.from_table, options),
        topic=_resolve_topic(options.from_topic, options),
        files_per_batch=options.files_per_batch,
        symbols=options.only_symbols,
        dates=options.only_dates and tuple(options.only_dates),
    )
    return job_kwargs


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("input").add_argument
    add("--data-dir", metavar="FOLDER", help="folder of the input tables")
    add("--from-table", metavar="TABLE", help=f"read prices from {_TABLE_HELP}")
    add(
        "--from-catalog",
        type=CatalogTable,
        metavar="NAME",
        help="read prices from a Spark table",
    )
    add("--from-topic", metavar="TOPIC", help=f"read messages from {_TOPIC_HELP}")
    add(
        "--files-per-batch", type=int, metavar="N", help="most files in one micro-batch"
    )
    add(
        "--only-symbols",
        nargs="+",
        default=(),
        metavar="SYMBOL",
        help="batch jobs: these symbols",
    )
    add(
        "--only-dates",
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "END"),
        help="batch jobs: stored prices from START until before END",
    )

    add = parser.add_argument_group("connections").add_argument
    add(
        "--table-name",
        default="stock_prices",
        help="database table (default: %(default)s)",
    )
    add("--topic-name", default=PRICE_TOPIC, help="topic (default: %(default)s)")
    for connector in ("jdbc", "kafka"):
        add(
            f"--{connector}-options",
            type=lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
            default={},
            metavar="FILE",
            help="JSON file of connector options, such as credentials",
        )

    add = parser.add_argument_group("result").add_argument
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print (default: %(default)s)",
    )
    add(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading session and source."""
    return list(inspect.signature(job).parameters.values())[2:]


def _build_option_kwargs(param: inspect.Parameter) -> dict[str, Any]:
    param_type = param.annotation
    kwargs = {"help": _PARAMETER_HELP.get(param.name, "default: %(default)s")}
    if param_type is bool:
        return {**kwargs, "action": "store_true"}
    if get_origin(param_type) is Sequence:
        param_type, kwargs["nargs"] = get_args(param_type)[0], "+"
    converter = {int: int, float: float, date: date.fromisoformat}.get(param_type, str)
    return {**kwargs, "type": converter, "default": param.default}


def _table(location: str | None, options: argparse.Namespace) -> Table | None:
    if location is None:
        return None
    if location.startswith("jdbc:"):
        return JdbcTable(location, options.table_name, options.jdbc_options)
    return FolderTable(location)


def _resolve_topic(location: str | None, options: argparse.Namespace) -> Topic | None:
    if location is None:
        return None
    if location.startswith(_KAFKA_SCHEME):
        servers = location.removeprefix(_KAFKA_SCHEME)
        return KafkaTopic(servers, options.topic_name, options.kafka_options)
    return FolderTopic(location, options.topic_name, options.files_per_batch)
