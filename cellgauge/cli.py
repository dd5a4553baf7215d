"""Command-line interface. Run `python -m cellgauge <command>` or pass the same arguments to `spark-submit`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from cellgauge.catalog import Job, jobs
from cellgauge.feeds import FEEDS
from cellgauge.session import build_session
from cellgauge.sinks.snapshots import list_obsolete_folders
from cellgauge.sources.landing import Landing
from cellgauge.sources.topics import KafkaTopics
from cellgauge.streaming.intakes import INTAKES_BY_FOLDER, Intake
from cellgauge.streaming.loader import load_tables
from cellgauge.streaming.publisher import Outputs, publish
from cellgauge.streaming.restore import restore_indices
from cellgauge.streaming.router import start_router

logger = logging.getLogger(__name__)

_DATA_HELP = "the folder of tables"
_LANDING_HELP = "a folder with one subfolder of plain files for each FOLDER"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session or a new one. Failures propagate as exceptions."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs(args.job)
        return
    if args.command == "run":
        try:
            args.arguments = parse_job_arguments(jobs()[args.job], args.set)
        except ValueError as error:
            parser.error(str(error))
    if args.command == "publish" and args.archive and not args.landing:
        parser.error("--archive needs --landing")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cellgauge").setLevel(logging.INFO)
    if spark:
        args.run(spark, args)
        return
    with build_session(f"cellgauge {args.command}", dict(args.conf)) as spark:
        try:
            args.run(spark, args)
        finally:
            for query in spark.streams.active:
                query.stop()


def parse_job_arguments(
    job_func: Job, pairs: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Convert `(name, value)` pairs to keyword arguments using the job's type annotations."""
    annotations = {
        parameter.name: parameter.annotation
        for parameter in _get_job_parameters(job_func)
    }
    arguments = {}
    for name, raw_value in pairs:
        if name not in annotations:
            raise ValueError(
                f"{job_func.__name__} has no parameter {name}; it has {sorted(annotations)}."
            )
        if typing.get_origin(annotations[name]) is Collection:
            arguments[name] = (*arguments.get(name, ()), raw_value) if raw_value else ()
        else:
            param_type, *_ = typing.get_args(annotations[name]) or [annotations[name]]
            arguments[name] = (
                datetime.fromisoformat(raw_value)
                if param_type is datetime
                else param_type(raw_value)
            )
    return arguments


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cellgauge", description="LTE performance data on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        _add_key_value_option(
            command, "--conf", "a Spark setting, which overrides the recommended one"
        )
        command.set_defaults(run=handler)
        return command

    list_cmd = subparsers.add_parser(
        "list", help="list the ready-made jobs, or describe one"
    )
    list_cmd.add_argument("job", nargs="?", choices=jobs(), metavar="JOB")

    run_cmd = add_command("run", _run_job, "run a ready-made job on a folder of tables")
    run_cmd.add_argument("job", choices=jobs(), metavar="JOB")
    run_cmd.add_argument("--data", required=True, help=_DATA_HELP)
    run_cmd.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it, the first rows are shown",
    )
    _add_key_value_option(
        run_cmd, "--set", "a parameter of the job; repeat the name to give a list"
    )

    collect_cmd = add_command(
        "collect", _collect, "append newly landed files to the tables of deliveries"
    )
    _add_folders_argument(collect_cmd, INTAKES_BY_FOLDER)
    collect_cmd.add_argument("--landing", required=True, help=_LANDING_HELP)
    collect_cmd.add_argument("--data", required=True, help=_DATA_HELP)

    publish_cmd = add_command("publish", _publish, "turn new deliveries into messages")
    _add_ingestion_arguments(publish_cmd, INTAKES_BY_FOLDER)
    _add_streaming_arguments(
        publish_cmd, "the folder for topics, backups, processed listings and quarantine"
    )
    _add_kafka_arguments(publish_cmd)
    publish_cmd.add_argument(
        "--backup", help="keep the table of backups in this folder instead"
    )
    publish_cmd.add_argument(
        "--processed", help="keep the listing of processed files in this folder instead"
    )
    publish_cmd.add_argument(
        "--archive", help="move the processed files from --landing to this folder"
    )

    route_cmd = add_command(
        "route", _route, "store new messages in the index of their topic"
    )
    _add_streaming_arguments(
        route_cmd, "the output folder of the publishers, which gets the indices too"
    )
    _add_kafka_arguments(route_cmd)

    load_cmd = add_command(
        "load",
        _load,
        "turn new deliveries into the row tables that reports and models read",
    )
    _add_ingestion_arguments(load_cmd, [feed.folder for feed in FEEDS])
    _add_streaming_arguments(load_cmd, "the folder for the row tables")

    restore_cmd = add_command(
        "restore", _restore, "rebuild the indices from the backups alone"
    )
    restore_cmd.add_argument(
        "--backup", required=True, help="the folder that holds the table of backups"
    )
    restore_cmd.add_argument(
        "--output",
        required=True,
        help="a folder of its own for the restored topics and indices",
    )

    obsolete_cmd = add_command(
        "obsolete",
        _list_obsolete,
        "list the folders that only earlier versions of a table use",
    )
    obsolete_cmd.add_argument(
        "table", help="the folder with the table's numbered versions"
    )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=pair,
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_folders_argument(
    parser: argparse.ArgumentParser, folders: Collection[str]
) -> None:
    parser.add_argument(
        "folders", nargs="+", choices=folders, metavar="FOLDER", help=", ".join(folders)
    )


def _add_ingestion_arguments(
    parser: argparse.ArgumentParser, folders: Collection[str]
) -> None:
    _add_folders_argument(parser, folders)
    parser.add_argument(
        "--data",
        help="the folder with the tables of deliveries; by default the output folder",
    )
    parser.add_argument(
        "--landing", help=f"{_LANDING_HELP}, to collect into those tables first"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="the most plain files or table parts in one batch",
    )


def _add_streaming_arguments(parser: argparse.ArgumentParser, output_help: str) -> None:
    parser.add_argument("--output", required=True, help=output_help)
    parser.add_argument(
        "--checkpoint", required=True, help="the folder for the progress of the streams"
    )
    parser.add_argument(
        "--interval", help='keep running with a batch this often, such as "1 minute"'
    )


def _add_kafka_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="keep the topics on this Kafka cluster, not in folders",
    )
    parser.add_argument(
        "--kafka-partitions",
        type=int,
        help="spread the files of a topic over this many partitions",
    )
    _add_key_value_option(
        parser, "--kafka-option", "an option of Spark's Kafka connector"
    )


def _get_job_parameters(job_func: Job) -> list[inspect.Parameter]:
    _spark, _data_dir, *parameters = inspect.signature(job_func).parameters.values()
    return parameters


def _list_jobs(name: str | None) -> None:
    if name is None:
        for name, job_func in jobs().items():
            print(f"{name:31} {inspect.getdoc(job_func).splitlines()[0]}")
        return
    print(inspect.getdoc(jobs()[name]), end="\n\n")
    for parameter in _get_job_parameters(jobs()[name]):
        print(f"  --set {parameter.name}=...  (default: {parameter.default})")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = jobs()[args.job](spark, args.data, **args.arguments)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in args.folders:
        file_count = (
            INTAKES_BY_FOLDER[folder]
            .plain_landing(args.landing, args.data)
            .collect(spark)
        )
        logger.info("%s: collected %d files", folder, file_count)


def _build_landing_zones(
    args: argparse.Namespace, archive_dir: str | None = None
) -> dict[Intake, Landing]:
    intakes = [INTAKES_BY_FOLDER[folder] for folder in args.folders]
    data_dir = args.data or args.output
    if args.landing:
        return {
            intake: intake.plain_landing(args.landing, data_dir, archive_dir)
            for intake in intakes
        }
    return {intake: intake.landing_in(data_dir) for intake in intakes}


def _build_outputs(args: argparse.Namespace) -> Outputs:
    kafka = (
        KafkaTopics(args.kafka, dict(args.kafka_option), args.kafka_partitions)
        if args.kafka
        else None
    )
    return Outputs.under(args.output, kafka)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    path_overrides = {"backup_dir": args.backup, "processed_dir": args.processed}
    outputs = replace(
        _build_outputs(args),
        **{name: path for name, path in path_overrides.items() if path},
    )
    publish(
        spark,
        _build_landing_zones(args, args.archive),
        outputs,
        args.checkpoint,
        args.files_per_batch,
        args.interval,
    )


def _route(spark: SparkSession, args: argparse.Namespace) -> None:
    messages = _build_outputs(args).topics.subscribe(
        spark, [feed.topic for feed in FEEDS]
    )
    start_router(
        messages, f"{args.output}/indices", f"{args.checkpoint}/router", args.interval
    ).awaitTermination()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    landing_zones = {
        intake.feed: landing for intake, landing in _build_landing_zones(args).items()
    }
    load_tables(
        spark,
        landing_zones,
        args.output,
        args.checkpoint,
        args.files_per_batch,
        args.interval,
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    restore_indices(spark, args.backup, args.output)


def _list_obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in list_obsolete_folders(spark, args.table):
        print(folder)
