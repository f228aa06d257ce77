"""Command-line interface. Run `python -m faultmart <command> --help` for usage."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultmart import etl, published, retention
from faultmart.jobs import all_jobs, render_job_docs
from faultmart.live_tables import LIVE_TABLES, live_table
from faultmart.session import build_session
from faultmart.sources.inputs import Inputs
from faultmart.sources.lakehouse import LAYERS, Lakehouse
from faultmart.sources.versions import VersionLog
from faultmart.streaming.feeds import follow

_JOB_OPTIONS = ("root", "partition", "database", "cutoff", "years", "model_path")


def _create_tables(spark: SparkSession, args: Namespace) -> None:
    for layer in args.layers:
        Lakehouse(spark, args.root, args.database).create_layer(layer)


def _drop_tables(spark: SparkSession, args: Namespace) -> None:
    for layer in args.layers:
        Lakehouse(spark, args.root, args.database).drop_layer(layer)


def _load(spark: SparkSession, args: Namespace) -> None:
    partition = args.partition.isoformat()
    etl.run(
        spark,
        args.source,
        args.root,
        args.database,
        partition,
        args.exported_at,
        args.years,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    inputs = Inputs(spark, args.inputs)
    deliveries = etl.Deliveries(inputs.snapshots, inputs.sensor_lists, inputs.lines)
    loaded_runs = etl.backfill(
        Lakehouse(spark, args.root, args.database), deliveries, args.first, args.last
    )
    print(f"loaded {len(loaded_runs)} deliveries", *loaded_runs, sep="\n")


def _reprocess(spark: SparkSession, args: Namespace) -> None:
    lake = Lakehouse(spark, args.root, args.database)
    etl.reprocess(lake, args.partitions, args.layers, args.years, args.err)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    etl.withdraw(Lakehouse(spark, args.root, args.database), args.partition, args.years)


def _apply_retention(spark: SparkSession, args: Namespace) -> None:
    retention.apply_retention(Lakehouse(spark, args.root, args.database), args.cutoff)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    lake = Lakehouse(spark, args.root, args.database)
    mart_partitions = list(lake.mart.partitions())
    if not mart_partitions:
        raise SystemExit(f"no mart is published under {args.root}")
    if missing := set(args.partitions or ()) - set(mart_partitions):
        raise SystemExit(
            f"the mart has no partition {min(missing)}; it has {', '.join(mart_partitions)}"
        )
    lake.create_layer("gold")
    _output_result(
        published.report(spark, args.database, args.name, args.partitions), args
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    Lakehouse(spark, args.root, args.database).create_tables()
    for name in LIVE_TABLES:
        live_table(spark, args.root, name, args.database).register()
    _output_result(spark.sql(args.statement), args)


def _run_job(spark: SparkSession, args: Namespace) -> None:
    job = all_jobs()[args.name]
    options = {name: value for name in _JOB_OPTIONS if (value := getattr(args, name))}
    job_params = inspect.signature(job).parameters
    if unknown := options.keys() - job_params.keys():
        raise SystemExit(f"{args.name} takes no --{min(unknown)}")
    if args.root and "partition" in job_params and not args.partition:
        raise SystemExit(
            f"{args.name} needs --partition to change the tables under --root"
        )
    _output_result(job(spark, args.inputs, **options), args)


def _run_streaming_job(spark: SparkSession, args: Namespace) -> None:
    all_jobs()[args.name](
        spark, args.inputs, args.root, feed=partial(follow, every=args.every)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    live_table(spark, args.root, args.name, args.database).compact()


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    for folder in VersionLog(spark, args.table).unused_folders(args.keep):
        print(folder)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="faultmart", description="Equipment failure analytics."
    )
    parser.add_argument("--master", help="Spark master, if spark-submit doesn't set it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    lakehouse_options = ArgumentParser(add_help=False)
    lakehouse_options.add_argument(
        "--root", required=True, help="storage root of the tables"
    )
    lakehouse_options.add_argument(
        "--database", default="equipment", help="default: %(default)s"
    )
    output_options = ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_options.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    input_options = ArgumentParser(add_help=False)
    input_options.add_argument("--inputs", required=True, help="folder of input tables")

    def add_command(
        name: str, action: Callable | None, help_text: str, *parents
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    for name, action, help_text in (
        (
            "create-tables",
            _create_tables,
            "create the catalog tables over their folders",
        ),
        ("drop-tables", _drop_tables, "drop the catalog tables and keep their files"),
    ):
        tables_cmd = add_command(name, action, help_text, lakehouse_options)
        tables_cmd.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)

    load_cmd = add_command(
        "load",
        _load,
        "load one delivery's raw files into all layers",
        lakehouse_options,
    )
    load_cmd.add_argument(
        "--source", required=True, help="folder with the three raw folders"
    )
    load_cmd.add_argument(
        "--partition", type=date.fromisoformat, default=date.today(), help="run date"
    )
    load_cmd.add_argument(
        "--exported-at", type=datetime.fromisoformat, help="time of the snapshot"
    )
    load_cmd.add_argument(
        "--years", type=int, nargs="+", help="event years to keep in the mart"
    )

    backfill_cmd = add_command(
        "backfill",
        _backfill,
        "load all waiting deliveries",
        lakehouse_options,
        input_options,
    )
    backfill_cmd.add_argument(
        "--first", type=date.fromisoformat, help="earliest run date to load"
    )
    backfill_cmd.add_argument(
        "--last", type=date.fromisoformat, help="latest run date to load"
    )

    reprocess_cmd = add_command(
        "reprocess",
        _reprocess,
        "build loaded runs again from stored rows",
        lakehouse_options,
    )
    reprocess_cmd.add_argument(
        "--partitions", nargs="+", required=True, help="runs to build again"
    )
    reprocess_cmd.add_argument(
        "--layers", nargs="+", choices=etl.DERIVED_LAYERS, default=etl.DERIVED_LAYERS
    )
    reprocess_cmd.add_argument(
        "--years", type=int, nargs="+", help="event years to keep in the mart"
    )
    reprocess_cmd.add_argument(
        "--err", choices=("zero", "null"), default="zero", help="what `err` becomes"
    )

    withdraw_cmd = add_command(
        "withdraw", _withdraw, "take a loaded run out of all tables", lakehouse_options
    )
    withdraw_cmd.add_argument("--partition", required=True, help="run to take out")
    withdraw_cmd.add_argument(
        "--years", type=int, nargs="+", help="event years of restated marts"
    )

    retain_cmd = add_command(
        "retain",
        _apply_retention,
        "fold old silver records into daily totals",
        lakehouse_options,
    )
    retain_cmd.add_argument(
        "--cutoff", type=date.fromisoformat, required=True, help="first day kept"
    )

    report_cmd = add_command(
        "report",
        _run_report,
        "run a report on the published mart",
        lakehouse_options,
        output_options,
    )
    report_cmd.add_argument("name", choices=published.REPORTS)
    report_cmd.add_argument(
        "--partitions", nargs="+", help="runs to report on; default: all"
    )

    sql_cmd = add_command(
        "sql",
        _run_sql,
        "run a SQL statement on the stored tables",
        lakehouse_options,
        output_options,
    )
    sql_cmd.add_argument("statement")

    job_cmd = add_command(
        "job",
        _run_job,
        "run a job on a folder of input tables",
        input_options,
        output_options,
    )
    job_cmd.add_argument(
        "name", choices=all_jobs(), metavar="name", help="one that `jobs` lists"
    )
    job_cmd.add_argument("--root", help="storage root, for a job that publishes tables")
    job_cmd.add_argument(
        "--database", help="catalog database in which to register a published mart"
    )
    job_cmd.add_argument(
        "--partition", help="mart partition to publish, or run to withdraw"
    )
    job_cmd.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day to hide or to retain"
    )
    job_cmd.add_argument(
        "--model-path", help="new folder for the model of predict_sensor_failure"
    )
    job_cmd.add_argument(
        "--years", type=int, nargs="+", help="event years, for gold_mart_for_years"
    )

    follow_cmd = add_command(
        "follow",
        _run_streaming_job,
        "run a streaming job on files as they arrive",
        input_options,
    )
    follow_cmd.add_argument(
        "name", choices=[name for name in all_jobs() if name.startswith("stream_")]
    )
    follow_cmd.add_argument(
        "--root", required=True, help="storage root of the table and its checkpoint"
    )
    follow_cmd.add_argument(
        "--every", help='such as "5 minutes"; default: catch up once and stop'
    )

    compact_cmd = add_command(
        "compact",
        _compact,
        "rewrite a live table with one row per key",
        lakehouse_options,
    )
    compact_cmd.add_argument("name", choices=LIVE_TABLES)

    unused_cmd = add_command(
        "unused",
        _list_unused_folders,
        "list the folders that a versioned table no longer reads",
    )
    unused_cmd.add_argument("table", help="the table's folder")
    unused_cmd.add_argument(
        "--keep", type=int, required=True, help="newest versions to keep readable"
    )

    jobs_cmd = add_command("jobs", None, "list the jobs")
    jobs_cmd.add_argument(
        "--markdown", action="store_true", help="describe each one in full"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("faultmart").setLevel(logging.INFO)
    if args.action:
        args.action(spark or build_session(args.master), args)
    elif args.markdown:
        print(render_job_docs())
    else:
        for name, job in all_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
