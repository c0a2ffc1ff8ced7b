"""Command-line interface. Run with ``python -m ablens``, or ``spark-submit`` on ``ablens/__main__.py``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ablens.jobs.daily_refresh import DailyKpiTable
from ablens.jobs.delivery_audit import audit_delivery
from ablens.jobs.field_profile import profile_export
from ablens.jobs.order_store import OrderStore
from ablens.jobs.study import StudyInputs, run_study
from ablens.operators.cohorts import DEFAULT_SEED
from ablens.queries.catalog import discover_queries
from ablens.queries.tables import Tables
from ablens.session import build_session
from ablens.sources import schemas

_EXPORTS = {
    "orders": "JSON Lines files, plain or gzip",
    "assignments": "tar.gz archives that each hold a CSV file",
    "consumers": "CSV files, plain or gzip",
    "restaurants": "CSV files, plain or gzip",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:28} {inspect.getdoc(query)}"
                for name, query in discover_queries().items()
            )
        )
        return
    spark = spark or build_session(args.master, dict(args.conf))
    args.job(spark, args).show(args.rows, truncate=False)


def _run_study_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    inputs = StudyInputs(
        args.orders, args.assignments, args.consumers, args.restaurants
    )
    return run_study(
        spark, inputs, args.output, edition=args.edition, seed=args.seed, zone=args.zone
    )["headline"]


def _run_audit_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files = audit_delivery(
        spark, **{name: vars(args)[name] for name in _EXPORTS}, folder=args.output
    )
    return files.orderBy(files.status == "ok", files.bad_records.desc())


def _fields(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return profile_export(spark, args.orders, args.assignments, args.output).orderBy(
        "field_path"
    )


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = discover_queries()[args.name]
    params = inspect.signature(query).parameters
    if args.edition and "edition" not in params:
        raise SystemExit(f"{args.name} takes no --edition")
    result = query(
        spark,
        args.data,
        **{name: vars(args)[name] for name in ("output", "edition") if name in params},
    )
    if args.output is None or "output" in params:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _run_refresh_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    kpi_table = DailyKpiTable(spark, args.output)
    records = spark.read.schema(schemas.RECEIVED_ORDER_SCHEMA).parquet(args.batch)
    kpi_table.apply(args.number, records, Tables(spark, args.data).members())
    return kpi_table.read().orderBy("order_date", "arm", ascending=False)


def _run_merge_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = OrderStore(spark, args.output)
    store.receive(Tables(spark, args.data).read("food_orders"))
    store.merge(
        args.number,
        spark.read.schema(schemas.DELIVERED_LINE_SCHEMA).parquet(args.delivery),
    )
    return store.read().groupBy("outcome").count()


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ablens", description="A/B experiment analysis over order data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every query and say what it is for")

    def add_command(
        name: str, job, description: str, exports: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        for export in exports:
            subparser.add_argument(f"--{export}", required=True, help=_EXPORTS[export])
        if not exports:
            subparser.add_argument(
                "--data", required=True, help="folder of the Parquet tables"
            )
        return subparser

    audit = add_command(
        "audit",
        _run_audit_command,
        "account for every delivered file, worst first",
        list(_EXPORTS),
    )
    audit.add_argument("--output", required=True, help="folder for the report")

    fields = add_command(
        "fields",
        _fields,
        "report how often each exported field is missing",
        ["orders", "assignments"],
    )
    fields.add_argument(
        "--output", required=True, help="folder for the orders and the reports"
    )

    study = add_command(
        "study",
        _run_study_command,
        "run the whole study from the raw exports",
        list(_EXPORTS),
    )
    study.add_argument(
        "--output", required=True, help="folder for the loaded tables and the reports"
    )
    study.add_argument(
        "--edition", help="name of this run; give it again to resume after a stop"
    )
    study.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the balanced sample"
    )
    study.add_argument(
        "--zone", default="UTC", help="time zone in which days and hours are read"
    )

    query = add_command("query", _run_query_command, "run one of the listed queries")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--output", help="where a job keeps its tables, or a new folder for a report"
    )
    query.add_argument("--edition", help="name of this run, for jobs that can resume")

    refresh = add_command(
        "refresh",
        _run_refresh_command,
        "add a batch of order records to the daily table",
    )
    refresh.add_argument(
        "--batch", required=True, help="Parquet files of the new order records"
    )
    refresh.add_argument(
        "--number", type=int, required=True, help="number of the batch; must rise"
    )
    refresh.add_argument("--output", required=True, help="folder of the daily table")

    merge = add_command(
        "merge",
        _run_merge_command,
        "merge a delivery of JSON lines into the stored orders",
    )
    merge.add_argument(
        "--delivery", required=True, help="Parquet files of line_id and line_text"
    )
    merge.add_argument(
        "--number", type=int, required=True, help="number of the delivery; rises from 1"
    )
    merge.add_argument("--output", required=True, help="folder of the stored orders")
    return parser
