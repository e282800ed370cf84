"""Cohort analytics on immune-cell counts from clinical trials."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cytolake.functions.predicates import MISSING
from cytolake.jobs.batch import run_batch
from cytolake.jobs.dashboard import (
    COHORT_SECTIONS,
    build_cohort_section,
    refresh_dashboard,
)
from cytolake.jobs.history import SampleHistory
from cytolake.jobs.load import backfill_responses, load_uploads
from cytolake.jobs.retraction import LineageLedger
from cytolake.operators.cohorts import Cohort
from cytolake.operators.constraints import audit_constraints
from cytolake.operators.hierarchy import compute_project_totals
from cytolake.plans.catalog import discover_queries
from cytolake.schema import (
    CELL_COUNTS_SCHEMA,
    COHORTS_SCHEMA,
    COUNT_FILES_SCHEMA,
    LONG,
    SAMPLE,
    build_schema,
)
from cytolake.session import build_session, create_small_dataframe
from cytolake.sources.exports import write_csv, write_parquet
from cytolake.sources.folders import Folder
from cytolake.sources.inputs import read_flat, read_upload_files
from cytolake.sources.scratch import generate_unique_name
from cytolake.sources.store import TARGET_FILE_BYTES, Store
from cytolake.streaming import jobs
from cytolake.streaming.inbox import LandingZone
from cytolake.study import ENROLMENT_AGES, NOT_ASSESSED, PAGE_SIZE

Arguments = argparse.Namespace

STREAM_JOBS: dict[str, Callable[[SparkSession, str], jobs.StreamJob]] = {
    "frequencies": jobs.FrequencyAppender,
    "summary": jobs.PopulationSummary,
    "responders": jobs.ResponderCounts,
    "intake": jobs.DailyIngestMetrics,
    "visits": jobs.VisitCompletion,
}
STORE_STREAM_JOBS: dict[str, Callable[[Store, str], jobs.StreamJob]] = {
    "load": jobs.StoreLoader,
    "alerts": lambda store, output_dir: jobs.OutlierAlerts(
        store.read(SAMPLE), output_dir
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print the first rows of the result or save it in full."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cytolake").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    if args.save and Folder(spark, args.save).exists():
        raise SystemExit(f"{args.save} exists already")
    result_df = args.run(spark, args)
    if args.save:
        (write_parquet if args.save.endswith(".parquet") else write_csv)(
            result_df, args.save
        )
    else:
        result_df.show(PAGE_SIZE, truncate=40)


def _batch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load flat input, export the store, and write the frequency table and the melanoma reports."""
    return run_batch(spark, args.input, args.store, args.output, strict=args.strict)


def _uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV files that each have their own header. Each file is accepted or rejected as a whole."""
    uploads_df = read_upload_files(spark, args.input)
    return uploads_df.select("file_id", "file_name").join(
        load_uploads(uploads_df, Store(spark, args.store)), "file_id"
    )


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill missing responses of stored subjects from later rows of flat input."""
    return backfill_responses(read_flat(spark, args.input), Store(spark, args.store))


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a Parquet table of source rows, tracking lineage so deliveries can be retracted, and report project totals."""
    store = Store(spark, args.store)
    LineageLedger(store).load(
        spark.read.parquet(args.input),
        f"{store.root}/{generate_unique_name('quarantine')}",
    )
    return compute_project_totals(store.tables())


def _retract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retract deliveries from the store. The input must contain every row previously passed to the load command."""
    deliveries_df = create_small_dataframe(
        spark,
        [(delivery_id,) for delivery_id in args.delivery],
        build_schema(delivery_id=LONG),
    )
    return LineageLedger(Store(spark, args.store)).retract(
        spark.read.parquet(args.input), deliveries_df
    )


def _history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Record new sample versions from a Parquet table of source rows. Run this before loading those rows."""
    store = Store(spark, args.store)
    store.create()
    history = SampleHistory(store)
    history.update(spark.read.parquet(args.input))
    return history.read()


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the store's small files and audit its constraints."""
    store = Store(spark, args.store)
    store.compact(args.target_bytes)
    return audit_constraints(store.tables())


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write every dashboard section for a Parquet table of saved cohorts."""
    return refresh_dashboard(
        Store(spark, args.store),
        spark.read.schema(COHORTS_SCHEMA).parquet(args.cohorts),
        args.output,
    )


def _cohort(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute one dashboard section for a cohort defined by command-line options."""
    cohort = Cohort(
        projects=tuple(args.project),
        condition=args.condition,
        treatment=args.treatment,
        response=MISSING if args.response == NOT_ASSESSED else args.response,
        sample_type=args.sample_type,
        time=args.time,
        age=None if args.any_age else tuple(args.age),
        sex=args.sex,
    )
    return build_cohort_section(
        Store(spark, args.store).tables(), cohort, args.section, args.page
    )


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on a landing zone until all available data is processed, or indefinitely with --every."""
    if args.job in STREAM_JOBS:
        job = STREAM_JOBS[args.job](spark, args.output)
    elif args.store:
        job = STORE_STREAM_JOBS[args.job](Store(spark, args.store), args.output)
    else:
        raise SystemExit(f"the {args.job} job needs --store")
    schema = (
        COUNT_FILES_SCHEMA
        if isinstance(job, jobs.FrequencyAppender)
        else CELL_COUNTS_SCHEMA
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(
        LandingZone(spark, args.inbox).stream(schema), **trigger
    ).awaitTermination()
    if not job.has_output():
        print(f"nothing has arrived in {args.inbox} yet")
        raise SystemExit
    return job.read()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a data directory without modifying the directory."""
    query = discover_queries()[args.name]
    if args.output is None:
        return query(spark, args.data)
    if "output" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} saves no model")
    return query(spark, args.data, output=args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cytolake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], DataFrame],
        *path_options: str,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="a new folder for the whole result: *.parquet, else CSV",
        )
        return subparser

    batch_parser = add_command("batch", _batch, "input", "store", "output")
    batch_parser.add_argument(
        "--strict", action="store_true", help="load nothing if any line is unloadable"
    )
    add_command("uploads", _uploads, "input", "store")
    add_command("backfill", _backfill, "input", "store")
    add_command("load", _load, "input", "store")
    add_command("retract", _retract, "input", "store").add_argument(
        "delivery", type=int, nargs="+", help="a delivery id"
    )
    add_command("history", _history, "input", "store")
    compact_parser = add_command("compact", _compact, "store")
    compact_parser.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of a merged file",
    )
    add_command("dashboard", _dashboard, "store", "cohorts", "output")

    cohort_parser = add_command("cohort", _cohort, "store")
    cohort_parser.add_argument("section", choices=COHORT_SECTIONS)
    cohort_parser.add_argument(
        "--project",
        action="append",
        default=[],
        help="may be repeated; all projects by default",
    )
    for filter_name in ("condition", "treatment", "sample-type", "sex"):
        cohort_parser.add_argument(f"--{filter_name}")
    cohort_parser.add_argument(
        "--response", help=f"{NOT_ASSESSED} asks for subjects without one"
    )
    cohort_parser.add_argument("--time", type=int)
    cohort_parser.add_argument(
        "--age", type=int, nargs=2, default=ENROLMENT_AGES, metavar=("MIN", "MAX")
    )
    cohort_parser.add_argument(
        "--any-age", action="store_true", help="switch the age filter off"
    )
    cohort_parser.add_argument("--page", type=int, default=1)

    stream_parser = add_command("stream", _stream, "inbox", "output")
    stream_parser.add_argument("job", choices=[*STORE_STREAM_JOBS, *STREAM_JOBS])
    stream_parser.add_argument(
        "--store", metavar="PATH", help=f"needed by {' and '.join(STORE_STREAM_JOBS)}"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute', say",
    )

    query_parser = add_command("query", _query, "data")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--output", metavar="PATH", help="where a query that fits a model saves it"
    )
    return parser
