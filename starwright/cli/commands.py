"""Load sports results into a star-schema warehouse, maintain it, and run reports."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.cli.reports import REPORTS
from starwright.operators.deliveries import is_rejected
from starwright.plans import cleaning, exports, repairs
from starwright.plans.backfill import backfill
from starwright.plans.extract import set_mark
from starwright.plans.ingest import load_files
from starwright.plans.restatement import restate_redeliveries
from starwright.plans.silver import rebuild_silver
from starwright.plans.warehouse import run_warehouse
from starwright.schemas import ATHLETE, SOURCE_SCHEMA
from starwright.session import build_session
from starwright.sources.lakehouse import DATES_PER_BUCKET, Lakehouse
from starwright.streaming import boards, layers, star
from starwright.streaming.feeds import stream_parquet

log = logging.getLogger(__name__)

# Exit status when a file load accepts the valid deliveries but rejects others.
EXIT_PARTIAL_REJECTION = 3

_CLEANING_STEPS = {"repeats": cleaning.remove_repeats, "faults": cleaning.validate}
_REPAIRS = {
    "duplicates": repairs.merge_duplicate_members,
    "null-keys": repairs.clean_null_keys,
    "orphans": repairs.quarantine_orphans,
}
_ROW_STREAMS = {
    "bronze": layers.append_new_records,
    "silver": layers.append_live_silver,
    "athletes": partial(star.maintain_dimension, dimension=ATHLETE),
    "star": star.maintain_star,
    "top-countries": boards.publish_top_countries,
    "events-per-sport": boards.publish_events_per_sport,
    "medal-tally": boards.publish_medal_tally,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starwright").setLevel(logging.INFO)
    spark = spark or build_session()
    bucket_widths = args.dates_per_bucket, args.members_per_bucket
    lake = Lakehouse(spark, args.lakehouse, args.prefix, *bucket_widths)
    return args.command(lake, args) or 0


def _adopt(lake: Lakehouse, args: Namespace) -> None:
    """Register a data directory's source, watermarks and star schema without copying them."""
    lake.adopt_warehouse(args.data_dir)
    lake.adopt_source(args.data_dir)


def _load_files(lake: Lakehouse, args: Namespace) -> int:
    """Load delivered CSV files into the source table, and quarantine their bad records."""
    rejected = load_files(lake, args.landing, args.files).filter(is_rejected())
    if rejected.isEmpty():
        return 0
    rejected.show(truncate=False)
    return EXIT_PARTIAL_REJECTION


def _run(lake: Lakehouse, args: Namespace) -> None:
    """Load the rows above the watermark through bronze and silver into the star schema."""
    source = _read_source(lake, args) if args.source_table or args.source_path else None
    if run_warehouse(lake, source, args.on_conflict, args.on_malformed_mark) is None:
        log.info("no rows were waiting")


def _set_mark(lake: Lakehouse, args: Namespace) -> None:
    """Set the watermark so that the next run extracts the rows above it."""
    set_mark(lake, args.date_id)


def _backfill(lake: Lakehouse, args: Namespace) -> None:
    """Merge late-arriving rows and corrections behind the watermark into the fact table."""
    backfill(lake, _read_source(lake, args)).groupBy("action").count().show()


def _restate(lake: Lakehouse, _args: Namespace) -> None:
    """Apply redelivered files to the star schema, deleting facts they no longer contain."""
    restate_redeliveries(lake).groupBy("action").count().show()


def _rebuild_silver(lake: Lakehouse, _args: Namespace) -> None:
    """Rebuild silver from bronze, sorted by day and athlete."""
    rebuild_silver(lake)


def _clean(lake: Lakehouse, args: Namespace) -> None:
    """Write a copy of the source with either duplicate or invalid rows removed."""
    _CLEANING_STEPS[args.what](lake, _read_source(lake, args))


def _repair(lake: Lakehouse, args: Namespace) -> None:
    """Merge duplicate dimension members, or quarantine facts with null or orphaned keys."""
    _REPAIRS[args.what](lake)


def _export(lake: Lakehouse, args: Namespace) -> None:
    """Export the small dimensions as CSV files, or the star schema as one denormalized table."""
    if args.what == "csv":
        print(*exports.export_dimensions(lake, lake.star()).values(), sep="\n")
    else:
        exports.export_wide_table(lake, lake.star())


def _report(lake: Lakehouse, args: Namespace) -> None:
    """Show the first rows of a report, audit or model, or write the full result as Parquet."""
    df = REPORTS[args.name].run(lake, _read_source(lake, args))
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)


def _stream(lake: Lakehouse, args: Namespace) -> None:
    """Stream from a landing directory into a table or leaderboard."""
    if args.what == "files":
        query = layers.load_arriving_files(lake, args.landing, args.every)
    else:
        stream_df = stream_parquet(
            lake.spark, args.landing, files_per_batch=args.batch_files
        )
        query = _ROW_STREAMS[args.what](lake, stream_df, every=args.every)
    query.awaitTermination()


def _list_obsolete_folders(lake: Lakehouse, _args: Namespace) -> None:
    """List data directories that no table references, for a retention job to expire."""
    for folder in lake.obsolete_folders():
        print(folder)


def _read_source(lake: Lakehouse, args: Namespace) -> DataFrame:
    if args.source_table:
        return (
            lake.spark.table(args.source_table)
            .select(*SOURCE_SCHEMA.names)
            .to(SOURCE_SCHEMA)
        )
    if args.source_path:
        return lake.spark.read.schema(SOURCE_SCHEMA).parquet(args.source_path)
    return lake.source.read().select(*SOURCE_SCHEMA.names)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starwright", description=__doc__)
    parser.add_argument(
        "--lakehouse", required=True, help="the folder that holds all tables"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the catalog's namespace names"
    )
    parser.add_argument(
        "--dates-per-bucket",
        type=int,
        default=DATES_PER_BUCKET,
        help="the partition width of a new fact table; raise it if a date has few rows",
    )
    parser.add_argument(
        "--members-per-bucket",
        type=int,
        help="the partition width of a new dimension; by default it follows the first load",
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source-path", help="read this Parquet data instead of the loaded files"
    )
    source_group.add_argument("--source-table", help="read this catalog table instead")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[..., int | None], **kwargs: object
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, **kwargs
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("adopt", _adopt).add_argument("data_dir")

    load_parser = add_command("load-files", _load_files)
    load_parser.add_argument(
        "landing", help="holds the files as <delivery number>/<file name>"
    )
    load_parser.add_argument(
        "--files", default="*.csv", help="a file name, or a glob of names"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "--on-conflict",
        choices=["latest", "error"],
        default="latest",
        help="what to do if a batch has several sets of attributes for one member",
    )
    run_parser.add_argument(
        "--on-malformed-mark",
        choices=["warn", "refuse", "skip"],
        default="warn",
        help="what to do if the greatest date id is not DT and five digits",
    )
    add_command("set-mark", _set_mark).add_argument("date_id")
    add_command("backfill", _backfill)
    add_command("restate", _restate)
    add_command("rebuild-silver", _rebuild_silver)
    add_command("clean", _clean).add_argument("what", choices=_CLEANING_STEPS)
    add_command("repair", _repair).add_argument("what", choices=_REPAIRS)
    add_command("export", _export).add_argument("what", choices=["csv", "wide"])

    epilog = "\n".join(
        f"  {name:19}{report.summary}" for name, report in REPORTS.items()
    )
    report_parser = add_command(
        "report", _report, epilog=epilog, formatter_class=RawDescriptionHelpFormatter
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of those listed below"
    )
    report_parser.add_argument("--output", help="a new folder to write to")
    report_parser.add_argument(
        "--show", type=int, default=20, help="how many rows to show otherwise"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("what", choices=["files", *_ROW_STREAMS])
    stream_parser.add_argument(
        "landing", help="receives CSV deliveries for 'files', else Parquet rows"
    )
    stream_parser.add_argument(
        "--every", help="poll this often, as in '1 minute', instead of only once"
    )
    stream_parser.add_argument(
        "--batch-files", type=int, help="the most Parquet files in one batch"
    )

    add_command("obsolete", _list_obsolete_folders)
    return parser
