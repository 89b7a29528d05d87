"""Load, validate, analyse and publish first-name birth counts."""

import argparse
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.edition import LAST_YEAR, edition_years
from panelkit.operators.groups import union_all
from panelkit.operators.suite import FAIL
from panelkit.plans import lookups, revisions
from panelkit.plans.browser import write_browser_files
from panelkit.plans.build import RefusedEditionError, build
from panelkit.plans.exploration import explore, name_history, year_leaders
from panelkit.plans.export import MixedTablesError, export_site
from panelkit.plans.ingest import RAW_COUNTS, ingest, raw_origin
from panelkit.plans.publish import publish_corrected, publish_edition
from panelkit.plans.quality import build_quality_report
from panelkit.plans.quarantine import quarantine
from panelkit.plans.rollover import roll_over
from panelkit.plans.staging import stage_raw_counts
from panelkit.session import get_session
from panelkit.sources.schema import DeliveryError, read_delivery, require_columns
from panelkit.sources.store import StoredTable, VersionedFolder
from panelkit.sources.tables import (
    COUNT_COLUMNS,
    COUNTS_SCHEMA,
    REVISIONS_SCHEMA,
    SCHEMAS,
    read_with_schema,
)
from panelkit.sources.warehouse import RAW, Warehouse
from panelkit.streaming import counts as count_streams
from panelkit.streaming import revisions as revision_streams
from panelkit.streaming.files import read_file_stream

log = logging.getLogger("panelkit")

STREAMS = {
    "counts": (count_streams.start_ingest, COUNTS_SCHEMA),
    "gap": (count_streams.start_regional_gap, COUNTS_SCHEMA),
    "diversity": (count_streams.start_yearly_diversity, COUNTS_SCHEMA),
    "revisions": (revision_streams.start_merge, REVISIONS_SCHEMA),
    "revision-quality": (revision_streams.start_quality, REVISIONS_SCHEMA),
}


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.destination, args.prefix)


def _load_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    raw_df = read_delivery(spark, args.source)
    require_columns(raw_df, COUNT_COLUMNS)
    return raw_df


def _print_rows(df: DataFrame) -> None:
    """Print all rows as TSV with a header, streaming partitions to the driver one at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator(prefetchPartitions=True):
        print(*("" if value is None else value for value in row), sep="\t")


def _filter_kwargs(func: Callable, **kwargs: object) -> dict[str, object]:
    """Return the keyword arguments that appear in the signature of ``func``."""
    parameters = inspect.signature(func).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Ingest, build and export an edition, stopping at the first stage that fails."""
    publish_edition(args.source, _get_warehouse(spark, args), args.last_year)
    if args.site:
        _site(spark, args)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Load an edition, merge corrections, or both; quarantine invalid rows and export the rest."""
    corrections_df = (
        read_with_schema(spark, args.corrections, REVISIONS_SCHEMA)
        if args.corrections
        else None
    )
    publish_corrected(
        _get_warehouse(spark, args), args.last_year, args.edition, corrections_df
    )
    if args.site:
        _site(spark, args)


def _roll_over(spark: SparkSession, args: Namespace) -> None:
    """Roll tables, coverage checks, shards and streams to an end year; checks are non-blocking."""
    roll_over(args.source, _get_warehouse(spark, args), args.last_year)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the raw table with a delivery and print its file fingerprints."""
    _print_rows(ingest(args.source, _get_warehouse(spark, args)).fingerprints)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the staging and analytical tables from the raw table, subject to quality checks."""
    warehouse = _get_warehouse(spark, args)
    table_name, origin = RAW_COUNTS, None
    if args.revised:
        table_name = revisions.CORRECTED_COUNTS
        warehouse.replace(RAW, table_name, revisions.revise_loaded(warehouse))
        origin = revisions.revised_origin(warehouse)
    build(warehouse, warehouse.register(RAW, table_name), args.last_year, origin)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Regenerate the JSON export from the stored tables."""
    export_site(_get_warehouse(spark, args))


def _site(spark: SparkSession, args: Namespace) -> None:
    """Copy the current export to static site files and print the entry point."""
    warehouse = Warehouse(spark, args.destination)
    print(
        write_browser_files(
            warehouse.export, VersionedFolder(spark, f"{warehouse.root}/site")
        )
    )


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Profile a delivery: print its schema, sample rows, volumes and anomalies."""
    profile = explore(_load_counts(spark, args))
    print(*map(" ".join, profile.columns), *profile.sample, sep="\n")
    _print_rows(profile.findings.orderBy("finding", "item"))


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Look up name histories, top names by year, name-year pairs or individual cells."""
    raw_df = _load_counts(spark, args)
    if args.requests or (args.name and args.year):
        if not args.zones:
            args.refuse("answers about single cells need --zones")
        requests_df = lookups.build_national_requests(spark, args.name, args.year)
        if args.requests:
            file_requests_df = stage_raw_counts(
                read_with_schema(spark, args.requests, COUNTS_SCHEMA)
            )
            requests_df = requests_df.union(
                file_requests_df.select(requests_df.columns)
            )
        zones_df = read_with_schema(spark, args.zones, SCHEMAS["geo_zones"])
        _write_or_print(
            lookups.resolve_lookups(
                requests_df,
                stage_raw_counts(raw_df),
                zones_df,
                edition_years(args.last_year),
            ),
            args,
        )
    elif args.name:
        histories = (
            name_history(raw_df, name).select(F.lit(name).alias("prenom"), "*")
            for name in args.name
        )
        _write_or_print(union_all(histories), args)
    elif args.year:
        _write_or_print(year_leaders(raw_df, list(map(str, args.year))), args)
    else:
        args.refuse("give --requests, --name or --year")


def _write_or_print(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _print_rows(df)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run all data quality checks on a delivery without storing anything."""
    report_df = build_quality_report(
        stage_raw_counts(_load_counts(spark, args)), edition_years(args.last_year)
    )
    _print_rows(report_df)
    return 0 if report_df.filter(report_df.status == FAIL).isEmpty() else 1


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split a delivery into tables of accepted and quarantined rows."""
    quarantine(
        _load_counts(spark, args),
        _get_warehouse(spark, args),
        edition_years(args.last_year),
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge revisions into the revised counts table, which is reset for each loaded delivery."""
    warehouse = Warehouse(spark, args.destination)
    if args.fresh:
        raw_df = warehouse.table(RAW, RAW_COUNTS).read()
        origin = raw_origin(warehouse)
        revisions.store_counts(
            warehouse.table(RAW, revisions.REVISED_COUNTS), raw_df, origin
        )
    revisions.revise_loaded(
        warehouse, read_with_schema(spark, args.source, REVISIONS_SCHEMA)
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh and print the diversity metrics for the revised counts."""
    diversity_df = revisions.update_diversity(
        _get_warehouse(spark, args), edition_years(args.last_year)
    )
    _print_rows(diversity_df.orderBy("year", "sex"))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact merged batches into the revised counts table to speed up reads."""
    revisions.compact(
        Warehouse(spark, args.destination).table(RAW, revisions.REVISED_COUNTS)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    start_stream, schema = STREAMS[args.job]
    table = StoredTable(spark, args.table)
    stream_kwargs = _filter_kwargs(start_stream, years=edition_years(args.last_year))
    start_stream(
        read_file_stream(spark, args.source, schema), table, args.every, **stream_kwargs
    ).awaitTermination()


def _files(spark: SparkSession, args: Namespace) -> None:
    """List the live parts of a table or export, then superseded parts that are safe to delete."""
    folder = VersionedFolder(spark, args.table)
    for state, paths in [
        ("live", folder.parts().values()),
        ("superseded", folder.superseded()),
    ]:
        for path in paths:
            print(state, path, sep="\t")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data directory and print or write the full result."""
    query_kwargs = {"name": args.name[-1]} if args.name else {}
    query_kwargs |= {"years": tuple(map(str, args.year))} if args.year else {}
    if len(args.name) > 1 or query_kwargs != _filter_kwargs(args.query, **query_kwargs):
        args.refuse(f"{args.query.__name__} does not take these names or years")
    last_year_kwargs = _filter_kwargs(args.query, last_year=args.last_year)
    _write_or_print(
        args.query(spark, args.data_dir, **query_kwargs, **last_year_kwargs), args
    )


def year(text: str) -> int:
    """Parse and validate an edition's end year."""
    return edition_years(int(text)).last


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            pkgutil.resolve_name(f"panelkit.queries.{module_name}"), function_name
        )
    except (AttributeError, ImportError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


ARGUMENTS = {
    "source": {"help": "a Parquet file or a folder of them"},
    "destination": {
        "help": "the folder that holds the tables, the run logs and the export"
    },
    "table": {"help": "the folder of one stored table"},
    "job": {"choices": STREAMS},
    "query": {
        "type": _find_query,
        "help": "module.function, such as models.yearly_diversity",
    },
    "data_dir": {"help": "a folder that holds each input table as <name>.parquet"},
    "--last-year": {
        "type": year,
        "default": LAST_YEAR,
        "help": "the edition's last year",
    },
    "--prefix": {"default": "", "help": "put before the layers' names in the catalog"},
    "--fresh": {"action": "store_true", "help": "start again from the raw table"},
    "--every": {
        "help": "an interval such as '5 minutes'; by default, stop when caught up"
    },
    "--output": {"help": "a new folder for the result as Parquet"},
    "--site": {
        "action": "store_true",
        "help": "also write the plain files for a browser",
    },
    "--revised": {
        "action": "store_true",
        "help": "build from the counts with their corrections",
    },
    "--edition": {
        "help": "a delivery to load first, which discards earlier corrections"
    },
    "--corrections": {"help": "a Parquet file or folder of revisions"},
    "--name": {
        "action": "append",
        "default": [],
        "help": "a name, exactly as in the file",
    },
    "--year": {
        "action": "append",
        "default": [],
        "type": int,
        "help": "a year of birth",
    },
    "--requests": {"help": "a Parquet table of cells, with the columns of a delivery"},
    "--zones": {"help": "the Parquet list of zones and their first years"},
}

COMMANDS = {
    "publish": (
        _publish,
        ["source", "destination", "--last-year", "--prefix", "--site"],
    ),
    "correct": (
        _correct,
        [
            "destination",
            "--edition",
            "--corrections",
            "--last-year",
            "--prefix",
            "--site",
        ],
    ),
    "roll-over": (_roll_over, ["source", "destination", "--last-year", "--prefix"]),
    "ingest": (_ingest, ["source", "destination", "--prefix"]),
    "build": (_build, ["destination", "--last-year", "--prefix", "--revised"]),
    "export": (_export, ["destination", "--prefix"]),
    "site": (_site, ["destination"]),
    "explore": (_explore, ["source"]),
    "lookup": (
        _lookup,
        [
            "source",
            "--name",
            "--year",
            "--requests",
            "--zones",
            "--last-year",
            "--output",
        ],
    ),
    "check": (_check, ["source", "--last-year"]),
    "quarantine": (_quarantine, ["source", "destination", "--last-year", "--prefix"]),
    "merge": (_merge, ["source", "destination", "--fresh"]),
    "refresh": (_refresh, ["destination", "--last-year", "--prefix"]),
    "compact": (_compact, ["destination"]),
    "stream": (_stream, ["job", "source", "table", "--every", "--last-year"]),
    "files": (_files, ["table"]),
    "query": (
        _query,
        ["query", "data_dir", "--last-year", "--name", "--year", "--output"],
    ),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, refuse=subparser.error)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if validation fails or a required table is missing."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or get_session(), args) or 0
    except (
        DeliveryError,
        RefusedEditionError,
        MixedTablesError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
