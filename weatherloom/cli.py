"""Run the warehouse's jobs, streams and reports.

The exit status is 1 if a data test reports an error, and 2 if an argument or input is rejected.
"""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from weatherloom.dataset import open_data
from weatherloom.jobs import catalog, history, ingest, load, marts, workflows
from weatherloom.plans.catalog import QUERIES
from weatherloom.session import build_session
from weatherloom.sources.downloads import TextDownloads, read_all_lines
from weatherloom.sources.inputs import Inputs
from weatherloom.sources.layout import Grain
from weatherloom.sources.manifests import ConcurrentWriteError
from weatherloom.sources.table import RejectedRowsError
from weatherloom.sources.warehouse import Warehouse
from weatherloom.streaming import conditions, loading, monitoring

Command = Callable[[Warehouse, Namespace], marts.DataTestRun | None]

# Maps each stream name to its start function and source table.
STREAMS = {
    "land-lines": (loading.land_lines, "observation_lines"),
    "load-new-keys": (loading.load_new_keys, "observation_updates"),
    "latest-readings": (conditions.keep_latest_readings, "observation_updates"),
    "summary": (conditions.keep_summary, "observation_updates"),
    "record-alerts": (conditions.raise_record_alerts, "observation_updates"),
    "daily-range": (conditions.pair_temperatures, "observation_updates"),
    "quality": (monitoring.monitor_quality, "observation_updates"),
    "sessions": (monitoring.track_sessions, "observation_updates"),
}

ARGUMENTS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "downloads": {"help": "a folder with <year>.csv[.gz] files and a *stations.txt"},
    "inputs": {
        "help": "a folder with observation_updates.parquet or observation_lines.parquet"
    },
    "observations": {
        "help": "Parquet files that have a file_year column or are named <year>.parquet"
    },
    "stations": {"help": "a Parquet file or folder with the station list"},
    "stream": {"choices": STREAMS},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "statement": {"help": "a Spark SQL query"},
    "--years": {
        "type": int,
        "nargs": "+",
        "default": ingest.DEFAULT_YEARS,
        "help": "default: %(default)s",
    },
    "--year": {"type": int},
    "--force": {"action": "store_true", "help": "land again what the lake already has"},
    "--no-header": {
        "action": "store_false",
        "dest": "header",
        "help": "a yearly file's first line is data",
    },
    "--grain": {
        "choices": list(Grain),
        "help": "partition readings by this period instead of by day",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a row that cannot be typed, instead of setting it aside",
    },
    "--drop-delivered": {
        "action": "store_true",
        "help": "also discard the merged and streamed rows",
    },
    "--database": {"default": catalog.DEFAULT_DATABASE, "help": "default: %(default)s"},
    "--every": {
        "help": "keep running with this interval, such as '1 minute', instead of ending once caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files that one micro-batch takes",
    },
    "--output": {
        "help": "write the whole result to this new folder as Parquet, instead of showing its first rows"
    },
}

_MAX_DISPLAY_ROWS = 100


def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Ingest the station list and yearly files into the data lake."""
    actions = ingest.ingest(
        warehouse,
        _open_downloads(warehouse, options),
        options.years,
        options.force,
        options.header,
    )
    _show_or_write(ingest.summarize_ingest(warehouse, actions).orderBy("target"))


def _import_parquet(warehouse: Warehouse, options: Namespace) -> None:
    """Initialize the data lake from existing Parquet files without copying them."""
    warehouse.adopt(options.observations, options.stations)


def _validate(warehouse: Warehouse, options: Namespace) -> None:
    """Quarantine invalid lines from the yearly files without ingesting any data."""
    lines_df = read_all_lines(warehouse.spark, _open_downloads(warehouse, options))
    invalid_df = ingest.quarantine_invalid_lines(warehouse, lines_df, options.header)
    _show_or_write(
        invalid_df.groupBy("file_year", "reason").count().orderBy("file_year", "reason")
    )


def _merge_stations(warehouse: Warehouse, options: Namespace) -> None:
    """Merge an updated station list into the existing station table."""
    _show_or_write(
        ingest.merge_station_list(warehouse, _open_downloads(warehouse, options))
        .groupBy("status")
        .count()
    )


def _rebuild(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the measurements table from the data lake, preserving merged and streamed rows by default."""
    load.rebuild_measurements(warehouse, keep_delivered=not options.drop_delivered)


def _publish(warehouse: Warehouse, _: Namespace) -> marts.DataTestRun:
    """Refresh the fact and summary tables and run their data tests."""
    return workflows.publish(warehouse)


def _test(warehouse: Warehouse, _: Namespace) -> marts.DataTestRun:
    """Run the data tests."""
    return marts.run_data_tests(warehouse)


def _run(warehouse: Warehouse, options: Namespace) -> marts.DataTestRun:
    """Run the full pipeline from downloaded files to the dashboard summary, skipping completed steps."""
    downloads = _open_downloads(warehouse, options)
    return workflows.run_full_pipeline(
        warehouse, downloads, options.years, options.force, options.header
    )


def _daily(warehouse: Warehouse, options: Namespace) -> marts.DataTestRun:
    """Ingest the latest file for a year (default: current year), then load and publish its new readings."""
    return workflows.run_daily_load(
        warehouse, _open_downloads(warehouse, options), options.year, options.header
    )


def _backfill(warehouse: Warehouse, options: Namespace) -> marts.DataTestRun:
    """Ingest a past year (default: 2024) if absent from the data lake, then load and publish its missing readings."""
    return workflows.run_backfill(
        warehouse, _open_downloads(warehouse, options), options.year, options.header
    )


def _correct(warehouse: Warehouse, options: Namespace) -> None:
    """Merge incoming corrections and recompute the affected days in the fact and summary tables."""
    recomputed_days = workflows.apply_corrections(
        warehouse, Inputs(warehouse.spark, options.inputs).read("observation_updates")
    )
    print(f"Days redone: {len(recomputed_days)}")


def _record_history(warehouse: Warehouse, options: Namespace) -> None:
    """Record observation updates in each reading's version history."""
    history.record_deliveries(
        warehouse, Inputs(warehouse.spark, options.inputs).read("observation_updates")
    )


def _build_grid(warehouse: Warehouse, _: Namespace) -> None:
    """Interpolate daily weather onto a one-degree grid."""
    marts.build_grid(warehouse)


def _publish_catalog(warehouse: Warehouse, options: Namespace) -> None:
    """Register the tables in the session catalog. Subsequent jobs keep them up to date."""
    catalog.publish_catalog(warehouse, options.database)


def _compact(warehouse: Warehouse, _: Namespace) -> None:
    """Compact small files created by appends and print directories no longer referenced by any table."""
    for unused_dir in workflows.compact(warehouse):
        print(unused_dir)


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming query on files arriving in an input directory."""
    start_stream, table_name = STREAMS[options.stream]
    stream_df = Inputs(warehouse.spark, options.inputs).stream(
        table_name, options.files_per_batch
    )
    start_stream(warehouse, stream_df, options.every).awaitTermination()


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Run a predefined report query."""
    _show_or_write(
        QUERIES[options.query](warehouse.spark, warehouse.root), options.output
    )


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run SQL on the warehouse's tables and views."""
    open_data(warehouse.spark, warehouse.root).register_views()
    _show_or_write(warehouse.spark.sql(options.statement), options.output)


# Maps each command to its handler and the ``ARGUMENTS`` it accepts after the warehouse path.
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "run": (
        _run,
        ["downloads", "--years", "--force", "--no-header", "--grain", "--strict"],
    ),
    "daily": (_daily, ["downloads", "--year", "--no-header", "--grain", "--strict"]),
    "backfill": (
        _backfill,
        ["downloads", "--year", "--no-header", "--grain", "--strict"],
    ),
    "ingest": (_ingest, ["downloads", "--years", "--force", "--no-header", "--strict"]),
    "adopt": (_import_parquet, ["observations", "stations"]),
    "validate": (_validate, ["downloads", "--no-header"]),
    "merge-stations": (_merge_stations, ["downloads"]),
    "rebuild": (_rebuild, ["--drop-delivered", "--grain", "--strict"]),
    "publish": (_publish, ["--grain"]),
    "test": (_test, []),
    "correct": (_correct, ["inputs"]),
    "history": (_record_history, ["inputs", "--grain"]),
    "grid": (_build_grid, []),
    "catalog": (_publish_catalog, ["--database"]),
    "compact": (_compact, []),
    "stream": (
        _stream,
        ["stream", "inputs", "--every", "--files-per-batch", "--grain"],
    ),
    "report": (_report, ["query", "--output"]),
    "sql": (_sql, ["statement", "--output"]),
}

# Commands that do not require an existing warehouse.
_WAREHOUSE_CREATING_COMMANDS = {
    _run,
    _daily,
    _backfill,
    _ingest,
    _import_parquet,
    _validate,
    _stream,
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subcommand for each entry in ``COMMANDS``."""
    parser = ArgumentParser(prog="weatherloom", description=__doc__)
    parser.set_defaults(grain=None, strict=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in ("warehouse", *arguments):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weatherloom").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(), options.warehouse, options.grain, options.strict
    )
    try:
        test_run = options.command(
            (
                warehouse
                if options.command in _WAREHOUSE_CREATING_COMMANDS
                else warehouse.require_tables()
            ),
            options,
        )
    except (
        FileNotFoundError,
        FileExistsError,
        RejectedRowsError,
        ConcurrentWriteError,
    ) as error:
        print(f"weatherloom: {error}", file=sys.stderr)
        return 2
    if test_run is None:
        return 0
    _show_or_write(test_run.results.orderBy("model", "column_name", "test"))
    return 0 if test_run.passed else 1


def _open_downloads(warehouse: Warehouse, options: Namespace) -> TextDownloads:
    return TextDownloads(warehouse.spark, options.downloads)


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
