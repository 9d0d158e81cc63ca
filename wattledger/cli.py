"""The command line. Each command is a thin call into ``wattledger.plans``, ``streaming`` or ``queries``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wattledger import streaming
from wattledger.operators.method import FROM_RATES, STANDARD
from wattledger.operators.portfolio import Portfolio
from wattledger.operators.quality import MODEL_TABLES
from wattledger.plans import (
    drilldown,
    forecast,
    health,
    ingest,
    model,
    snapshots,
    views,
)
from wattledger.plans.maintenance import compact_small_parts
from wattledger.plans.reforecast import refresh_reforecast_tables
from wattledger.plans.reprocess import reprocess_runs
from wattledger.queries.catalog import all_queries
from wattledger.session import start_session
from wattledger.sources.sheets import read_sheet_exports
from wattledger.sources.tables import FILES_PER_BATCH, stream_table
from wattledger.sources.warehouse import Warehouse

METHODS = {"standard": STANDARD, "from-rates": FROM_RATES}

LAYERS = {
    "staging": model.build_staging,
    "silver": model.build_silver,
    "calendars": partial(model.replace_tables, tables=model.CALENDAR_TABLES),
}

# Each streaming job with the input table that it follows.
STREAMS = {
    "snapshot-loads": ("landed_lines", streaming.load_landed_lines),
    "lcoe": ("raw_inputs", streaming.maintain_lcoe),
    "forecast-rollup": ("raw_forecast", streaming.maintain_forecast_rollup),
    "latest-runs": ("raw_inputs", streaming.maintain_latest_runs),
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def import_sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add exported workbooks to the table sheet_cells."""
    cells = read_sheet_exports(spark, args.source)
    Warehouse(spark, args.warehouse).table("sheet_cells").append_new(
        cells, key="workbook_id"
    )


def push(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract waiting workbooks into the raw tables."""
    report = ingest.push_workbooks(spark, args.source, args.warehouse, args.tables)
    report.groupBy("table_name", "status").count().orderBy("table_name", "status").show(
        100, truncate=False
    )


def load_snapshots(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the new JSON-lines files of a folder into a raw table. Fails if a file is rejected."""
    locations = args.source, args.warehouse
    return _report_load_status(
        snapshots.load_landed_files(
            spark, *locations, args.table, reload_changed=args.reload_changed
        )
    )


def audit_landing(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare a folder of landed files with a raw table. Fails if the table holds records that no file vouches for."""
    files = snapshots.audit_landed_files(spark, args.source, args.warehouse, args.table)
    files.groupBy("state").count().show()
    doubtful = files.filter(
        "stored_records <> IF(state = 'loaded', loaded_records, 0) OR state = 'changed'"
    )
    _write_or_show(doubtful, args.output)
    return int(not doubtful.isEmpty())


def restore(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the four raw model tables from a landing zone. Fails if a file is rejected."""
    return _report_load_status(
        snapshots.restore_raw_tables(spark, args.source, args.warehouse)
    )


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build every unfinished run into the warehouse."""
    outcome = model.process_new_runs(
        spark, args.source, args.warehouse, METHODS[args.method]
    )
    print(f"{outcome.processed} runs processed, {outcome.skipped} skipped")


def reprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the named runs from corrected raw rows, and leave all others alone."""
    reprocess_runs(
        spark, args.source, args.warehouse, args.run_ids, METHODS[args.method]
    )


def refresh_latest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the warehouse for each project's newest run."""
    model.refresh_latest_runs(spark, args.source, args.warehouse, METHODS[args.method])


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one layer of the warehouse with all runs."""
    LAYERS[args.layer](
        Portfolio.load(spark, args.source), Warehouse(spark, args.warehouse)
    )


def lcoe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new runs to the table lcoe_facility, without storing the layers below it."""
    portfolio = Portfolio.load(spark, args.source)
    model.append_fact(
        portfolio,
        Warehouse(spark, args.warehouse),
        "lcoe_facility",
        METHODS[args.method],
    )


def refresh_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new forecast runs to the long table and its roll-ups."""
    forecast.refresh_forecast_tables(spark, args.source, args.warehouse)


def reforecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Re-run the cost model on new forecasts."""
    refresh_reforecast_tables(spark, args.source, args.warehouse)


def drill_down(spark: SparkSession, args: argparse.Namespace) -> None:
    """Break down what the named forecast runs spend between two dates, from the stored tables."""
    requests = [
        drilldown.Request(run_id, args.first_date, args.last_date)
        for run_id in args.run_ids
    ]
    _write_or_show(
        drilldown.drill_down(spark, args.warehouse, requests, args.level), args.output
    )


def publish_views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put views in the catalog that follow every later write to the warehouse."""
    print(
        *views.publish_views(spark, args.warehouse, args.database, args.views).values(),
        sep="\n",
    )
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        print("This session has no metastore, so the views end with it.")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep results current as rows are added to an input table."""
    table, job = STREAMS[args.job]
    static_tables = (
        {"raw_location": args.source} if job is streaming.maintain_lcoe else {}
    )
    rows = stream_table(spark, args.source, table, args.files_per_batch)
    _run_stream(
        job(rows, Warehouse(spark, args.warehouse), **static_tables), args.every
    )


def follow_pushes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the LCOE of each workbook that a push adds to the raw tables."""
    _run_stream(
        streaming.maintain_workbook_lcoe(
            spark, args.source, args.warehouse, METHODS[args.method]
        ),
        args.every,
    )


def check_health(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the warehouse. Fails if any check does."""
    checks = health.check_health(
        spark, args.warehouse, args.run, args.raw, METHODS[args.method]
    ).collect()
    for check in checks:
        if not check.passed:
            print(
                f"failed: {check.check_name} of {check.table_name} (observed {check.observed})"
            )
    print(
        f"{checks[0].status}: {checks[0].passed_checks} checks passed, {checks[0].failed_checks} failed"
    )
    return int(checks[0].status != health.HEALTHY)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small parts that many appends leave, and print the folders that are no longer needed."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in args.tables or warehouse.table_names():
        table = warehouse.table(name)
        if args.all:
            table.compact()
        else:
            compact_small_parts(table)
        print(*table.unused_folders(), sep="\n")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write it as Parquet."""
    _write_or_show(all_queries()[args.name](spark, args.source), args.output)


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=False)


def _report_load_status(files: DataFrame) -> int:
    files.groupBy("status").count().show()
    return int(not files.filter("status = 'rejected'").isEmpty())


def _run_stream(writer: DataStreamWriter, every: str | None) -> None:
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        streaming.drain(writer)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Cost models of hybrid power projects on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    locations = {
        "source": "folder to read from",
        "warehouse": "folder of the stored tables",
    }

    def add(
        command: Command, *positionals: str, with_method: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        options.set_defaults(command=command)
        for name in positionals or locations:
            options.add_argument(name, help=locations[name])
        if with_method:
            options.add_argument("--method", choices=METHODS, default="standard")
        return options

    add(import_sheets)
    add(push).add_argument(
        "--tables", nargs="+", choices=ingest.EXTRACTIONS, default=MODEL_TABLES
    )
    add(restore)
    for command in (catch_up, refresh_latest, lcoe):
        add(command, with_method=True)
    add(reprocess, with_method=True).add_argument(
        "run_ids", nargs="+", metavar="run_id"
    )
    add(rebuild).add_argument("layer", choices=LAYERS)
    add(refresh_forecasts)
    add(reforecast)

    loading = add(load_snapshots)
    auditing = add(audit_landing)
    loading.add_argument(
        "--reload-changed",
        action="store_true",
        help="also read files overwritten since their load",
    )
    auditing.add_argument("--output", help="a new folder for all the doubtful files")
    for options in (loading, auditing):
        options.add_argument("--table", choices=ingest.EXTRACTIONS, default="raw_opex")

    options = add(drill_down, "warehouse")
    options.add_argument("run_ids", nargs="+", metavar="run_id")
    options.add_argument(
        "--from", dest="first_date", type=date.fromisoformat, default=date.min
    )
    options.add_argument(
        "--to", dest="last_date", type=date.fromisoformat, default=date.max
    )
    options.add_argument("--level", choices=drilldown.LEVELS, default=drilldown.PAYMENT)
    options.add_argument("--output", help="a new folder for the whole result")

    options = add(publish_views, "warehouse")
    options.add_argument("--database", default=views.DATABASE)
    options.add_argument(
        "--views",
        nargs="+",
        help="tables or roll-ups; default: three roll-ups and lcoe_facility",
    )

    options = add(stream)
    options.add_argument("job", choices=STREAMS)
    options.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    for options in (options, add(follow_pushes, with_method=True)):
        options.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, for example '5 minutes'; default: catch up and stop",
        )

    options = add(check_health, "warehouse", with_method=True)
    options.add_argument(
        "--run", help="a run id or label that must have reached the fact tables"
    )
    options.add_argument(
        "--raw", help="folder of the raw tables, if they are not in the warehouse"
    )

    options = add(compact, "warehouse")
    options.add_argument("--tables", nargs="+")
    options.add_argument(
        "--all",
        action="store_true",
        help="rewrite the large parts too, as one set of ranges",
    )

    options = add(query, "source")
    options.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    options.add_argument("--output", help="a new folder for the whole result")
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name:28}{inspect.getdoc(run)}" for name, run in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    return args.command(start_session(), args) or 0
