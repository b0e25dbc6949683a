"""Command-line interface for refreshing and inspecting a warehouse and running reports and queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.analytics.reports import REPORTS
from tillstar.plans.incremental import FACT_SALES, IncrementalSales
from tillstar.plans.purge import purge_inactive_customers
from tillstar.plans.refresh import DELIVERY_READERS, refresh_chain, refresh_franchises
from tillstar.plans.totals import layer_totals, warehouse_totals
from tillstar.plans.warehouse import (
    VIOLATIONS,
    ConstraintViolation,
    OnViolation,
    Run,
    Warehouse,
)
from tillstar.queries import catalogue
from tillstar.schemas import LAYERS
from tillstar.session import build_session
from tillstar.sources.feeds import read_feeds
from tillstar.tables import union_by_name

log = logging.getLogger(__name__)

Options = argparse.Namespace


class UsageError(Exception):
    """Raised when the arguments are invalid for the selected warehouse or query."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 on invalid usage, missing input or a constraint violation."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, UsageError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    except ConstraintViolation as error:
        log.error("%s", error)
        _show(error.violations, options)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=200, help="most rows to print per table"
    )
    add_command = partial(_add_command, parser.add_subparsers(required=True))

    _add_run_options(add_command("refresh", _refresh, "csv_folder", "warehouse"))

    franchises_parser = _add_run_options(
        add_command(
            "refresh-franchises", _refresh_franchises, "deliveries", "warehouse"
        )
    )
    franchises_parser.add_argument(
        "--layout", choices=list(DELIVERY_READERS), default="tree"
    )

    rebuild_parser = _add_run_options(add_command("rebuild", _rebuild, "warehouse"))
    rebuild_parser.add_argument("layer", choices=["silver", "gold"])

    add_command("merge", _merge, "batch_folder", "store")
    add_command("purge", _purge, "warehouse").add_argument(
        "cutoff", type=date.fromisoformat, help="a date such as 2022-01-01"
    )

    report_parser = add_command("report", _report, "warehouse")
    report_parser.add_argument("--only", action="append", choices=list(REPORTS))
    report_parser.add_argument(
        "--version", type=int, help="an earlier version of the gold layer"
    )
    report_parser.add_argument(
        "--franchise",
        help="the export folder to report on, in a warehouse of franchises",
    )

    _add_save_option(add_command("sql", _sql, "warehouse", "statement"))

    violations_parser = add_command("violations", _list_violations, "warehouse")
    violations_parser.add_argument("layer", choices=list(LAYERS))
    violations_parser.add_argument(
        "--rejected",
        action="store_true",
        help="those of the last run that stopped there",
    )

    add_command("history", _history, "warehouse")
    add_command("unused", _list_unused_folders, "warehouse").add_argument(
        "--keep", type=int, default=2, help="versions to keep per layer"
    )

    add_command("queries", _list_queries)
    query_parser = _add_save_option(add_command("query", _run_query))
    query_parser.add_argument("name", choices=list(catalogue.QUERIES), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="where a job that stores tables keeps them, and a stream resumes from",
    )
    return parser


def _add_command(
    commands, name: str, run: Callable[[Options], None], *positionals: str
) -> argparse.ArgumentParser:
    parser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(command=run)
    for positional in positionals:
        parser.add_argument(positional)
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--on-violation",
        type=OnViolation,
        choices=list(OnViolation),
        default=OnViolation.STOP,
    )
    parser.add_argument(
        "--run-id",
        help="repeat the ID of a stopped run to skip the layers that it finished",
    )
    return parser


def _add_save_option(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing it",
    )
    return parser


def _get_spark(options: Options) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _run(options: Options) -> Run:
    run = (
        Run(options.on_violation, id=options.run_id)
        if options.run_id
        else Run(options.on_violation)
    )
    log.info("Starting run %s.", run.id)
    return run


def _open_warehouse(options: Options) -> Warehouse:
    return Warehouse.open(_get_spark(options), options.warehouse)


def _show(df: DataFrame, options: Options) -> None:
    df.show(options.rows, truncate=False)


def _save_or_show(df: DataFrame, options: Options) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        _show(df, options)


def _refresh(options: Options) -> None:
    """Rebuild all fifteen tables from one folder of CSV exports."""
    warehouse = refresh_chain(
        _get_spark(options), options.csv_folder, options.warehouse, _run(options)
    )
    _show(warehouse_totals(warehouse), options)


def _refresh_franchises(options: Options) -> None:
    """Rebuild one warehouse per export folder."""
    outcomes_df = refresh_franchises(
        _get_spark(options),
        options.deliveries,
        options.warehouse,
        _run(options),
        options.layout,
    )
    _show(
        outcomes_df.groupBy("layer", "outcome").agg(
            F.count_distinct("folder").alias("folders")
        ),
        options,
    )


def _rebuild(options: Options) -> None:
    """Rebuild one layer from its stored upstream layer."""
    warehouse = _open_warehouse(options)
    warehouse.rebuild(options.layer, _run(options))
    _show(layer_totals(warehouse.layer(options.layer)), options)


def _merge(options: Options) -> None:
    """Merge a batch folder of new raw rows into the incremental orders and sales tables."""
    incremental_sales = IncrementalSales(_get_spark(options), options.store)
    incremental_sales.apply(read_feeds(_get_spark(options), options.batch_folder))
    _show(incremental_sales.read(FACT_SALES).groupBy("merge_action").count(), options)


def _purge(options: Options) -> None:
    """Delete customers inactive since the cutoff date, along with their orders and sales."""
    warehouse = _open_warehouse(options)
    if warehouse.silver.scope:
        raise UsageError(
            "This is a warehouse of franchises. Only that of a single chain can be purged."
        )
    for table, deleted_count in purge_inactive_customers(
        warehouse, options.cutoff
    ).items():
        print(f"{table}: {deleted_count} rows deleted")


def _report(options: Options) -> None:
    """Print the four reports from a single snapshot of the star schema."""
    layer = _open_warehouse(options).gold
    if bool(layer.scope) != bool(options.franchise):
        raise UsageError(
            "Give --franchise for a warehouse of franchises, and only for one."
        )
    gold_tables = layer.read(options.version)
    if options.franchise:
        gold_tables = {
            name: gold_tables[name].where(F.col("folder") == options.franchise)
            for name in layer.tables
        }
    for name in options.only or REPORTS:
        print(name)
        _show(REPORTS[name](gold_tables), options)


def _sql(options: Options) -> None:
    """Run Spark SQL on the warehouse tables, exposed as views such as gold_fact_sales."""
    _open_warehouse(options).create_views()
    _save_or_show(_get_spark(options).sql(options.statement), options)


def _list_violations(options: Options) -> None:
    """List the reported or quarantined rows of a layer."""
    layer = _open_warehouse(options).layer(options.layer)
    _show(
        (
            layer.rejections.published()[VIOLATIONS.name]
            if options.rejected
            else layer.violations()
        ),
        options,
    )


def _history(options: Options) -> None:
    """List the published versions of each layer, newest first, with row counts per table."""
    history_df = union_by_name(
        layer.history() for layer in _open_warehouse(options).published_layers()
    )
    _show(history_df.orderBy(F.desc("run_time"), "layer", "table_name"), options)


def _list_unused_folders(options: Options) -> None:
    """Print the data folders that recent versions no longer reference. Nothing is deleted."""
    for layer in _open_warehouse(options).layers:
        for folder in layer.store.unused_folders(options.keep):
            print(folder)


def _list_queries(options: Options) -> None:
    """List the queries that run on a folder of raw Parquet feeds."""
    for name in catalogue.QUERIES:
        print(f"{name:32} {catalogue.summary(name)}")


def _run_query(options: Options) -> None:
    """Run a named query on a folder of raw Parquet feeds."""
    if options.output and not catalogue.stores_tables(options.name):
        raise UsageError(f"{options.name} stores no tables, so it takes no --output.")
    output_kwargs = {"output": options.output} if options.output else {}
    _save_or_show(
        catalogue.QUERIES[options.name](
            _get_spark(options), options.data_dir, **output_kwargs
        ),
        options,
    )
