"""Load, check and analyse the data of an apartment-booking site."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staymetrics import catalog
from staymetrics.plans import reruns
from staymetrics.plans.journal import RunOvertaken
from staymetrics.plans.workflow import ARCHIVE, OUTPUTS, BatchRun, TablesFailed
from staymetrics.quality.profiling import preview_tables
from staymetrics.quality.repair import repair_and_export, repaired_source
from staymetrics.quality.statistics import profile_tables
from staymetrics.schemas import ORIGIN_BY_SOURCE_TABLE, SOURCE_TABLES, Table
from staymetrics.session import build_session
from staymetrics.sources.csv import csv_source
from staymetrics.sources.database import Database
from staymetrics.sources.tables import Source, parquet_source
from staymetrics.sources.warehouse import (
    CatalogWarehouse,
    DatabaseWarehouse,
    FolderWarehouse,
    MissingInput,
    Warehouse,
)
from staymetrics.streaming.jobs import STREAMS

log = logging.getLogger(__name__)

DEFAULT_SHOW_ROWS = 40

_DATABASE_FILE_HELP = (
    'a JSON file with the JDBC "url" and options such as "user" and "password"'
)
_FOLDER_HELP = "where extracts, archive, journal and warehouse are kept"
_OUTPUT_HELP = (
    "a new folder for the whole result, as Parquet; without it the first rows are shown"
)

# Date parameters accepted by some queries, mapped to their help text.
_DATE_OPTIONS = {
    "first_day": "the first day of the period, for queries that have one",
    "last_day": "the last day of that period",
    "cutoff": "the day before which a model learns",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staymetrics").setLevel(logging.INFO)
    try:
        options.command(options)
    except TablesFailed as exc:
        log.error("stopped; start the same run again to resume it: %s", exc)
        return 1
    except (RunOvertaken, MissingInput) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="staymetrics", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], help_text: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    batch = add_command("batch", _run_batch, "run or resume the batch")
    batch.add_argument("run_id", help="a name for the run, such as its date")
    batch.add_argument("folder", help=_FOLDER_HELP)
    _add_source_args(batch)
    batch.add_argument(
        "--day-first", action="store_true", help="repair day-first dates first"
    )
    _add_warehouse_args(batch)
    batch.add_argument(
        "--append", action="store_true", help="keep the rows of earlier runs"
    )
    batch.add_argument(
        "--until", choices=OUTPUTS, default=ARCHIVE, help="the last stage to run"
    )
    batch.add_argument(
        "--retries", type=int, default=BatchRun.retries, help="per failed table"
    )

    stage = add_command(
        "stage", _run_stage, "run one stage of the batch on what is stored"
    )
    stage.add_argument("stage", choices=reruns.SINGLE_STAGES)
    stage.add_argument("folder", help=_FOLDER_HELP)
    _add_source_args(stage, required=False)
    _add_warehouse_args(stage)

    reload = add_command(
        "reload", _reload, "rebuild all layers from the archive of an earlier run"
    )
    reload.add_argument("run_id", help="the archived run")
    reload.add_argument("folder", help=_FOLDER_HELP)
    _add_warehouse_args(reload)

    preview = add_command(
        "preview", _preview, "show the outer rows and column types of any tables"
    )
    preview.add_argument(
        "tables", nargs="*", default=[table.name for table in SOURCE_TABLES]
    )
    _add_source_args(preview)
    preview.add_argument("--rows", type=int, default=5, help="how many from each end")
    preview.add_argument("--output", help=_OUTPUT_HELP)

    profile = add_command(
        "profile", _profile, "describe every column of the four source tables"
    )
    _add_source_args(profile)
    profile.add_argument("--output", help=_OUTPUT_HELP)

    repair = add_command(
        "repair", _repair, "rewrite hand exports as CSV with year-first dates"
    )
    repair.add_argument("folder", help="where the repaired tables are written")
    _add_source_args(repair)

    add_command("list", _list_queries, "list the named queries")

    query = add_command("query", _run_query, "run a named query")
    query.add_argument("name", choices=catalog.queries(), metavar="name")
    query.add_argument(
        "data_dir", help="a folder of <table>.parquet files, or a warehouse folder"
    )
    for name, option_help in _DATE_OPTIONS.items():
        flag = f"--{name.replace('_', '-')}"
        query.add_argument(
            flag, type=date.fromisoformat, metavar="DATE", help=option_help
        )
    query.add_argument("--output", help=_OUTPUT_HELP)

    stream = add_command(
        "stream", _run_stream, "bring a table up to date with the files that arrived"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "folder", help="holds inbox/<table>, and the job's table and checkpoint"
    )
    stream.add_argument(
        "--tables", metavar="FOLDER", help="a warehouse or delivered tables"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help='keep running, as in "1 minute"'
    )
    stream.add_argument("--output", help=_OUTPUT_HELP)
    return parser


def _add_source_args(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument("--parquet", metavar="FOLDER", help="read <table>.parquet files")
    group.add_argument("--csv", metavar="FOLDER", help="read <table>.csv files")
    group.add_argument(
        "--database", metavar="FILE", help=f"read a database: {_DATABASE_FILE_HELP}"
    )
    parser.add_argument(
        "--null",
        action="append",
        default=[],
        metavar="TEXT",
        help="CSV text for a missing value",
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV value holds a line break, so that many tasks can share a file",
    )


def _add_warehouse_args(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    help_text = f'{_DATABASE_FILE_HELP}, or with the "path" and "format" of a warehouse in files'
    group.add_argument("--warehouse", metavar="FILE", help=help_text)
    group.add_argument(
        "--catalog", action="store_true", help="load the session's catalog"
    )


def _run_batch(options: Namespace) -> None:
    spark = build_session(f"batch {options.run_id}")
    source = _build_source(spark, options)
    warehouse = _build_warehouse(
        spark, options, options.run_id if options.append else None
    )
    if options.day_first:
        source = repaired_source(source)
    batch_run = BatchRun(
        spark, source, warehouse, options.folder, options.run_id, options.retries
    )
    batch_run.run(stop_after=(options.until, OUTPUTS[options.until][-1]))


def _run_stage(options: Namespace) -> None:
    spark = build_session(f"stage {options.stage}")
    source = _build_source(spark, options)
    warehouse = _build_warehouse(spark, options)
    reruns.run_stage(spark, options.stage, options.folder, warehouse, source)


def _reload(options: Namespace) -> None:
    spark = build_session(f"reload {options.run_id}")
    reruns.reload_run(
        spark, options.run_id, options.folder, _build_warehouse(spark, options)
    )


def _preview(options: Namespace) -> None:
    source = _build_source(build_session("preview"), options)
    tables = {
        table: source(table) for table in (Table(name, {}) for name in options.tables)
    }
    sort_cols = ("table_name", "side", "row_no", "column_position")
    num_cells = 2 * options.rows * sum(len(df.columns) for df in tables.values())
    _write_or_show(
        preview_tables(tables, options.rows).orderBy(*sort_cols),
        options.output,
        num_cells,
    )


def _profile(options: Namespace) -> None:
    source = _build_source(build_session("profile"), options)
    _write_or_show(
        profile_tables({table: source(table) for table in SOURCE_TABLES}),
        options.output,
    )


def _repair(options: Namespace) -> None:
    spark = build_session("repair")
    source = _build_source(spark, options)
    exports = {
        export: source(table) for table, export in ORIGIN_BY_SOURCE_TABLE.items()
    }
    _write_or_show(repair_and_export(spark, exports, options.folder))


def _list_queries(_: Namespace) -> None:
    for name, query in catalog.queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: Namespace) -> None:
    query = catalog.queries()[options.name]
    date_args = {
        name: value for name in _DATE_OPTIONS if (value := getattr(options, name))
    }
    if unsupported_args := date_args.keys() - inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} has no {' or '.join(sorted(unsupported_args))}"
        )
    _write_or_show(
        query(build_session(options.name), options.data_dir, **date_args),
        options.output,
    )


def _run_stream(options: Namespace) -> None:
    stream = STREAMS[options.name]
    if stream.static and not options.tables:
        raise SystemExit(
            f"{options.name} needs --tables, to read {stream.static[0].name} from"
        )
    job = stream.in_folder(
        build_session(f"stream {options.name}"), options.folder, options.tables
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    _write_or_show(job.read(), options.output)


def _write_or_show(
    df: DataFrame, output_dir: str | None = None, num_rows: int = DEFAULT_SHOW_ROWS
) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(num_rows, truncate=32)


def _build_source(spark: SparkSession, options: Namespace) -> Source | None:
    if options.database:
        return _build_database(spark, _settings(options.database)).source()
    if options.csv:
        return csv_source(spark, options.csv, options.null, options.single_line)
    return parquet_source(spark, options.parquet) if options.parquet else None


def _build_warehouse(
    spark: SparkSession, options: Namespace, load_id: str | None = None
) -> Warehouse:
    if options.catalog:
        return CatalogWarehouse(spark, load_id)
    settings = _settings(options.warehouse) if options.warehouse else {}
    if "url" in settings:
        return DatabaseWarehouse(_build_database(spark, settings), load_id)
    root = settings.pop("path", f"{options.folder}/warehouse")
    return FolderWarehouse(
        spark, root, load_id, settings.pop("format", "parquet"), settings
    )


def _settings(settings_file: str) -> dict:
    """Load settings from a JSON file to keep credentials out of process lists and shell history."""
    return json.loads(Path(settings_file).read_text(encoding="utf-8"))


def _build_database(spark: SparkSession, settings: dict) -> Database:
    url = settings.pop("url")
    connections = settings.pop("connections", Database.connections)
    write_format = settings.pop("format", Database.write_format)
    return Database(spark, url, settings, connections, write_format)
