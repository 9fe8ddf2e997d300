"""End-to-end tests for the CLI commands. The database runs in-process; no server is started."""

import json
import re
from datetime import date

import pytest
from pyarrow import csv

from staymetrics import catalog
from staymetrics.cli import main
from staymetrics.schemas import (
    APARTMENT_ATTRIBUTES,
    APARTMENTS,
    BOOKINGS,
    CURATED,
    PRESENTATION,
    USER_VIEWING,
)
from staymetrics.sources.warehouse import FolderWarehouse
from tests.compare import bag
from tests.made_up import (
    as_arrow,
    attributes,
    booking,
    make_delivered_df,
    listing,
    view,
    write_tables,
)

ROWS = {
    APARTMENT_ATTRIBUTES: [attributes(pets_allowed=None)],
    APARTMENTS: [listing()],
    BOOKINGS: [booking(1), booking(1), booking(2, total_price="50")],
    USER_VIEWING: [view()],
}

EXPORTED = {
    APARTMENT_ATTRIBUTES: [attributes(pets_allowed="NA")],
    APARTMENTS: [
        listing(listing_created_on="6/1/2020", last_modified_timestamp="31/2/2021")
    ],
    BOOKINGS: [booking(booking_date="01/03/2021 9:30") | {"paid with": "card"}],
    USER_VIEWING: [view(day="1/3/2021")],
}


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def exports(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    for table, rows in EXPORTED.items():
        arrow_table = as_arrow(table, rows)
        for name in rows[0].keys() - table.columns:
            arrow_table = arrow_table.append_column(name, [[row[name] for row in rows]])
        csv.write_csv(arrow_table, export_dir / f"{table.name}.csv")
    return export_dir


def test_list_prints_every_query_with_description(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.queries().keys()


def test_batch_cleans_csv_exports_and_loads_catalog(spark, exports, tmp_path):
    source_args = ["--csv", exports, "--null", "NA", "--day-first"]
    assert (
        run("batch", "monday", tmp_path, *source_args, "--catalog", "--until", CURATED)
        == 0
    )
    bookings_df = spark.sql("SELECT booking_date, `paid with` FROM curated.bookings")
    assert bag(bookings_df) == {(date(2021, 3, 1), "card"): 1}
    assert bag(spark.table("curated.apartment_attributes")[["pets_allowed"]]) == {
        ("False",): 1
    }
    assert not spark.catalog.databaseExists(PRESENTATION)


def test_query_reads_stored_curated_layer(spark, tmp_path):
    source_dir = write_tables(tmp_path, ROWS)
    run("batch", "monday", tmp_path, "--parquet", source_dir, "--until", CURATED)
    run(
        "query",
        "popular_cities",
        tmp_path / "warehouse",
        "--output",
        tmp_path / "result",
    )
    assert bag(spark.read.parquet(f"{tmp_path}/result")) == {("Alder", 9, 2): 1}


def test_stages_run_individually_with_orc_warehouse(spark, tmp_path):
    config_path = tmp_path / "warehouse.json"
    config_path.write_text(json.dumps({"format": "orc", "path": f"{tmp_path}/orc"}))
    args = [tmp_path / "site", "--warehouse", config_path]
    assert [
        run("stage", stage, *args) for stage in ("extract", CURATED, PRESENTATION)
    ] == [1, 1, 1]
    assert (
        run("stage", "extract", *args, "--parquet", write_tables(tmp_path, ROWS)) == 0
    )
    assert [run("stage", stage, *args) for stage in (CURATED, PRESENTATION)] == [0, 0]
    assert bag(spark.read.orc(f"{tmp_path}/orc/{PRESENTATION}/top_listings")) == {
        (1, 9, 150): 1
    }
    assert sorted(layer.name for layer in tmp_path.glob("orc/*")) == [
        CURATED,
        PRESENTATION,
    ]


def test_reload_restores_archived_run_and_rejects_unknown_run(spark, tmp_path):
    site_dir = tmp_path / "site"
    warehouse = FolderWarehouse(spark, f"{tmp_path}/site/warehouse")
    run("batch", "monday", site_dir, "--parquet", write_tables(tmp_path, ROWS))
    archived_files = {
        file: file.read_bytes() for file in site_dir.glob("archive/*/*/*")
    }
    warehouse.write(warehouse.read(CURATED, "bookings").limit(0), CURATED, "bookings")
    warehouse.write(spark.range(1), PRESENTATION, "top_listings")

    assert run("reload", "tuesday", site_dir) == 1
    assert warehouse.read(CURATED, "bookings").isEmpty()
    assert run("reload", "monday", site_dir) == 0
    assert bag(warehouse.read(PRESENTATION, "top_listings")) == {(1, 9, 150): 1}
    assert {
        file: file.read_bytes() for file in site_dir.glob("archive/*/*/*")
    } == archived_files


def test_preview_supports_arbitrary_tables(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("side,a.b\n3,x\n1, y \n2,\n")
    options = [
        "--csv",
        tmp_path,
        "--single-line",
        "--rows",
        2,
        "--output",
        tmp_path / "cells",
    ]
    run("preview", "notes", *options)
    cells_df = spark.read.parquet(f"{tmp_path}/cells").orderBy(
        "side", "row_no", "column_position"
    )
    values = [cell.cell_value for cell in cells_df.collect()]
    assert values == ["1", " y ", "2", None, "2", None, "3", "x"]
    inferred_types = bag(cells_df[["column_name", "inferred_type"]])
    assert inferred_types == {("side", "integer"): 4, ("a.b", "text"): 4}


def test_query_accepts_date_range_arguments(spark, tmp_path):
    monday_views = [
        view(user, day=f"2024-01-{day:02}") for day in (1, 8, 15) for user in range(9)
    ]
    query_args = [
        "unusual_daily_volumes",
        write_tables(tmp_path, {USER_VIEWING: monday_views}),
    ]
    date_range_args = ["--first-day", "2024-01-01", "--last-day", "2024-01-22"]
    run("query", *query_args, *date_range_args, "--output", tmp_path / "result")
    expected_anomaly = ("user_viewing", date(2024, 1, 22), 0, 9, "low")
    assert bag(spark.read.parquet(f"{tmp_path}/result")) == {expected_anomaly: 1}
    with pytest.raises(SystemExit, match="top_listings has no first_day or last_day"):
        run("query", "top_listings", tmp_path, *date_range_args)


def test_batch_returns_nonzero_exit_code_when_source_is_missing(spark, tmp_path):
    assert (
        run(
            "batch",
            "monday",
            tmp_path,
            "--parquet",
            tmp_path / "nowhere",
            "--retries",
            0,
        )
        == 1
    )


def test_profile_includes_undeclared_csv_columns(spark, exports, tmp_path):
    run("profile", "--csv", exports, "--null", "NA", "--output", tmp_path / "profile")
    profiles = {
        row.column_name: row
        for row in spark.read.parquet(f"{tmp_path}/profile").collect()
    }
    assert profiles["paid with"].top_value == "card"
    assert (
        profiles["pets_allowed"].missing,
        profiles["pets_allowed"].unique_values,
    ) == (1, 0)
    assert (profiles["booking_id"].kind, profiles["total_price"].p50) == (
        "numeric",
        100,
    )


def test_stream_processes_pending_inbox_files(spark, tmp_path):
    make_delivered_df(spark, BOOKINGS, ROWS[BOOKINGS]).write.parquet(
        f"{tmp_path}/job/inbox/bookings"
    )
    options = [
        "--tables",
        write_tables(tmp_path, ROWS),
        "--output",
        tmp_path / "result",
    ]
    run("stream", "popular_cities", tmp_path / "job", *options)
    assert bag(spark.read.parquet(f"{tmp_path}/result")) == {("Alder", 9, 2): 1}
