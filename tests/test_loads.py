"""Load job behavior: run dates, reruns, corrections, rejected files and restarts."""

from dataclasses import replace

import pytest

from daybook.periods import ALL_DATES
from daybook.plans.deliveries import timeliness
from daybook.plans.loads import client_files
from daybook.plans.routes import discovery
from daybook.plans.runs import Run
from daybook.settings import Settings
from daybook.sinks.rejects import rejected_files_table
from daybook.sources.tables import TableFolder
from tests.support import plain_jobs
from tests.support.builders import (
    FRIDAY,
    MONDAY,
    TUESDAY,
    utc_datetime,
    make_landed_file,
    table,
)
from tests.support.odd_tables import DAYS
from tests.support.results import assert_same_rows, sort_rows, collect_sorted_rows

MONDAY_MORNING = utc_datetime("2024-03-04 03:00")


@pytest.fixture
def run_over(spark, warehouse):
    """Return a factory that builds a Monday-morning Run from the given landed files."""

    def make_context(*files, dates=None, **options):
        inputs = {
            "landed_files": table(spark, "landed_files", *files),
            "product_map": table(spark, "product_map"),
        }
        return Run(inputs, warehouse, dates, MONDAY_MORNING, **options)

    return make_context


def read_rejected_files(warehouse, job):
    return collect_sorted_rows(
        warehouse[rejected_files_table(job)].read(), "file_name", "reason"
    )


def test_load_clears_dates_without_accepted_files(run_over, warehouse):
    content = 'TRADE PRICE,SETTLEMENT PRICE,UNREALISED P&L.\n1,2,"-1,234"\n'
    files = [
        make_landed_file("larch", f"A_{day:%Y%m%d}_OP.CSV", content)
        for day in (FRIDAY, MONDAY, TUESDAY)
    ]
    client_files.load_multifile_positions(run_over(*files, dates="all"))
    client_files.load_multifile_positions(run_over(dates=FRIDAY))
    client_files.load_multifile_positions(
        run_over(
            make_landed_file("larch", "A_20240304_OP.CSV", "LOT\n1\n"), dates="all"
        )
    )

    positions_df = warehouse[client_files.POSITIONS].read()
    assert collect_sorted_rows(
        positions_df, "business_date", "unrealised_pl", "loaded_at"
    ) == [(TUESDAY, -1234, MONDAY_MORNING)]
    loaded_files_df = warehouse[
        client_files.loaded_files_table("load_multifile_positions")
    ].read()
    assert collect_sorted_rows(loaded_files_df, "file_name") == [("A_20240305_OP.CSV",)]
    assert read_rejected_files(warehouse, "load_multifile_positions") == [
        ("A_20240304_OP.CSV", "missing_column")
    ]


def test_undelivered_folder_is_pending_until_deadline_then_missing(run_over):
    last_delivery_dates = {
        "punctual": "20240301",
        "silent": "20240229",
        "forgotten": "20240131",
        "closed": "20240131",
    }
    files = (
        make_landed_file("birch", f"ST4_{day}.CSV", "", folder=folder)
        for folder, day in last_delivery_dates.items()
    )
    run = run_over(
        *files, settings=Settings.from_toml("closed_folders.closed = 2024-01-31")
    )
    for now, status in (
        ("2024-03-02 08:59", "pending"),
        ("2024-03-02 09:00", "missing"),
    ):
        overdue_df = timeliness.check_deliveries(replace(run, now=utc_datetime(now)))
        assert collect_sorted_rows(overdue_df, "folder", "business_date", "status") == [
            ("forgotten", FRIDAY, status),
            ("silent", FRIDAY, status),
        ]


def test_incremental_route_discovery_matches_full_run(spark, odd_data, warehouse):
    run = Run(TableFolder(spark, str(odd_data)), warehouse)
    new_routes = [
        row
        for day in DAYS[2:]
        for row in collect_sorted_rows(
            discovery.discover_account_routes(replace(run, dates=day))
        )
    ]
    assert sort_rows(new_routes) == sort_rows(
        plain_jobs.discover_account_routes(odd_data)
    )
    known_routes = collect_sorted_rows(run.inputs["known_routes"])
    assert_same_rows(
        warehouse[discovery.ROUTES].read(),
        known_routes + [row[1:] for row in new_routes],
    )
    assert set(
        collect_sorted_rows(warehouse[discovery.STAGED_FILLS].read(), "business_date")
    ) == {(DAYS[-1],)}
    assert discovery.discover_account_routes(
        replace(run, dates=ALL_DATES), null_safe=True
    ).isEmpty()
