"""Running a job over a date range must produce the same output as running it for each date separately."""

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybook.catalog import JOBS
from daybook.formats.xlsx import read_sheets
from daybook.periods import Period
from daybook.plans.runs import Run
from daybook.session import run_concurrently
from daybook.sinks.warehouse import Warehouse
from daybook.sources.tables import TableFolder
from tests.support.builders import (
    FRIDAY,
    TUESDAY,
    utc_datetime,
    make_landed_file,
    table,
)
from tests.support.plain_files import PASSWORD

# The edge-case dataset (`odd_data`) has input for Friday, Saturday and Monday, but none for Tuesday.
DATE_RANGE = Period(FRIDAY, TUESDAY)
OVERWRITE_JOBS = """load_statement_bundle load_multifile_closeouts unify_broker_trade_files consolidate_gateway_logs
    refresh_security_prices refresh_fx_rates refresh_interest_rates reconciliation_report store_daily_reconciliations
    exchange_position_report exchange_filing daily_interest_report""".split()


def snapshot_warehouse(warehouse):
    """Return the sorted rows of each table partition and the contents of each published file, keyed by name."""
    root, rows_by_partition = Path(warehouse.root), {}
    for path in root.glob("tables/**/*.parquet"):
        if "quote_history" not in path.parts:
            rows = pq.ParquetFile(path).read().to_pylist()
            rows_by_partition.setdefault(path.parent.relative_to(root), []).extend(
                map(repr, rows)
            )
    published_paths = (path for path in root.glob("outbox/**/*") if path.is_file())
    files = {
        path.name: read_sheets(path.read_bytes()) or path.read_text()
        for path in published_paths
    }
    return {
        partition: sorted(rows) for partition, rows in rows_by_partition.items() if rows
    }, files


@pytest.mark.parametrize("job", OVERWRITE_JOBS)
def test_date_range_run_matches_daily_runs(spark, odd_data, tmp_path, job):
    range_warehouse, daily_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("whole", "nightly")
    )
    run = Run(
        TableFolder(spark, str(odd_data)),
        range_warehouse,
        DATE_RANGE,
        utc_datetime("2024-04-01"),
        archive_password=PASSWORD,
    )

    def run_daily_jobs():
        for day in reversed(DATE_RANGE.days()):
            JOBS[job](replace(run, warehouse=daily_warehouse, dates=day))

    run_concurrently(spark, partial(JOBS[job], run), run_daily_jobs)
    assert (
        snapshot_warehouse(range_warehouse)
        == snapshot_warehouse(daily_warehouse)
        != ({}, {})
    )
