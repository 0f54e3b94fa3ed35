"""Market data refreshes: dates derived from the current time, and rerun behavior."""

import os
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook.operators.calendars import Calendar
from daybook.plans.runs import Run
from daybook.sources.database import create_embedded_database, read_table
from daybook.sources.tables import TableFolder
from tests.support.builders import (
    FRIDAY,
    MONDAY,
    TUESDAY,
    make_arrow_table,
    utc_datetime,
    table,
)
from tests.support.results import get_query_plan, collect_sorted_rows


def make_quote(ticker, value, timestamp, field="PX_LAST"):
    return {
        "ticker": ticker,
        "field_name": field,
        "field_value": value,
        "quoted_at": utc_datetime(timestamp),
    }


@pytest.fixture
def folder_run(spark, warehouse, tmp_path):
    """Return a Friday Run backed by a data directory, and a function that adds a Parquet file to an input table."""

    def write_table_file(table_name, file_name, *rows):
        path = tmp_path / "data" / f"{table_name}.parquet" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), path)
        return path

    write_table_file(
        "security_master",
        "a",
        {"ticker": "A", "product_code": "BON"},
        {"product_code": "FUT"},
    )
    write_table_file("security_prices", "a", {"security_code": 1, "rate": 1})
    write_table_file("rate_benchmarks", "a", {"ticker": "B"})
    return (
        Run(
            TableFolder(spark, str(tmp_path / "data")),
            warehouse,
            FRIDAY,
            database=create_embedded_database(spark),
        ),
        write_table_file,
    )


def make_quotes_at(value, timestamp):
    return [
        make_quote(ticker, value, timestamp) for ticker in ("A", "USDJPY Curncy", "B")
    ]


def test_outlier_date_does_not_inflate_calendar_query_plan(spark):
    dates_df = spark.createDataFrame(
        zip([date(1900, 1, 1), FRIDAY, MONDAY, TUESDAY, date.max]), "day date"
    )
    slots_df = dates_df.withColumn(
        "slot", Calendar([FRIDAY, MONDAY, date(9999, 1, 1)]).slot(F.col("day"))
    )
    assert [slot for _, slot in collect_sorted_rows(slots_df)] == [0, 0, 1, 2, None]
    assert len(get_query_plan(slots_df)) < 5000
