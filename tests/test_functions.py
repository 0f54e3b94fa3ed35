import csv
import io
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.functions import csv_text, dates, filenames, headers, numbers
from daybook.periods import Period, next_weekday, previous_weekday
from tests.support.builders import FRIDAY, MONDAY, TUESDAY

DATES_IN_2024 = [date(2024, 1, 1) + timedelta(n) for n in range(366)]


@pytest.fixture
def evaluate(spark):
    """Return a helper that loads values into column `x` and maps each value to its expression results."""

    def evaluate_expressions(values, *expressions):
        rows = (
            spark.createDataFrame(pa.table({"x": list(values)}))
            .select("x", *expressions)
            .collect()
        )
        return {
            row[0]: row[1] if len(expressions) == 1 else tuple(row[1:]) for row in rows
        }

    return evaluate_expressions


@pytest.mark.parametrize("count", [-11, -5, -1, 1, 2, 5, 11])
def test_business_day_shift_matches_numpy(evaluate, count):
    expected = {
        day: np.busday_offset(
            day, count, roll="backward" if count > 0 else "forward"
        ).item()
        for day in DATES_IN_2024
    }
    assert evaluate(DATES_IN_2024, dates.shift_business_days("x", count)) == expected


def test_python_date_helpers_match_column_expressions(evaluate):
    shifts = evaluate(
        DATES_IN_2024,
        dates.shift_business_days("x", -1),
        dates.shift_business_days("x", 1),
    )
    assert shifts == {
        day: (previous_weekday(day), next_weekday(day)) for day in DATES_IN_2024
    }


def test_month_ending_on_weekend(evaluate):
    last_business_day = date(2024, 3, 29)
    expected = {
        FRIDAY: (last_business_day, False, False, True),
        date(2024, 3, 2): (last_business_day, False, True, True),
        last_business_day: (last_business_day, True, True, True),
        date(2024, 3, 30): (last_business_day, True, False, False),
    }
    mtd_conditions = [
        dates.in_month_to_date("x", F.lit(last_business_day), include_first)
        for include_first in (False, True)
    ]
    assert (
        evaluate(
            expected,
            dates.last_business_day("x"),
            dates.is_last_business_day("x"),
            *mtd_conditions,
        )
        == expected
    )


def test_null_or_empty_override_defaults_to_previous_weekday(evaluate):
    expected = {None: FRIDAY, "": FRIDAY, "2024-03-05": TUESDAY}
    assert (
        evaluate(expected, dates.resolve_business_date("x", F.lit(MONDAY))) == expected
    )
    assert {
        text: Period.resolve(text, FRIDAY).single_day for text in expected
    } == expected


def test_period_parsing_and_splitting():
    assert Period.resolve("all", FRIDAY) == Period()
    assert Period.resolve("2024-03-04..", FRIDAY) == Period(MONDAY, None)
    assert Period(FRIDAY, TUESDAY).split(3) == [
        Period(FRIDAY, date(2024, 3, 3)),
        Period(MONDAY, TUESDAY),
    ]
    for invalid_period in ("2024-03-05..2024-03-01", "yesterday"):
        with pytest.raises(ValueError):
            Period.resolve(invalid_period, FRIDAY)


def test_number_parsing_returns_null_for_invalid_formats(evaluate):
    invalid_values = [
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "１",
        "1,000",
        "0.1234567",
        "1234567890123",
        None,
    ]
    expected = {
        "-007": (-7, -7),
        "999999999999.999999": (Decimal("999999999999.999999"), None),
    }
    expected |= dict.fromkeys(invalid_values, (None, None))
    assert (
        evaluate(expected, numbers.to_decimal("x"), numbers.to_whole_number("x"))
        == expected
    )


def test_extracts_dates_and_clients_from_file_names(evaluate):
    expected = {
        "A_20240301_20240304_PS.CSV": (FRIDAY, None, None),
        "Newtrades_1234567_010324 - Åb_1 (2) - x.csv": (None, FRIDAY, "Åb_1"),
        "Statement 30022024 010324 -AB": (None, None, None),
        "00000101 - .csv": (None, None, None),
    }
    expressions = (
        filenames.year_first_date("x"),
        filenames.day_first_date("x"),
        filenames.extract_client_from_filename("x"),
    )
    assert evaluate(expected, *expressions) == expected


def test_header_cleaning(evaluate):
    expected = {
        "P&L Amt.": ("PLAmt", "PLAmt", "P&L Amt"),
        ".Buy-Sell/x": ("Buy-Sellx", "BuySellx", "BuySell/x"),
        "Net-Liq V.(USD).": ("Net-LiqV(USD)", "NetLiqV(USD)", "NetLiq V."),
    }
    patterns = (
        headers.SEPARATOR_PATTERN,
        headers.SEPARATOR_AND_HYPHEN_PATTERN,
        headers.OUTER_DOT_HYPHEN_UNIT_PATTERN,
    )
    assert (
        evaluate(
            expected,
            *(headers.clean_headers(F.array("x"), pattern)[0] for pattern in patterns),
        )
        == expected
    )


def parse_csv_fields(text):
    return F.transform(
        csv_text.split_records(text),
        lambda line: F.transform(csv_text.split_raw_fields(line), csv_text.unquote),
    )


def test_csv_parsing_matches_stdlib_for_all_short_inputs(evaluate):
    texts = [
        "".join(parts)
        for length in range(7)
        for parts in product(["a", ",", '"', "\n", "\r\n"], repeat=length)
    ]
    tables = {
        text: [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for text in texts
    }
    expected = {
        text: (table, all(len(record) <= 2 for record in table))
        for text, table in tables.items()
    }
    assert (
        evaluate(
            texts, parse_csv_fields("x"), csv_text.has_at_most_n_fields("x", F.lit(2))
        )
        == expected
    )


def test_very_long_fields_and_files_do_not_overflow_stack(evaluate):
    field = 'a,"b"\n' * 200_000
    assert evaluate([field], parse_csv_fields(csv_text.quote("x"))) == {
        field: [[field]]
    }
    text = '1,"2"\r\n' * 300_000
    assert evaluate(
        [text],
        F.size(csv_text.split_records("x")),
        csv_text.has_at_most_n_fields("x", F.lit(2)),
    )[text] == (300_000, True)
