"""Tests that read back published report files and verify their contents."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from daybook.formats.xlsx import read_sheets
from daybook.operators.ordered import assign_chunk_numbers
from daybook.plans.cash import interest
from daybook.plans.gateways import logs
from daybook.plans.positions import exchange, filing
from daybook.plans.reconciliation import trades
from daybook.plans.runs import Run
from daybook.settings import FilingRules, Settings
from daybook.sinks.exports import export_csv, export_workbooks, render_line_blocks
from tests.support.builders import (
    FRIDAY,
    MONDAY,
    TUESDAY,
    utc_datetime,
    make_landed_file,
    table,
)
from tests.support.costs import stages_run
from tests.support.results import sort_rows, collect_sorted_rows

SPECIAL_CHAR_STRINGS = [
    " 007 ",
    'a,"b"',
    "<&>]]>",
    "two\r\nlines",
    "é\U0001f600",
    "_x0041_",
    None,
]
CONTROL_CHAR_STRINGS = ["a\1b\0\1\uffff", "_x0041\2"]


def get_published_files(warehouse, pattern):
    return {
        path.name: path
        for path in sorted(Path(warehouse.root).glob(f"outbox/{pattern}"))
    }


def read_sheet(path):
    [(name, rows)] = read_sheets(path.read_bytes())
    return name, [cells for _, cells, _ in rows]


@pytest.mark.usefixtures("as_if_large")
def test_export_workbooks_splits_files_at_row_limit(spark, warehouse):
    rows = [(text, n) for n, text in enumerate(SPECIAL_CHAR_STRINGS * 7)]
    df = spark.createDataFrame(rows, "text string, n int").selectExpr(
        "*", "'day' AS file_stem"
    )
    export_workbooks(
        df,
        warehouse.outbox("x"),
        "A & B",
        ["n"],
        expected=["day", "nil"],
        rows_per_sheet=20,
    )

    cells = [[text, str(n)] for text, n in rows]
    expected = {
        "day": cells[:20],
        "day_part2": cells[20:40],
        "day_part3": cells[40:],
        "nil": [],
    }
    files = get_published_files(warehouse, "x/*")
    assert {name: read_sheet(path) for name, path in files.items()} == {
        f"{stem}.xlsx": ("A & B", [["text", "n"], *part])
        for stem, part in expected.items()
    }
    assert read_sheets(files["day.xlsx"].read_bytes())[0][1][1] == (
        2,
        [" 007 ", "0"],
        [2],
    )


def test_multi_workbook_export_shuffles_rows_once(spark, warehouse):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "'month' AS file_stem", "id DIV 30 AS client", "id % 30 AS n"
    )
    with stages_run(spark) as stages:
        export_workbooks(
            df, warehouse.outbox("x"), "Sheet", ["client", "n"], rows_per_sheet=2500
        )
    assert 6000 <= sum(stage.rows_shuffled for stage in stages) < 7500
    cells = [list(map(str, divmod(n, 30))) for n in range(6000)]
    sheets = [
        read_sheet(path)[1][1:]
        for path in get_published_files(warehouse, "x/*").values()
    ]
    assert sheets == [cells[:2500], cells[2500:5000], cells[5000:]]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("size", [1, 6, 25, 72])
def test_assign_chunk_numbers_handles_null_and_skewed_keys(spark, size):
    sort_keys = [
        (account, n or None)
        for account, count in ((None, 6), ("", 1), ("A", 60), ("B", 5))
        for n in range(count)
    ]
    groups = {None: sort_keys, "long": sort_keys[3:], "short": sort_keys[:1]}
    expected = [
        (stem, *key, n // size + 1)
        for stem, group_keys in groups.items()
        for n, key in enumerate(group_keys)
    ]
    df = spark.createDataFrame(
        [row[:3] for row in reversed(expected)], "stem string, account string, n int"
    )
    assert collect_sorted_rows(
        assign_chunk_numbers(df, ["stem"], ["account", "n"], size, "part")
    ) == sort_rows(expected)
    assert assign_chunk_numbers(
        df.limit(0), ["stem"], ["account", "n"], size, "part"
    ).isEmpty()


def test_export_workbooks_preserves_control_characters(spark, warehouse):
    df = spark.createDataFrame(
        enumerate(CONTROL_CHAR_STRINGS), "n int, text string"
    ).selectExpr("*", "'day' AS file_stem")
    export_workbooks(df, warehouse.outbox("x"), "Sheet", ["n"])
    assert [
        text
        for _, text in read_sheet(get_published_files(warehouse, "x/*")["day.xlsx"])[1][
            1:
        ]
    ] == CONTROL_CHAR_STRINGS


@pytest.mark.usefixtures("as_if_large")
def test_single_file_is_sorted_and_rendered_by_multiple_tasks(spark, warehouse):
    df = spark.range(5000).selectExpr("'a.txt' AS file_name", "id * 7919 % 5000 AS n")
    assert (
        len(
            set(
                collect_sorted_rows(
                    render_line_blocks(df, df.n.cast("string"), ["n"]), "part"
                )
            )
        )
        > 1
    )
    export_csv(df, warehouse.outbox("x"), ["n"])
    assert get_published_files(warehouse, "x/*")["a.txt"].read_text().split() == [
        "n",
        *map(str, range(5000)),
    ]


def test_export_csv_preserves_text_and_order_across_arrow_batches(
    spark, warehouse, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [
        (name, -n, text)
        for name in ("a.txt", "b.txt")
        for n, text in enumerate(SPECIAL_CHAR_STRINGS)
    ]
    export_csv(
        spark.createDataFrame(rows, "file_name string, n int, text string"),
        warehouse.outbox("x"),
        ["n"],
    )
    files = get_published_files(warehouse, "x/*")
    assert list(files) == ["a.txt", "b.txt"]
    for path in files.values():
        with path.open(newline="", encoding="utf-8") as csv_file:
            assert list(csv.reader(csv_file)) == [
                ["n", "text"],
                *([str(n), text or ""] for _, n, text in rows[6::-1]),
            ]


def test_reconciliation_report_is_stored_and_published_per_date(spark, warehouse):
    fills = table(
        spark, "fills", {"lots": 5}, {"side": "S", "lots": 2}, {"trade_date": MONDAY}
    )
    inputs = {"fills": fills, "broker_trades": table(spark, "broker_trades", {})}
    context = Run(inputs, warehouse, now=utc_datetime("2024-03-04 08:00"))
    trades.reconciliation_report(context)
    [(name, path)] = get_published_files(warehouse, "reconciliation/*/*").items()
    header = warehouse[trades.RECONCILIATION].columns
    assert name == "reconciliation_2024-03-01.xlsx"
    assert read_sheet(path) == (
        "Reco",
        [header, ["2024-03-01", "001", "1", "3", "1", "2", "break"]],
    )

    trades.reconciliation_report(replace(context, dates=MONDAY))
    stored_rows = collect_sorted_rows(
        warehouse[trades.RECONCILIATION].read(), "business_date", "status"
    )
    assert stored_rows == [(FRIDAY, "break"), (MONDAY, "client_only")]


def test_monthly_interest_report_is_published_only_by_scheduled_month_end_run(
    spark, warehouse
):
    quotes = [{"field_value": "3.6"}, {"field_name": "CRNCY", "field_value": "USD"}]
    balances = [
        {"amount": 5},
        {"amount": 1000, "balance_date": TUESDAY},
        {"balance_date": utc_datetime("2024-04-02").date()},
    ]
    inputs = {
        "cash_balances": table(spark, "cash_balances", *balances),
        "market_quotes": table(
            spark,
            "market_quotes",
            *quotes,
            {"ticker": "U", "quoted_at": utc_datetime("2024-03-04")},
        ),
        "rate_benchmarks": table(spark, "rate_benchmarks", {"ticker": "T"}),
    }
    interest.interest_report(
        Run(inputs, warehouse, now=utc_datetime("2024-03-29 00:00"))
    )
    interest.interest_report(
        Run(inputs, warehouse, "2024-03-29", now=utc_datetime("2024-04-01 00:00"))
    )
    assert not get_published_files(warehouse, "monthly_interest/*/*")
    assert [
        row[0]
        for row in collect_sorted_rows(warehouse[interest.ACCRUALS].read(), "interest")
    ] == pytest.approx([0.1, 0.1])
    assert list(get_published_files(warehouse, "daily*/*/*")) == [
        f"daily_interest_2024-03-{day}.xlsx" for day in (28, 29)
    ]

    interest.interest_report(
        Run(inputs, warehouse, now=utc_datetime("2024-04-01 00:00"))
    )
    _, rows = read_sheet(
        get_published_files(warehouse, "monthly_interest/*/*")[
            "monthly_interest_2024-03-29.xlsx"
        ]
    )
    assert [row[0] for row in rows] == [
        "accrual_date",
        *(f"2024-03-{day:02}" for day in range(2, 30)),
    ]

    interest.interest_report(
        Run(inputs, warehouse, now=utc_datetime("2024-04-02 00:00"))
    )
    assert [
        day.day for day, *_ in collect_sorted_rows(warehouse[interest.ACCRUALS].read())
    ] == [28, 29, 30, 31, 1]
    assert len(get_published_files(warehouse, "daily*/*/*")) == 3


def test_exchange_position_report_writes_file_per_date_even_when_empty(
    spark, warehouse
):
    inputs = {
        "broker_positions": table(
            spark, "broker_positions", {"lots": 5}, {"side": "S", "lots": 4}
        ),
        "security_master": table(
            spark, "security_master", {"description": "A, B", "report_lots": 5}
        ),
    }
    for day in (FRIDAY, MONDAY, FRIDAY):
        exchange.exchange_position_report(Run(inputs, warehouse, day))
    header = "business_date,account_number,security_code,description,long_lots,short_lots,report_lots\n"
    assert {
        name: path.read_text()
        for name, path in get_published_files(warehouse, "exchange/*").items()
    } == {
        "large_positions_20240301.txt": header + '2024-03-01,001,1,"A, B",5,4,5\n',
        "large_positions_20240304.txt": header,
    }


def test_filing_records_are_80_characters_or_report_invalid_field(spark):
    positions = [
        ("1", "MAY 24 QME GOLD 12.5C", 7),
        ("2", "MAY 24 QME GOLD", 10**7),
        ("3", "SPOT 24 QME GOLD", 7),
        ("4", "MAY 24 QXA GOLD", 7),
        ("5", "MAY 24 QME GOLD 0.125P", 7),
        ("6é", "MAY 24 QME GOLD", 7),
    ]
    positions_df = spark.createDataFrame(
        positions, "account_number string, description string, long_lots bigint"
    )
    positions_df = positions_df.selectExpr(
        "*",
        f"DATE '{FRIDAY}' AS business_date",
        "1 AS security_code",
        "0 AS short_lots",
    )
    products_df = spark.createDataFrame(
        [(1, "QGD")], "security_code int, native_code string"
    )
    rules = FilingRules(
        "123", {"QME": "07"}, {"QGD": "A"}, {"QGD": 0}, strike_decimals=2
    )
    filing_df = filing.build_filing_records(positions_df, products_df, rules)
    records = collect_sorted_rows(filing_df, "account_number", "record", "fault")
    assert (
        records[0][1]
        == "RP123  1           2024030107CQGD  202405  0001250A00000070000000QGD  202405   A"
    )
    assert len(records[0][1]) == 80
    invalid_fields = [
        "long_lots",
        "expiration",
        "exchange_code",
        "strike_price",
        "account_number",
    ]
    assert [row[1:] for row in records[1:]] == [
        (None, field) for field in invalid_fields
    ]

    def build_option_record(**rule_overrides):
        option_df = positions_df.where("account_number = '1'")
        return filing.build_filing_records(
            option_df, products_df, replace(rules, **rule_overrides)
        ).first()

    assert build_option_record(
        exercise_styles={"QGD": "E"}, months_to_underlying={"QGD": 8}
    ).record[50:] == ("E00000070000000QGD  202501   A")
    assert build_option_record(firm_code=None)[3:] == (
        None,
        "reporting_firm",
        "RP???" + records[0][1][5:],
    )
    assert build_option_record(exercise_styles={}).fault == "exercise_style"
    assert build_option_record(months_to_underlying={}).fault == "underlying_expiration"


def test_filing_is_published_per_date_and_as_draft_when_invalid(spark, warehouse):
    contracts = (
        {"product_code": "FUT", "description": f"MAY 24 {m} GOLD", "report_lots": 1}
        for m in ("QME", "QXA")
    )
    inputs = {
        "broker_positions": table(
            spark, "broker_positions", {}, {"security_code": 2, "business_date": MONDAY}
        ),
        "security_master": table(spark, "security_master", *contracts),
        "product_map": table(
            spark, "product_map", {"underlying_asset": "GOLD", "native_code": "QGD"}
        ),
    }
    settings = Settings.from_toml(
        '[filing]\nfirm_code = "123"\nexchange_codes = { QME = "07" }'
    )
    filing.exchange_filing(
        Run(inputs, warehouse, f"{FRIDAY}..{TUESDAY}", settings=settings)
    )
    record_template = (
        "RP123  001         {} QGD  202405  0000000 00000010000000              A\n"
    )
    assert {
        name: path.read_text()
        for name, path in get_published_files(warehouse, "filings/*/*").items()
    } == {
        "large_trader_20240301.txt": record_template.format("2024030107"),
        "large_trader_20240304.draft": record_template.format("20240304??"),
        "large_trader_20240305.txt": "",
    }


def test_gateway_logs_are_partitioned_by_source_and_date_and_overwritten_on_rerun(
    spark, warehouse
):
    def run_consolidation(dates, *files):
        product_map_df = table(
            spark, "product_map", {"underlying_asset": "GOLD", "native_code": "QGD"}
        )
        inputs = {
            "landed_files": table(spark, "landed_files", *files),
            "product_map": product_map_df,
        }
        logs.consolidate_gateway_logs(Run(inputs, warehouse, dates))

    friday_log = "FixData_01.03.2024.log"
    monday_log = "FixData_04.03.2024.log"
    run_consolidation(
        "all",
        make_landed_file("gate_a", friday_log, "old"),
        make_landed_file("gate_b", friday_log, "old"),
        make_landed_file("gate_b", monday_log, "kept"),
    )
    run_consolidation(FRIDAY, make_landed_file("gate_a", friday_log, "new"))
    stored_df = spark.read.parquet(f"{warehouse.root}/tables/gateway_logs").select(
        "source_name", "business_date", "line"
    )
    assert collect_sorted_rows(stored_df) == [
        ("gate_a", FRIDAY, "new"),
        ("gate_b", MONDAY, "kept"),
    ]
    assert {
        name: path.read_text()
        for name, path in get_published_files(warehouse, "symbol_maps/*").items()
    } == {
        f"symbol_map_0{day}.03.2024.csv": "underlying_asset,native_code\nGOLD,QGD\n"
        for day in (1, 4)
    }
