"""Hand-written tie-breaking and boundary cases that the generated data does not reliably cover."""

from daybook.plans.cash.interest import accrue_interest
from daybook.plans.deliveries.manifest import find_stale_deliveries
from daybook.plans.market.surveillance import compare_fills_to_quotes
from daybook.plans.positions.book import compute_fifo_closeouts
from daybook.plans.positions.margin import variation_margin
from tests.support.builders import (
    FRIDAY,
    MONDAY,
    TUESDAY,
    utc_datetime,
    make_landed_file,
    table,
)
from tests.support.results import collect_sorted_rows


def test_quote_one_day_window_and_one_percent_tolerance_are_inclusive(spark):
    cases = [
        ("2024-03-01 11:59:59.999999", "100", "no_quote"),
        ("2024-03-01 12:00", "101", "ok"),
        ("2024-03-02 12:00", "98.999999", "off_market"),
        ("2024-03-02 12:00:00.000001", "100", "no_quote"),
    ]
    fills = table(
        spark,
        "fills",
        *(
            {"executed_at": utc_datetime(timestamp), "price": price}
            for timestamp, price, _ in cases
        )
    )
    quotes = table(
        spark,
        "market_quotes",
        *({"field_value": value} for value in ("7", "7", "100", "0", "N.A."))
    )
    result_df = compare_fills_to_quotes(
        fills, table(spark, "security_master", {"ticker": "T"}), quotes
    )
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [
        status for *_, status in cases
    ]


def test_interest_uses_latest_non_null_rate_and_breaks_ties_by_lowest_ticker(spark):
    rates = [
        (FRIDAY, "B", 0.2),
        (FRIDAY, "A", 0.1),
        (MONDAY, "A", None),
        (TUESDAY, "C", 0.3),
        (TUESDAY, "A", None),
    ]
    rates_df = spark.createDataFrame(
        rates, "valid_to date, ticker string, interest_rate double"
    )
    balances = table(
        spark, "cash_balances", {"amount": 1}, {"amount": 2}, {"balance_date": TUESDAY}
    )
    accruals = collect_sorted_rows(
        accrue_interest(balances, rates_df.selectExpr("*", "'USD' AS currency"))
    )
    assert [row[3:5] for row in accruals] == [(2, 0.1)] * 4 + [(2, 0.3)]


def test_same_day_duplicate_files_are_not_stale_and_lowest_id_is_original(spark):
    names = [
        "A_20240304_PS.CSV",
        "B_20240301_PS.CSV",
        "A_20240301_PS.CSV",
        "A_20240304_OP.CSV",
    ]
    landed_files = table(
        spark,
        "landed_files",
        *(make_landed_file("larch", name, "same") for name in names)
    )
    assert collect_sorted_rows(find_stale_deliveries(landed_files)) == [
        (1, "larch_closeouts", "F1", MONDAY, 2, FRIDAY)
    ]


def test_variation_margin_of_closed_position_sums_to_realised_pnl(spark):
    fills = table(
        spark,
        "fills",
        {"lots": 3, "price": 10},
        {"side": "S", "lots": 5, "price": 12, "trade_date": MONDAY},
        {"lots": 2, "price": 15, "trade_date": TUESDAY},
        {"lots": 1, "price": 1, "trade_date": TUESDAY},
        {"side": "S", "lots": 1, "price": 2, "trade_date": TUESDAY},
    )
    settlements = {FRIDAY: 11, TUESDAY: 20}
    prices = [
        {"security_code": 1, "price_date": day, "rate": rate}
        for day, rate in settlements.items()
    ]
    security_master = table(
        spark, "security_master", {"product_code": "FUT", "point_value": 50}
    )
    margins = [
        row[-1]
        for row in collect_sorted_rows(
            variation_margin(
                fills, table(spark, "security_prices", *prices), security_master
            )
        )
    ]
    realised_pnl = [
        row[-1]
        for row in collect_sorted_rows(compute_fifo_closeouts(fills, security_master))
    ]
    assert (margins, realised_pnl) == ([150, 250, -350], [300, -300, 50])
    assert sum(margins) == sum(realised_pnl)
