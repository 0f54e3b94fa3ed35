"""Check margin, equity and group positions against hand-calculated values."""

from datetime import date
from daybook.plans.positions.exchange import find_reportable_group_positions
from daybook.plans.positions.holdings import find_linked_account_groups
from daybook.plans.positions.margin import variation_margin
from tests.support.builders import FRIDAY, MONDAY, TUESDAY, utc_datetime, table
from tests.support.results import collect_sorted_rows

FUTURES_PRODUCT = {"product_code": "FUT", "currency": "USD", "point_value": 10}


def margin(spark, *fills):
    settlement_prices = {FRIDAY: 11, MONDAY: 12, TUESDAY: 14}
    price_rows = (
        {"security_code": 1, "price_date": day, "rate": rate}
        for day, rate in settlement_prices.items()
    )
    result = variation_margin(
        table(spark, "fills", *fills),
        table(spark, "security_prices", *price_rows),
        table(spark, "security_master", FUTURES_PRODUCT),
    )
    return collect_sorted_rows(
        result, "business_date", "unpriced_count", "variation_margin"
    )


def test_null_price_fill_updates_position_and_leaves_only_its_trade_date_unpriced(
    spark,
):
    unpriced_sale = {"side": "S", "price": None, "trade_date": MONDAY}
    assert margin(spark, {"lots": 5}, {**unpriced_sale, "lots": 5}) == [
        (FRIDAY, 0, 50),
        (MONDAY, 1, None),
    ]
    assert margin(spark, {"lots": 5}, {**unpriced_sale, "lots": 2}) == [
        (FRIDAY, 0, 50),
        (MONDAY, 1, None),
        (TUESDAY, 0, 60),
    ]


def test_fill_after_last_price_date_is_unpriced(spark):
    wednesday = date(2024, 3, 6)
    assert margin(spark, {"trade_date": wednesday}) == [(wednesday, 1, None)]


def test_gross_positions_are_aggregated_across_accounts_that_share_orders(spark):
    fills = (
        {"order_id": order_id, "account_number": account}
        for order_id, account in zip((1, 1, 2, 2, 3), "ABBCD", strict=True)
    )
    holdings = [
        ("A", "B", 4, FRIDAY),
        ("C", "B", 6, FRIDAY),
        ("B", "S", 9, FRIDAY),
        ("D", "B", 9, FRIDAY),
    ]
    holdings += [("B", "B", 5, MONDAY), ("C", "S", 5, MONDAY), ("E", "S", 10, MONDAY)]
    positions = (
        dict(zip(("account_number", "side", "lots", "business_date"), row, strict=True))
        for row in holdings
    )
    reportable_df = find_reportable_group_positions(
        table(spark, "broker_positions", *positions),
        find_linked_account_groups(table(spark, "fills", *fills)),
        table(spark, "security_master", {"report_lots": 10}),
    )
    assert collect_sorted_rows(reportable_df) == [
        (FRIDAY, "A", 1, 3, 10, 9, 10, True),
        (MONDAY, "E", 1, 1, 0, 10, 10, False),
    ]
