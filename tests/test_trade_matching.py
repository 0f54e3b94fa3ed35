"""Tests for numeric precision and grouping in trade reconciliation and the position book."""

from collections import defaultdict

import pytest

from daybook.plans.positions import book
from daybook.plans.reconciliation import matching, trades
from daybook.sources.tables import TableFolder
from tests.support.builders import MONDAY, TUESDAY, table
from tests.support.results import expected_rows, sort_rows, collect_sorted_rows


def lines(account, *rows):
    return [{"account_number": account, **row} for row in rows]


def test_group_matching_assigns_expected_rule_to_unmatched_rows(spark):
    cases = {
        "exact": ([{}], [{}]),
        "split": ([{"lots": 5}], [{"lots": 2}, {"lots": 3}]),
        "late": ([{}], [{"business_date": MONDAY}]),
        "averaged": (
            [{"price": 10}, {"lots": 2, "price": 11}],
            [{"lots": 3, "price": "10.666667"}],
        ),
        "averaged_late": (
            [{"price": 9}, {"price": 11}],
            [{"lots": 2, "business_date": MONDAY}],
        ),
        "unmatched: too late": ([{}], [{"business_date": TUESDAY}]),
        "unmatched: wrong mean": (
            [{"price": 9}, {"price": 11}],
            [{"lots": 2, "price": "10.000002"}],
        ),
        "unmatched: no price": ([{"price": None}], [{"price": None}]),
    }
    fill_rows, broker_rows = (
        [row for name, case in cases.items() for row in lines(name, *case[side])]
        for side in (0, 1)
    )
    fill_rows += lines("crowded", {"fill_id": 100, "lots": 5}, {"lots": 9})
    broker_rows += lines("crowded", {"fill_id": 100, "lots": 4}, {"fill_id": 100})
    result = matching.match_in_groups(
        table(spark, "fills", *fill_rows), table(spark, "broker_trades", *broker_rows)
    )
    expected = {(name, name.partition(":")[0]) for name in cases if name != "exact"}
    assert set(collect_sorted_rows(result, "account_number", "rule")) == expected | {
        ("crowded", "split"),
        ("crowded", "unmatched"),
    }


def test_matches_fill_split_across_days_and_averaged_orders_among_unmatched_rows(spark):
    fill_rows = [
        *lines("two days", {"fill_id": 10, "lots": 5}),
        *lines(
            "busy",
            {"fill_id": 20, "order_id": 1, "price": 9},
            {"fill_id": 21, "order_id": 1, "price": 11},
        ),
        *lines(
            "busy",
            {"fill_id": 30, "order_id": 2, "price": 8},
            {"fill_id": 31, "order_id": 2, "price": 12},
        ),
        *lines("busy", {"fill_id": 40, "order_id": 3, "price": 20}),
        *lines("busy", {"fill_id": 41, "order_id": 3, "lots": 2, "price": 23}),
        *lines("busy", {"fill_id": 50, "lots": 7}),
    ]
    broker_rows = [
        *lines(
            "two days",
            {"fill_id": 10, "lots": 2},
            {"fill_id": 10, "lots": 3, "business_date": MONDAY},
        ),
        *lines(
            "busy",
            {"lots": 2},
            {"fill_id": 41, "price": 22},
            {"fill_id": 41, "lots": 2, "price": 22},
        ),
    ]
    result = matching.match_in_groups(
        table(spark, "fills", *fill_rows), table(spark, "broker_trades", *broker_rows)
    )
    groups = defaultdict(list)
    for group_id, rule, fill_id, trade_id in collect_sorted_rows(
        result, "group_id", "rule", "fill_id", "trade_id"
    ):
        groups[group_id, rule].append(fill_id or trade_id)
    assert groups == {
        (10, "split_late"): [1, 2, 10],
        (20, "averaged"): [3, 20, 21],
        (40, "averaged"): [4, 5, 40, 41],
        (None, "unmatched"): [30, 31, 50],
    }


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_each_unmatched_row_appears_once_and_matched_groups_balance(
    spark, odd_data, sample_data, size
):
    data_dir = odd_data if size == "odd" else sample_data / size
    tables = TableFolder(spark, str(data_dir))
    rows = collect_sorted_rows(
        matching.match_in_groups(tables["fills"], tables["broker_trades"])
    )
    one_to_one_rows = collect_sorted_rows(
        expected_rows("match_fills_to_broker_trades", data_dir)
    )
    assert sort_rows(row[:-2] for row in rows) == [
        row[:-1] for row in one_to_one_rows if row[-1] != "matched"
    ]

    groups = defaultdict(list)
    for fill_id, _, _, account, security, side, lots, price, rule, group_id in rows:
        assert (rule == "unmatched") == (group_id is None)
        if group_id is not None:
            groups[group_id, rule, account, security, side].append(
                (-lots if fill_id is None else lots, price)
            )
    assert len(groups) == len({key[0] for key in groups}) > 0
    for members in groups.values():
        assert sum(lots for lots, _ in members) == 0
        assert abs(sum(lots * price for lots, price in members)) * 10**6 <= sum(
            max(lots, 0) for lots, _ in members
        )


def test_average_price_comparison_is_exact_for_large_values(spark):
    large_lots = 10**12
    large_price = "999999999999.999998"
    fill_rows = [
        {"account_number": name, "lots": large_lots, "price": "999999999999.999997"}
        for name in ("at", "over", "far")
    ]
    broker_rows = [
        *lines("at", {"lots": large_lots, "price": large_price}),
        *lines(
            "over",
            {"lots": large_lots, "price": large_price},
            {"price": "999999999999.999999"},
        ),
        *lines("far", {"lots": large_lots, "price": f"-{large_price}"}),
    ]
    result = trades.reconcile_prices(
        table(spark, "fills", *fill_rows), table(spark, "broker_trades", *broker_rows)
    )
    assert collect_sorted_rows(result, "account_number", "status") == [
        ("at", "matched"),
        ("far", "break"),
        ("over", "break"),
    ]


def test_reconciling_fills_against_themselves_has_no_breaks(spark, odd_data):
    fills = TableFolder(spark, str(odd_data))["fills"]
    broker_trades = fills.withColumnsRenamed(
        {"fill_id": "trade_id", "trade_date": "business_date"}
    )
    for reconcile in (trades.reconcile_lots, trades.reconcile_prices):
        assert set(collect_sorted_rows(reconcile(fills, broker_trades), "status")) == {
            ("matched",)
        }


def test_average_cost_is_numerically_stable_for_long_running_open_position(spark):
    round_trip_fills = [{"lots": 999, "price": 20}, {"side": "S", "lots": 999}] * 500
    fills = table(
        spark,
        "fills",
        {"price": 10},
        *round_trip_fills,
        {"price": 30, "trade_date": MONDAY},
    )
    costs = collect_sorted_rows(
        book.compute_average_cost_positions(fills), "position_lots", "average_cost"
    )
    assert costs == [
        (1, pytest.approx(20, rel=1e-13)),
        (2, pytest.approx(25, rel=1e-13)),
    ]
