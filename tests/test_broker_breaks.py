"""Tests for reconciliation breaks by broker: shuffle volume and handling of duplicate or invalid rows."""

import pytest
from pyspark.sql import functions as F

from daybook.operators.copies import TASK_ROWS_CONF, drop_duplicate_rows
from daybook.plans.reconciliation import brokers
from daybook.plans.runs import Run
from daybook.sources.tables import SCHEMAS
from tests.support.builders import FRIDAY, MONDAY, table
from tests.support.costs import stages_run
from tests.support.results import collect_sorted_rows


@pytest.fixture
def breaks_of(spark, warehouse):
    def find_breaks(dates="all", **rows_by_table):
        inputs = {
            name: table(spark, name, *rows_by_table.get(name, ())) for name in SCHEMAS
        }
        brokers.breaks_by_broker(Run(inputs, warehouse, dates))
        columns = (
            "check_name",
            "business_date",
            "side",
            "broker_code",
            "book_value",
            "broker_value",
        )
        return collect_sorted_rows(warehouse[brokers.BREAKS].read(), *columns)

    return find_breaks


def test_each_input_table_is_shuffled_only_once(spark, breaks_of):
    tables = dict.fromkeys(("fills", "broker_trades", "broker_positions"), [{}] * 2000)
    with stages_run(spark) as stages:
        assert breaks_of(**tables) == []
    assert 3 * 2000 <= sum(stage.rows_shuffled for stage in stages) < 4 * 2000


def test_range_partitioning_splits_skewed_key_and_colocates_duplicates(spark, set_conf):
    set_conf(TASK_ROWS_CONF, 100)
    df = spark.createDataFrame(
        [(None, n) for n in range(2000)] * 2, "shared string, n long"
    )
    deduplicated_df = drop_duplicate_rows(df, ranges_of=["shared", "n"])
    assert collect_sorted_rows(deduplicated_df) == [(None, n) for n in range(2000)]
    assert (
        max(
            collect_sorted_rows(
                deduplicated_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )[0]
        <= 100
    )


def test_duplicate_ids_count_separately_only_in_checks_using_their_price_or_broker(
    breaks_of,
):
    fills = [{"fill_id": 1, "lots": 2, "price": price} for price in (10, 10, 20, None)]
    broker_prices = ("A", 10), ("A", 10), ("A", 40), ("B", 10), ("C", None)
    trades = [
        {"trade_id": 1, "broker_code": broker, "price": price}
        for broker, price in broker_prices
    ]
    positions = [{"position_id": 1, "broker_code": broker} for broker in "AAB"]
    assert breaks_of(fills=fills, broker_trades=trades, broker_positions=positions) == [
        *(("lots", FRIDAY, None, broker, 2, 1) for broker in "ABC"),
        *(("open_position", FRIDAY, None, broker, 2, 1) for broker in "AB"),
        ("trade_price", FRIDAY, "B", "A", 15, 25),
        ("trade_price", FRIDAY, "B", "B", 15, 10),
    ]


@pytest.mark.parametrize("dates", ["all", f"{FRIDAY}..{MONDAY}"])
def test_each_check_uses_its_own_latest_fill_and_invalid_row_still_creates_snapshot(
    breaks_of, dates
):
    fills = [
        {"route_name": "bought", "lots": 2},
        {"route_name": "sold", "side": "S"},
        {"route_name": None, "omnibus_name": "unpriced", "price": None},
        {"route_name": "unusable", "account_number": None},
    ]
    broker_map = [
        {"broker_name": name, "broker_code": name}
        for name in ("bought", "sold", "unpriced", "unusable", None)
    ]
    positions = [{"business_date": MONDAY, "side": None}]
    assert breaks_of(
        dates, fills=fills, broker_positions=positions, broker_map=broker_map
    ) == [
        ("lots", FRIDAY, None, "unpriced", 2, None),
        ("open_position", MONDAY, None, "unpriced", 2, None),
        ("trade_price", FRIDAY, "B", "bought", 10, None),
        ("trade_price", FRIDAY, "S", "sold", 10, None),
    ]
