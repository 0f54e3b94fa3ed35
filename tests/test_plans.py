"""Physical plan properties that the queries need to run at scale."""

import re

import pytest

from daybook.catalog import QUERIES
from daybook.periods import Period
from daybook.plans.loads import client_files
from daybook.sources.deliveries import get_all_deliveries, get_latest_deliveries
from daybook.sources.feeds import LARCH_CLOSEOUTS
from daybook.sources.tables import TableFolder
from tests.support.builders import FRIDAY
from tests.support.results import get_query_plan


@pytest.fixture
def data_dir(sample_data, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    return str(sample_data / "sf0.01")


def get_shuffled_columns(plan):
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {
        column.partition("#")[0]
        for columns in exchange_inputs
        for column in columns.split(", ")
    }


def test_csv_files_are_parsed_once_in_the_jvm_and_never_shuffled(spark, data_dir):
    deliveries_df = get_latest_deliveries(
        TableFolder(spark, data_dir)["landed_files"], [LARCH_CLOSEOUTS]
    )
    closeouts_df = client_files.closeout_rows(
        client_files.validate_client_files(deliveries_df, client_files.CLOSEOUT_LAYOUT)
    )
    plan = get_query_plan(closeouts_df.where("realised_pl > 0"))
    assert "EqualTo(source_name,larch)" in plan
    assert plan.count("payload:binary") == 1
    assert plan.count("split(record_text") == 1
    assert "file_name" in get_shuffled_columns(plan)
    assert not get_shuffled_columns(plan) & {
        "payload",
        "text",
        "record_text",
        "realised_pl",
    }
    assert not re.search("Python|InArrow", plan)


@pytest.mark.parametrize("name", ["parse_gateway_executions", "gateway_sequence_gaps"])
def test_per_file_queries_shuffle_only_file_metadata(spark, data_dir, name):
    plan = get_query_plan(QUERIES[name](spark, data_dir))
    assert get_shuffled_columns(plan) == {
        "source_name",
        "folder",
        "file_name",
        "max",
        "count",
    }
    assert not re.search("NestedLoop|Cartesian", plan)


def test_daily_run_date_filter_is_pushed_down_to_scan(spark, data_dir):
    deliveries_df = get_all_deliveries(
        TableFolder(spark, data_dir)["landed_files"],
        [LARCH_CLOSEOUTS],
        Period(FRIDAY, FRIDAY),
    )
    assert "StringContains(file_name,20240301)" in get_query_plan(deliveries_df)


def test_missing_deliveries_query_does_not_read_payloads(spark, data_dir):
    assert "payload" not in get_query_plan(
        QUERIES["missing_deliveries"](spark, data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_trade_prices",
        "reconcile_open_positions",
        "match_fills_to_broker_trades",
    ],
)
def test_reconciliations_avoid_joins_push_down_filters_and_prune_columns(
    spark, data_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, data_dir))
    assert "In(side, [B,S])" in plan and "GreaterThan(lots,0)" in plan
    assert not re.search("Join|Cartesian|SinglePartition|Python|memo", plan)


def test_top_holders_applies_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial",
        get_query_plan(QUERIES["top_position_holders"](spark, data_dir)),
    )
