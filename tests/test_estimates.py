"""Compare estimates with exact results, and models with simple baselines on holdout data."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import UTC, datetime, time
from statistics import mean, median

import pandas as pd
import pytest

from daybook.periods import ALL_DATES, Period
from daybook.plans.activity import estimates
from daybook.plans.deliveries import timeliness
from daybook.plans.evaluation import get_model_quality_spec
from daybook.plans.reconciliation import risk
from daybook.plans.routes import suggestions
from daybook.plans.runs import Run
from daybook.sources.tables import TableFolder
from tests.support.builders import FRIDAY, TUESDAY
from tests.support.plain_files import read_deliveries
from tests.support.results import collect_sorted_rows, run_sql


@pytest.fixture(params=["odd", "sf0.01", "sf0.1"])
def data(request, odd_data, sample_data):
    return odd_data if request.param == "odd" else sample_data / request.param


@pytest.fixture
def has_patterns(data, odd_data):
    """Return whether the dataset has a learnable signal. The edge-case dataset is random, so it has none."""
    return data != odd_data


@pytest.fixture
def run(spark, data, warehouse):
    return Run(TableFolder(spark, str(data)), warehouse, ALL_DATES)


def read_model_metrics(run, model_name):
    return dict(
        collect_sorted_rows(
            run.warehouse[get_model_quality_spec(model_name)].read(), "measure", "value"
        )
    )


def get_holdout_start_date(days):
    return sorted(set(days))[-math.ceil(len(set(days)) / 4)]


def test_active_account_estimates_are_within_tolerance(run, data):
    estimates.store_account_sketches(run)
    sketches = run.warehouse[estimates.ACCOUNT_SKETCHES].read()
    sql = "SELECT DISTINCT exchange_number, trade_date, account_number FROM fills"
    activity = [
        row for row in collect_sorted_rows(run_sql(sql, data)) if None not in row
    ]

    def expected_count(exchange, start, end):
        return pytest.approx(
            len({a for e, day, a in activity if e == exchange and start <= day <= end}),
            rel=0.05,
        )

    rows = collect_sorted_rows(estimates.estimate_active_accounts(sketches))
    assert [row[:2] for row in rows] == sorted({row[:2] for row in activity})
    for exchange, day, daily_count, mtd_count in rows:
        assert (daily_count, mtd_count) == (
            expected_count(exchange, day, day),
            expected_count(exchange, day.replace(day=1), day),
        )
    for exchange, account_count in collect_sorted_rows(
        estimates.estimate_active_accounts_in_period(sketches, Period(FRIDAY, TUESDAY))
    ):
        assert account_count == expected_count(exchange, FRIDAY, TUESDAY)


def test_fill_delay_quantiles_are_within_rank_tolerance(run, data):
    sql = """SELECT route_name, list_sort(list((epoch_us(received_at) - epoch_us(executed_at)) / 1e6))
             FROM (SELECT DISTINCT * FROM fills) WHERE route_name IS NOT NULL GROUP BY ALL"""
    estimated = collect_sorted_rows(
        estimates.estimate_fill_delay_quantiles(run.inputs["fills"])
    )
    for (route, count, *quantiles), (expected_route, delays) in zip(
        estimated, collect_sorted_rows(run_sql(sql, data)), strict=True
    ):
        assert (route, count) == (expected_route, len(delays))
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            low = math.floor((probability - 0.002) * count) - 1
            high = math.ceil((probability + 0.002) * count)
            assert delays[max(low, 0)] <= value <= delays[min(high, count - 1)]


def test_busiest_positions_include_all_heavy_hitters_with_exact_counts(run, data):
    sql = "SELECT account_number, security_code, count(DISTINCT fill_id) FROM fills GROUP BY ALL"
    exact_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(sql, data))
        if None not in row
    }
    total = sum(exact_counts.values())
    heavy_hitters = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            estimates.estimate_busiest_positions(run.inputs["fills"])
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(heavy_hitters)
    assert all(
        count == exact_counts[key] >= 0.001 * total
        for key, count in heavy_hitters.items()
    )


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_risk_model_beats_route_baseline_and_scoring_reproduces_holdout_scores(
    run, data, has_patterns
):
    sql = """SELECT DISTINCT fill_id, trade_date, route_name,
                    NOT EXISTS (SELECT 1 FROM broker_trades t WHERE t.fill_id = f.fill_id) AS label
             FROM fills f
             WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0"""
    fills = run_sql(sql, data).to_pandas().set_index("fill_id").sort_index()
    is_holdout = fills.trade_date >= get_holdout_start_date(fills.trade_date)
    training = fills[~is_holdout]
    holdout = fills[is_holdout]
    risk.train_unconfirmed_fills(run)
    scored = pd.DataFrame(
        collect_sorted_rows(run.warehouse[risk.HELD_OUT_RISKS].read()),
        columns=["fill_id", "label", "risk"],
    )

    assert list(zip(scored.fill_id, scored.label, strict=True)) == list(
        holdout.label.items()
    )
    assert scored.risk.between(0, 1).all()
    auc = area_under_roc(scored.risk, scored.label)
    assert read_model_metrics(run, risk.MODEL_NAME) == {
        "cases": len(holdout),
        "area_under_roc": pytest.approx(auc),
    }
    baseline_scores = holdout.route_name.map(
        training.groupby("route_name").label.mean()
    ).fillna(training.label.mean())
    assert auc > area_under_roc(baseline_scores, holdout.label) or not has_patterns

    risk.score_unconfirmed_fills(replace(run, dates=fills.trade_date.max()))
    latest_scores = set(
        collect_sorted_rows(run.warehouse[risk.RISKS].read(), "fill_id", "risk")
    )
    assert latest_scores and latest_scores <= set(
        zip(scored.fill_id, scored.risk, strict=True)
    )


def test_suggested_codes_match_or_beat_most_frequent_code_baseline(
    run, data, has_patterns
):
    routes = collect_sorted_rows(run_sql("SELECT DISTINCT * FROM known_routes", data))
    routes_to_predict = [
        route
        for route in routes
        if route[4] is None or (route[0] or "").endswith(("0", "5"))
    ]
    training = sorted(set(routes) - set(routes_to_predict), key=lambda route: route[4])
    suggestions.suggest_broker_codes(run)
    predictions = collect_sorted_rows(run.warehouse[suggestions.SUGGESTIONS].read())

    def get_most_frequent_code(route_name):
        codes = [
            route[4]
            for route in training
            if route_name is not None and route[3] == route_name
        ]
        return Counter(codes or [route[4] for route in training]).most_common(1)[0][0]

    assert [row[:5] for row in predictions] == routes_to_predict
    assert {row[5] for row in predictions} <= {route[4] for route in training}
    labelled = [row for row in predictions if row[4] is not None]
    accuracy = mean(row[4] == row[5] for row in labelled)
    assert read_model_metrics(run, "broker_codes") == {
        "cases": len(labelled),
        "accuracy": pytest.approx(accuracy),
    }
    assert (
        accuracy >= mean(row[4] == get_most_frequent_code(row[3]) for row in labelled)
        or not has_patterns
    )


def test_arrival_forecast_beats_per_feed_median_baseline(run, data, has_patterns):
    arrival_hours = {}
    for file in read_deliveries(data, *(feed.name for feed in timeliness.DAILY_FEEDS)):
        delay = file.arrived_at - datetime.combine(file.day, time(), UTC)
        arrival_hours.setdefault(
            (file.feed, file.folder, file.day), delay.total_seconds() / 3600
        )
    cutoff = get_holdout_start_date([day for *_, day in arrival_hours])
    training = defaultdict(list)
    for (feed, _, day), value in arrival_hours.items():
        training[feed] += [value] if day < cutoff else []
    timeliness.forecast_delivery_times(run)
    forecasts = collect_sorted_rows(run.warehouse[timeliness.FORECASTS].read())

    holdout = {
        key: pytest.approx(value)
        for key, value in arrival_hours.items()
        if key[2] >= cutoff
    }
    assert {row[:3]: row[3] for row in forecasts} == holdout
    mae = mean(abs(predicted - actual) for *_, actual, predicted in forecasts)
    metrics = read_model_metrics(run, "delivery_times")
    assert metrics == {
        "cases": len(holdout),
        "mean_absolute_error_hours": pytest.approx(mae),
    }
    assert (
        mae < mean(abs(median(training[row[0]]) - row[3]) for row in forecasts)
        or not has_patterns
    )
