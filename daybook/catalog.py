"""Registry of the jobs, streams and queries available to the CLI, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.plans.activity import estimates
from daybook.plans.activity import queries as activity_queries
from daybook.plans.cash import brokers as broker_cash
from daybook.plans.cash import interest
from daybook.plans.cash import queries as cash_queries
from daybook.plans.deliveries import quality, timeliness, unpacking
from daybook.plans.deliveries import queries as delivery_queries
from daybook.plans.gateways import logs
from daybook.plans.gateways import queries as gateway_queries
from daybook.plans.loads import (
    bundle,
    client_files,
    daily_files,
    mailed,
    unified,
    workbook_balances,
)
from daybook.plans.loads import queries as load_queries
from daybook.plans.market import prices, publishing, rates
from daybook.plans.market import queries as market_queries
from daybook.plans.positions import exchange, filing
from daybook.plans.positions import queries as position_queries
from daybook.plans.reconciliation import brokers, daily, risk, trades
from daybook.plans.reconciliation import queries as reconciliation_queries
from daybook.plans.routes import discovery, suggestions
from daybook.plans.routes import queries as route_queries
from daybook.plans.runs import Run
from daybook.streaming import balances, deliveries, fills, quotes
from daybook.streaming import queries as stream_queries


class Stream(NamedTuple):
    """A streaming job with its streaming source tables (`follows`) and static lookup tables (`looks_up`)."""

    start: Callable[..., StreamingQuery]
    follows: tuple[str, ...]
    looks_up: tuple[str, ...] = ()


def _collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS: dict[str, Callable[[Run], DataFrame | None]] = {
    job.__name__: job
    for job in (
        bundle.load_statement_bundle,
        daily_files.load_append_feeds,
        daily_files.load_cleaned_feeds,
        daily_files.load_replace_feeds,
        client_files.load_multifile_closeouts,
        client_files.load_multifile_positions,
        workbook_balances.load_workbook_balances,
        mailed.load_mailed_balances,
        mailed.load_mailed_positions,
        unified.unify_broker_trade_files,
        quality.quarantine_unreadable_files,
        unpacking.expand_trade_archives,
        unpacking.unlock_protected_workbooks,
        unpacking.read_workbook_cells,
        unpacking.extract_mail_attachments,
        timeliness.check_deliveries,
        timeliness.forecast_delivery_times,
        discovery.discover_account_routes,
        suggestions.suggest_broker_codes,
        logs.consolidate_gateway_logs,
        prices.refresh_security_prices,
        prices.refresh_bond_parameters,
        rates.refresh_fx_rates,
        rates.refresh_interest_rates,
        publishing.publish_prices,
        publishing.refresh_market_data_in_database,
        trades.reconciliation_report,
        daily.store_daily_reconciliations,
        daily.store_trade_price_reconciliation,
        daily.store_settlement_reconciliation,
        daily.store_position_reconciliation,
        brokers.breaks_by_broker,
        risk.train_unconfirmed_fills,
        risk.score_unconfirmed_fills,
        exchange.exchange_position_report,
        filing.exchange_filing,
        broker_cash.consolidate_broker_balances,
        interest.interest_report,
        interest.daily_interest_report,
        interest.monthly_interest_report,
        estimates.store_account_sketches,
    )
}

STREAMS: dict[str, Stream] = {
    stream.start.__name__: stream
    for stream in (
        Stream(deliveries.ingest_on_arrival, ("landed_files",)),
        Stream(deliveries.restate_late_deliveries, ("landed_files",)),
        Stream(deliveries.collect_first_attachments, ("landed_files",)),
        Stream(quotes.maintain_quote_snapshot, ("market_quotes",)),
        Stream(quotes.maintain_hourly_bars, ("market_quotes",)),
        Stream(fills.announce_new_routes, ("fills",), ("known_routes",)),
        Stream(fills.maintain_net_positions, ("fills",), ("security_master",)),
        Stream(fills.track_confirmations, ("fills", "broker_trades")),
        Stream(balances.maintain_balances, ("cash_balances",)),
    )
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = (
    _collect_public_functions(
        load_queries,
        delivery_queries,
        route_queries,
        gateway_queries,
        market_queries,
        reconciliation_queries,
        position_queries,
        cash_queries,
        activity_queries,
        stream_queries,
    )
)
