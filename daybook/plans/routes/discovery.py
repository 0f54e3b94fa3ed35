"""Discover account routes in the order router's daily fill files that are not yet in the route table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_with_fallback, anti_join_known_keys
from daybook.operators.reuse import cached, materialize
from daybook.plans.runs import Run
from daybook.session import run_concurrently
from daybook.sinks.rejects import record_rejects
from daybook.sinks.warehouse import TableSpec
from daybook.sources.csv_files import inspect_csv, read_by_position
from daybook.sources.deliveries import get_latest_deliveries
from daybook.sources.feeds import ROUTER_FILLS
from daybook.sources.layouts import Layout
from daybook.sources.tables import SCHEMAS

ROUTE_KEY = ("account_number", "exchange_number", "omnibus_name", "route_name")

ROUTES = TableSpec("known_routes", SCHEMAS["known_routes"], partition=None)
# The files have no header, so their fields map by position to the columns after the first two.
STAGED_FILLS = TableSpec(
    "staged_router_fills",
    """folder string, business_date date, exec_ref string, account_number string, exchange_number string,
    omnibus_name string, route_name string, contract string, side string, lots string, price string""",
    partition=None,
)


def with_broker_codes(routes: DataFrame, broker_map: DataFrame) -> DataFrame:
    """Add a `broker_codes` array, looked up by route name with a fallback to the omnibus name."""
    code_lookup = broker_map.select("broker_name", "broker_code")
    return lookup_with_fallback(
        routes, code_lookup, "route_name", "omnibus_name", "broker_codes"
    )


def find_new_routes(
    fills: DataFrame,
    broker_map: DataFrame,
    known_routes: DataFrame,
    null_safe: bool = False,
) -> DataFrame:
    """Return the rows that nightly runs over the fills' dates would add to `known_routes`, each with its date.

    All dates are processed in one pass: a route is new on the first date it appears. Unless `null_safe` is set,
    a route with a null key column never matches a stored route, so it is new on every date it appears.
    """
    has_null_key = " OR ".join(f"{name} IS NULL" for name in ROUTE_KEY)
    null_key_date = (
        F.lit(None) if null_safe else F.expr(f"IF({has_null_key}, business_date, NULL)")
    )
    first_seen = fills.groupBy(*ROUTE_KEY, null_key_date.alias("repeats_on")).agg(
        F.min("business_date").alias("first_date")
    )
    return with_broker_codes(
        anti_join_known_keys(first_seen, known_routes, ROUTE_KEY, null_safe), broker_map
    ).selectExpr(
        "first_date AS business_date",
        *ROUTE_KEY,
        "explode(broker_codes) AS broker_code",
    )


def stage_router_fills(run: Run) -> None:
    """Overwrite the entire staging table with the fills for the run's dates."""
    staging_table = run.warehouse[STAGED_FILLS]
    layout = Layout.positional(staging_table.columns[2:])
    deliveries = get_latest_deliveries(
        run.inputs["landed_files"], [ROUTER_FILLS], run.period
    )
    with cached(inspect_csv(deliveries, [ROUTER_FILLS])) as files:
        run_concurrently(
            run.spark,
            lambda: staging_table.overwrite(
                read_by_position(files, layout, has_header=False)
            ),
            lambda: record_rejects(run.warehouse, "stage_router_fills", files),
        )


def discover_account_routes(run: Run, null_safe: bool = False) -> DataFrame:
    """Stage the run's fills, append their new routes to the route table, and return the appended rows."""
    routes_table = run.warehouse[ROUTES]
    run_concurrently(
        run.spark,
        lambda: stage_router_fills(run),
        lambda: routes_table.seed(run.inputs["known_routes"]),
    )
    fills = run.warehouse[STAGED_FILLS].read()
    new_routes = materialize(
        find_new_routes(fills, run.inputs["broker_map"], routes_table.read(), null_safe)
    )
    routes_table.append(new_routes)
    return new_routes
