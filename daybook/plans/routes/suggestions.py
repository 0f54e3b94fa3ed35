"""Suggest missing broker codes by plurality vote among similar routes that already have a code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import reshuffle_for_skew_join
from daybook.plans.evaluation import record_model_metrics
from daybook.plans.runs import Run
from daybook.sinks.warehouse import TableSpec
from daybook.sources.tables import SCHEMAS

SUGGESTIONS = TableSpec(
    "broker_code_suggestions", f"{SCHEMAS['known_routes']}, suggested_code string", None
)

# Column sets used to group similar routes. The final, empty set puts all routes in one group.
_SIMILARITY_KEYS = (
    ("route_name", "omnibus_name", "exchange_number"),
    ("route_name", "omnibus_name"),
    ("route_name",),
    ("omnibus_name",),
    (),
)
# Pseudo-count added to each group's total votes, so one mistyped code cannot outrank a large, nearly unanimous group.
_CONFIDENCE_SMOOTHING = 2


def suggest_codes(labelled_routes: DataFrame, routes: DataFrame) -> DataFrame:
    """Add `suggested_code` to the distinct `routes`.

    The suggestion is the most frequent code in the highest-confidence group of similar `labelled_routes`.
    """
    top_codes = (
        labelled_routes.select(
            F.explode(_similarity_group_keys()).alias("likeness"), "broker_code"
        )
        .groupBy("likeness", "broker_code")
        .agg(F.count("*").alias("votes"))
        .groupBy("likeness")
        .agg(
            F.expr("min_by(broker_code, struct(-votes, broker_code)) AS leader"),
            F.expr(
                f"max(votes) / (sum(votes) + {_CONFIDENCE_SMOOTHING}) AS confidence"
            ),
        )
    )
    return (
        routes.withColumn("likeness", F.explode(_similarity_group_keys()))
        .join(reshuffle_for_skew_join(top_codes), "likeness", "left")
        .groupBy(*routes.columns)
        .agg(F.expr("max_by(leader, struct(confidence, leader)) AS suggested_code"))
    )


def suggest_broker_codes(run: Run) -> DataFrame:
    """Store suggestions for routes without a code, and report accuracy on held-out accounts ending in 0 or 5."""
    routes = run.inputs["known_routes"].distinct()
    needs_suggestion = F.expr(
        "broker_code IS NULL OR (right(account_number, 1) IN ('0', '5')) IS TRUE"
    )
    suggestions_table = run.warehouse[SUGGESTIONS]
    suggestions_table.overwrite(
        suggest_codes(routes.where(~needs_suggestion), routes.where(needs_suggestion))
    )
    metric_exprs = (
        "count(broker_code) AS cases",
        "avg(int(suggested_code = broker_code)) AS accuracy",
    )
    return record_model_metrics(
        run, "broker_codes", suggestions_table.read().selectExpr(*metric_exprs)
    )


def _similarity_group_keys() -> Column:
    """Build one key per similarity group, ignoring case and surrounding spaces and treating null as a value."""
    keys = (
        F.array(F.lit(str(i)), *(F.lower(F.trim(name)) for name in columns))
        for i, columns in enumerate(_SIMILARITY_KEYS)
    )
    return F.array(*keys)
