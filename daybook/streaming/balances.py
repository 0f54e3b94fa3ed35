"""Maintain the cash balance table from the stream of loads and restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.plans.cash.balances import CASH_KEY, IS_COMPLETE
from daybook.session import run_concurrently
from daybook.sinks.warehouse import TableSpec, Warehouse
from daybook.sources.tables import SCHEMAS
from daybook.streaming.batches import merge, start

BALANCES = TableSpec(
    "current_balances",
    """account_number string, currency string, balance_date date, balance_id bigint, amount decimal(18,6),
    loaded_at timestamp, version_count bigint, batch_id bigint""",
    partition="balance_date",
)
QUARANTINED_BALANCES = TableSpec(
    "quarantined_balances", SCHEMAS["cash_balances"], partition=None
)


def maintain_balances(
    balances: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest balance per account, currency and date, and quarantine incomplete rows."""
    load_order = F.struct("loaded_at", "balance_id")
    latest_values = {
        name: F.max_by(name, load_order)
        for name in ("balance_id", "amount", "loaded_at")
    }
    aggregates = {**latest_values, "version_count": F.sum("version_count")}
    quarantine = warehouse[QUARANTINED_BALANCES]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        complete_df = batch_df.where(IS_COMPLETE).withColumn("version_count", F.lit(1))
        incomplete_df = batch_df.where(f"NOT ({IS_COMPLETE})")
        run_concurrently(
            warehouse.spark,
            lambda: merge(
                warehouse[BALANCES], complete_df, CASH_KEY, batch_id, **aggregates
            ),
            lambda: quarantine.append_new(
                quarantine.clustered(incomplete_df), incomplete_df.select("balance_id")
            ),
        )

    return start(balances, warehouse, "current_balances", process_batch, every)
