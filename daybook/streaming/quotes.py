"""Maintain the tables derived from the quote stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.plans.market.quotes import last_prices, quote_snapshot
from daybook.sinks.warehouse import TableSpec, Warehouse
from daybook.streaming.batches import apply_to_unseen_rows, merge, start

SNAPSHOT = TableSpec.keyed(
    "quote_snapshot",
    "ticker string, field_name string, quote_id bigint, quoted_at timestamp, field_value string",
    ["ticker", "field_name"],
)
BARS = TableSpec(
    "hourly_price_bars",
    """ticker string, hour_start timestamp, open_price decimal(18,6), high_price decimal(18,6),
    low_price decimal(18,6), close_price decimal(18,6), quote_count bigint,
    first_quote struct<quoted_at: timestamp, quote_id: bigint>,
    last_quote struct<quoted_at: timestamp, quote_id: bigint>, batch_id bigint, quote_date date""",
    partition="quote_date",
)
SEEN_QUOTES = TableSpec(
    "seen_quotes",
    "quote_id bigint, batch_id bigint, quote_date date",
    partition="quote_date",
)


def maintain_quote_snapshot(
    quotes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest value per ticker and field. Late-arriving quotes never overwrite newer ones."""
    return start(
        quote_snapshot(quotes),
        warehouse,
        "quote_snapshot",
        warehouse[SNAPSHOT].upsert,
        every,
    )


def maintain_hourly_bars(
    quotes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly OHLC bars per ticker. A late-arriving quote updates the bar for its event-time hour."""

    def process_batch(prices: DataFrame, batch_id: int) -> None:
        def merge_bars(new_prices: DataFrame) -> None:
            single_quote_bars = new_prices.selectExpr(
                "quote_date",
                "ticker",
                "date_trunc('hour', quoted_at) AS hour_start",
                *(
                    f"price AS {prefix}_price"
                    for prefix in ("open", "high", "low", "close")
                ),
                *(
                    f"struct(quoted_at, quote_id) AS {prefix}_quote"
                    for prefix in ("first", "last")
                ),
                "1L AS quote_count",
            )
            merge(
                warehouse[BARS],
                single_quote_bars,
                ["ticker", "hour_start"],
                batch_id,
                open_price=F.min_by("open_price", "first_quote"),
                high_price=F.max("high_price"),
                low_price=F.min("low_price"),
                close_price=F.max_by("close_price", "last_quote"),
                quote_count=F.sum("quote_count"),
                first_quote=F.min("first_quote"),
                last_quote=F.max("last_quote"),
            )

        apply_to_unseen_rows(
            warehouse[SEEN_QUOTES], prices, "quote_id", batch_id, merge_bars
        )

    dated_prices = last_prices(quotes).withColumn("quote_date", F.to_date("quoted_at"))
    return start(dated_prices, warehouse, "hourly_price_bars", process_batch, every)
