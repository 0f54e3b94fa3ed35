"""Maintain the tables derived from the fill stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.copies import drop_duplicate_rows, get_rows_per_task
from daybook.operators.joins import broadcast_if_small, anti_join_known_keys
from daybook.operators.reshape import union_all
from daybook.operators.reuse import cached
from daybook.plans.lines import POSITION_KEY, SIGNED_LOTS, filter_valid_lines
from daybook.plans.routes.discovery import ROUTE_KEY
from daybook.sinks.warehouse import TableSpec, Warehouse
from daybook.streaming.batches import apply_to_unseen_rows, merge, start, upsert

CONFIRMATION_DAYS = 3

NEW_ROUTES = TableSpec.keyed(
    "new_routes",
    """account_number string, exchange_number string, omnibus_name string, route_name string,
    first_fill_id bigint, first_received_at timestamp""",
    ROUTE_KEY,
)
NET_POSITIONS = TableSpec.keyed(
    "net_positions",
    """account_number string, security_code bigint, net_lots bigint, fill_count bigint,
    last_executed_at timestamp, is_reportable boolean, report_lots bigint""",
    POSITION_KEY,
)
SEEN_FILLS = TableSpec(
    "seen_fills",
    "fill_id bigint, batch_id bigint, trade_date date",
    partition="trade_date",
)
# The next two tables are partitioned by execution date and load date, respectively.
CONFIRMATIONS = TableSpec(
    "fill_confirmations",
    """fill_id bigint, lots bigint, confirmed_lots bigint, confirmed_at timestamp, status string,
    executed_at timestamp, event_date date""",
    partition="event_date",
)
REFERENCING_LINES = TableSpec(
    "citing_lines",
    "trade_id bigint, fill_id bigint, line_lots bigint, loaded_at timestamp, event_date date",
    partition="event_date",
)


def announce_new_routes(
    fills: DataFrame,
    known_routes: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each route missing from `known_routes`, with its first fill. Route key comparison is null-safe."""
    first_fills = fills.groupBy(*ROUTE_KEY).agg(
        F.expr("min_by(fill_id, struct(received_at, fill_id)) AS first_fill_id"),
        F.min("received_at").alias("first_received_at"),
    )

    def process_batch(routes: DataFrame, batch_id: int) -> None:
        warehouse[NEW_ROUTES].upsert(
            anti_join_known_keys(routes, known_routes, ROUTE_KEY, null_safe=True),
            batch_id,
        )

    return start(first_fills, warehouse, "new_routes", process_batch, every)


def maintain_net_positions(
    fills: DataFrame, master: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain net positions per account and security, flagged using the reporting threshold as of their last update."""
    threshold = F.max_by("report_lots", "batch_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_positions(new_fills: DataFrame) -> None:
            position_deltas = new_fills.groupBy(*POSITION_KEY).agg(
                F.expr(f"sum({SIGNED_LOTS}) AS net_lots"),
                F.count("*").alias("fill_count"),
                F.max("executed_at").alias("last_executed_at"),
            )
            merge(
                warehouse[NET_POSITIONS],
                position_deltas.join(
                    master.select("security_code", "report_lots"),
                    "security_code",
                    "left",
                ),
                POSITION_KEY,
                batch_id,
                net_lots=F.sum("net_lots"),
                fill_count=F.sum("fill_count"),
                last_executed_at=F.max("last_executed_at"),
                report_lots=threshold,
                is_reportable=F.coalesce(
                    F.abs(F.sum("net_lots")) >= threshold, F.lit(False)
                ),
            )

        apply_to_unseen_rows(
            warehouse[SEEN_FILLS], batch_df, "fill_id", batch_id, merge_positions
        )

    return start(
        filter_valid_lines(fills, "fill_id", "trade_date", "executed_at"),
        warehouse,
        "net_positions",
        process_batch,
        every,
    )


def compute_confirmation_status(fills: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each fill's status and lots confirmed within the confirmation window. Inputs must be deduplicated."""
    within_window = f"loaded_at BETWEEN executed_at AND executed_at + INTERVAL {24 * CONFIRMATION_DAYS} HOURS"
    # Use an inner join plus a union, because Spark cannot split a skewed `fill_id` in an outer join.
    matched_df = fills.join(lines.drop("event_date"), "fill_id").where(within_window)
    return (
        union_all(fills, matched_df)
        .groupBy(*fills.columns)
        .agg(
            F.expr("coalesce(sum(line_lots), 0) AS confirmed_lots"),
            F.max("loaded_at").alias("confirmed_at"),
        )
        .selectExpr(
            "*",
            """CASE WHEN confirmed_lots = 0 THEN 'unconfirmed'
                    WHEN confirmed_lots < lots THEN 'partial'
                    WHEN confirmed_lots = lots THEN 'confirmed'
                    ELSE 'excess' END AS status""",
        )
    )


def track_confirmations(
    fills: DataFrame, trades: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each fill's confirmation status from the broker lines that reference it, in any arrival order.

    Each batch recomputes the fills it contains and the fills its lines reference. The confirmation window
    is three days, so the matches for any row fall within four partitions of the other table.
    """
    status_table = warehouse[CONFIRMATIONS]
    lines_table = warehouse[REFERENCING_LINES]
    fill_columns = ("fill_id", "lots", "executed_at", "event_date")
    executions = filter_valid_lines(
        fills, "fill_id", "executed_at", "to_date(executed_at) AS event_date"
    )
    referencing_lines = filter_valid_lines(
        trades.where("fill_id IS NOT NULL"), "trade_id", "fill_id", "loaded_at"
    ).selectExpr(
        "trade_id",
        "fill_id",
        "lots AS line_lots",
        "loaded_at",
        "to_date(loaded_at) AS event_date",
    )
    events = union_all(executions.select(*fill_columns), referencing_lines)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            batch_dates = lines_table.partitions_of(batch_df)
            day_offsets = [
                timedelta(days=days) for days in range(CONFIRMATION_DAYS + 1)
            ]
            fill_dates = sorted(
                {day - offset for day in batch_dates for offset in day_offsets}
            )
            line_dates = sorted(
                {day + offset for day in fill_dates for offset in day_offsets}
            )

            new_lines = batch_df.where("trade_id IS NOT NULL")
            lines_table.append(lines_table.clustered(new_lines))
            status_table.finish_interrupted_rewrite()
            row_count = batch_df.count()
            fill_ids, lines = drop_duplicate_rows(
                batch_df.select("fill_id"), row_count
            ), lines_table.read(line_dates)
            # For a small batch, prefilter the lines without a shuffle. For a large one, the join with fills filters them.
            if row_count <= get_rows_per_task(batch_df.sparkSession):
                fill_ids = broadcast_if_small(fill_ids)
                lines = lines.join(fill_ids, "fill_id", "left_semi")
            referenced_fills = status_table.read(fill_dates).join(
                fill_ids, "fill_id", "left_semi"
            )
            affected_fills = union_all(
                batch_df.where("trade_id IS NULL"), referenced_fills
            ).select(*fill_columns)
            upsert(
                status_table,
                compute_confirmation_status(
                    drop_duplicate_rows(affected_fills, row_count),
                    drop_duplicate_rows(lines),
                ),
                ["fill_id"],
            )

    return start(events, warehouse, "fill_confirmations", process_batch, every)
