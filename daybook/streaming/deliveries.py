"""Ingest files as they arrive instead of polling for them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.filenames import year_first_date
from daybook.operators.joins import broadcast_if_small
from daybook.operators.reshape import union_all
from daybook.operators.reuse import cached
from daybook.plans.deliveries.unpacking import with_digest
from daybook.plans.loads.client_files import (
    CLOSEOUT_LAYOUT,
    CLOSEOUTS,
    validate_client_files,
    closeout_rows,
)
from daybook.plans.loads.mailed import BALANCE_SENDER, POSITION_SENDER
from daybook.session import run_concurrently
from daybook.sinks.rejects import record_rejects
from daybook.sinks.warehouse import TableSpec, Warehouse
from daybook.sources.containers import explode_attachments, parse_messages
from daybook.sources.csv_files import inspect_csv, read_fields, record_count
from daybook.sources.deliveries import (
    ARRIVAL_ORDER,
    FILE_KEY,
    get_all_deliveries,
    is_feed,
)
from daybook.sources.feeds import (
    DAILY_CSV_FEEDS,
    LARCH_CLOSEOUTS,
    MAILBOX_MESSAGES,
    Feed,
)
from daybook.streaming.batches import merge, start

INGESTED = TableSpec(
    "ingested_deliveries",
    "file_id bigint, feed string, folder string, business_date date, status string, record_count bigint, reason string",
)
CLOSEOUT_DELIVERIES = TableSpec(
    "closeout_deliveries",
    "source_name string, folder string, file_name string, arrived_at timestamp, file_id bigint, business_date date",
)
# Partitioned by the date in the attachment name, which is the same for all deliveries of an attachment.
FIRST_ATTACHMENTS = TableSpec(
    "first_attachments",
    """sender string, attachment_name string, file_id bigint, arrived_at timestamp, sha256 string,
    delivery_count bigint, attachment_no int, content binary, batch_id bigint, name_date date""",
    partition="name_date",
)
_DEFAULT_DATE_SQL = "DATE '1970-01-01'"


def raw_table(feed: Feed) -> TableSpec:
    columns = "file_id bigint, record_no int, header array<string>, fields array<string>, business_date date"
    return TableSpec(f"raw/{feed.name}", columns)


def ingest_on_arrival(
    landed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each readable daily file to its feed's raw table, and record the load status of every delivery."""

    def process_batch(deliveries: DataFrame, _batch_id: int) -> None:
        with cached(inspect_csv(deliveries, DAILY_CSV_FEEDS)) as files:
            file_keys = files.select("business_date", "file_id")

            def write_feed(feed: Feed) -> None:
                warehouse[raw_table(feed)].append_new(
                    read_fields(files.where(is_feed(feed))), file_keys
                )

            run_concurrently(
                warehouse.spark,
                *(partial(write_feed, feed) for feed in DAILY_CSV_FEEDS),
            )
            status_columns = {
                "status": F.expr("nvl2(reason, 'rejected', 'loaded')"),
                "record_count": record_count(),
            }
            warehouse[INGESTED].append_new(files.withColumns(status_columns), file_keys)

    return start(
        get_all_deliveries(landed, DAILY_CSV_FEEDS),
        warehouse,
        "ingest_on_arrival",
        process_batch,
        every,
    )


def restate_late_deliveries(
    landed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain larch's close-out table. A file's latest delivery replaces its rows, even if it is rejected."""
    delivery_log = warehouse[CLOSEOUT_DELIVERIES]

    def process_batch(deliveries: DataFrame, _batch_id: int) -> None:
        history_df = union_all(
            deliveries.select(*delivery_log.columns),
            delivery_log.read(delivery_log.partitions_of(deliveries)),
        )
        latest_ids = history_df.groupBy(*FILE_KEY).agg(
            F.max_by("file_id", F.struct(*ARRIVAL_ORDER)).alias("file_id")
        )
        latest_deliveries = deliveries.join(
            broadcast_if_small(latest_ids.select("file_id")), "file_id", "left_semi"
        )
        with cached(validate_client_files(latest_deliveries, CLOSEOUT_LAYOUT)) as files:
            file_keys = files.select("business_date", "folder", "file_name")
            run_concurrently(
                warehouse.spark,
                lambda: warehouse[CLOSEOUTS].replace_rows(
                    closeout_rows(files), file_keys
                ),
                lambda: record_rejects(warehouse, "restate_late_deliveries", files),
            )
        delivery_log.append(delivery_log.clustered(deliveries))

    return start(
        get_all_deliveries(landed, [LARCH_CLOSEOUTS]),
        warehouse,
        "restate_late_deliveries",
        process_batch,
        every,
    )


def collect_first_attachments(
    landed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate brokers' emailed CSV attachments by sender and name, keeping the first and counting deliveries."""
    arrival_order = F.struct(*ARRIVAL_ORDER, "attachment_no")
    first_values = {
        name: F.min_by(name, arrival_order)
        for name in (*ARRIVAL_ORDER, "attachment_no", "sha256", "content")
    }
    is_from_broker = F.contains("sender", F.lit(BALANCE_SENDER)) | F.contains(
        "sender", F.lit(POSITION_SENDER)
    )
    name_date = F.coalesce(
        year_first_date("attachment_name"), F.expr(_DEFAULT_DATE_SQL)
    )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        attachments = with_digest(
            explode_attachments(parse_messages(messages)).where(is_from_broker)
        )
        with cached(
            attachments.withColumns(
                {"name_date": name_date, "delivery_count": F.lit(1)}
            )
        ) as updates_df:
            table = warehouse[FIRST_ATTACHMENTS]
            keys = ["sender", "attachment_name"]
            merge(
                table,
                updates_df,
                keys,
                batch_id,
                **first_values,
                delivery_count=F.sum("delivery_count"),
            )

    return start(
        get_all_deliveries(landed, [MAILBOX_MESSAGES]),
        warehouse,
        "first_attachments",
        process_batch,
        every,
    )
