"""Relay gateway logs line by line and parse them as FIX tag-value messages.

Each file is a single row, so per-file processing uses array functions and needs no shuffle.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, regexp_extract_or_null
from daybook.functions.numbers import to_decimal, to_whole_number
from daybook.operators.reshape import union_tagged
from daybook.operators.reuse import evaluate_once
from daybook.plans.runs import Run
from daybook.session import run_concurrently
from daybook.sinks.exports import export_csv
from daybook.sinks.warehouse import TableSpec, Warehouse
from daybook.sources.deliveries import get_all_deliveries, get_latest_deliveries
from daybook.sources.feeds import GATEWAY_LOGS

LOG_KEY = ("source_name", "folder", "business_date")

# FIX protocol tags and values.
ACCOUNT = 1
EXEC_REF = 17
PRICE = 31
LOTS = 32
SEQUENCE_NO = 34
MESSAGE_TYPE = 35
SIDE = 54
SYMBOL = 55
EXECUTION_REPORT, BUY, SELL = "8", "1", "2"

_TIME_FORMAT = "yyyyMMdd-HH:mm:ss.SSS"
_MESSAGE_PATTERN = (
    r"\A(?!0000)[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} "
    r"8=[^\x01]*\x01(?:[0-9]+=[^\x01]*\x01)*+\z"
)


def get_log_table_spec(source: str) -> TableSpec:
    """Return the spec for one gateway's partition of the log table, which is partitioned by source and then date."""
    schema = "folder string, business_date date, line_no bigint, relay_name string, line string"
    return TableSpec(f"gateway_logs/source_name={source}", schema)


def split_log_lines(logs: DataFrame) -> DataFrame:
    """Explode log files into lines, numbered from 1 so that each file can be reconstructed."""
    return logs.select(
        "*", F.posexplode(_split_log_lines()).alias("place", "line")
    ).selectExpr(
        *LOG_KEY,
        "place + 1L AS line_no",
        "concat(source_name, '_', file_name) AS relay_name",
        "line",
    )


def parse_executions(logs: DataFrame) -> DataFrame:
    """Return one typed row per file and execution, deduplicating resends by keeping the first report."""
    reports = F.filter(
        _extract_fix_messages(),
        lambda line: extract_tag_value(line, MESSAGE_TYPE) == EXECUTION_REPORT,
    )
    keyed_reports = F.transform(
        reports,
        lambda line, i: F.struct(
            extract_tag_value(line, EXEC_REF).alias("exec_ref"), i, line.alias("line")
        ),
    )
    first_reports_expr = "filter(reports, (r, n) -> r.exec_ref IS DISTINCT FROM get(reports, n - 1).exec_ref)"
    side = extract_tag_value("line", SIDE)
    return (
        evaluate_once(logs, reports=F.sort_array(keyed_reports))
        .selectExpr(*LOG_KEY, f"inline({first_reports_expr})")
        .select(
            *LOG_KEY,
            "exec_ref",
            _parse_log_timestamp("line").alias("logged_at"),
            extract_tag_value("line", ACCOUNT).alias("account"),
            extract_tag_value("line", SYMBOL).alias("symbol"),
            F.when(side == BUY, "B").when(side == SELL, "S").alias("side"),
            to_whole_number(extract_tag_value("line", LOTS)).alias("lots"),
            to_decimal(extract_tag_value("line", PRICE)).alias("price"),
        )
    )


def find_sequence_gaps(logs: DataFrame) -> DataFrame:
    """Find the ranges of missing sequence numbers in each file, between 1 and the file's highest number."""
    seq_nums = F.transform(
        _extract_fix_messages(),
        lambda line: to_whole_number(extract_tag_value(line, SEQUENCE_NO)),
    )
    gaps_expr = """transform(numbers, (number, n) ->
        struct(coalesce(get(numbers, n - 1), 0) + 1 AS first_missing, number - 1 AS last_missing))"""
    return (
        evaluate_once(
            logs, numbers=F.sort_array(F.filter(seq_nums, lambda seq_num: seq_num > 0))
        )
        .selectExpr(*LOG_KEY, f"inline({gaps_expr})")
        .where("first_missing <= last_missing")
    )


def extract_tag_value(message: ColumnOrName, tag: int) -> Column:
    """Return the value of the first field with this tag, or null if it is missing or empty."""
    return regexp_extract_or_null(message, rf"\x01{tag}=([^\x01]*)")


def consolidate_gateway_logs(run: Run) -> None:
    """Overwrite the log table's date partitions for the run and publish a copy of the symbol map for each date."""
    landed_files = run.inputs["landed_files"]
    symbol_map = run.inputs["product_map"]
    logs = get_latest_deliveries(landed_files, GATEWAY_LOGS, run.period)
    deliveries = get_all_deliveries(landed_files, GATEWAY_LOGS, run.period)
    dates = run.dates_loaded(deliveries)

    def write_log_lines(source: str) -> None:
        lines = split_log_lines(logs.where(F.col("source_name") == source))
        run.warehouse[get_log_table_spec(source)].replace_partitions(lines, dates)

    def publish_symbol_maps() -> None:
        file_names = [
            f"symbol_map_{day:%d.%m.%Y}.csv" for day in run.dates_reported(deliveries)
        ]
        export_df = symbol_map.withColumn(
            "file_name", F.explode(F.lit(file_names).cast("array<string>"))
        )
        export_csv(
            export_df,
            run.warehouse.outbox("symbol_maps"),
            symbol_map.columns,
            expected=file_names,
        )

    run_concurrently(
        run.spark,
        *(partial(write_log_lines, feed.source) for feed in GATEWAY_LOGS),
        publish_symbol_maps,
    )


def read_stored_log_lines(warehouse: Warehouse) -> DataFrame:
    lines_by_source = {
        feed.source: warehouse[get_log_table_spec(feed.source)].read()
        for feed in GATEWAY_LOGS
    }
    return union_tagged(lines_by_source, "source_name")


def _split_log_lines() -> Column:
    """Split `payload` into lines on LF or CRLF, replacing invalid UTF-8 bytes with U+FFFD."""
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return F.regexp_extract_all(
        text, F.lit(r"(?!\z)((?:[^\r\n]+|\r(?!\n))*+)(?:\r?\n|\z)")
    )


def _extract_fix_messages() -> Column:
    return F.filter(
        _split_log_lines(),
        lambda line: line.rlike(_MESSAGE_PATTERN)
        & _parse_log_timestamp(line).isNotNull(),
    )


def _parse_log_timestamp(line: ColumnOrName) -> Column:
    return F.try_to_timestamp(
        F.substring(line, 1, len(_TIME_FORMAT)), F.lit(_TIME_FORMAT)
    )
