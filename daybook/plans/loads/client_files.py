"""Load larch's close-outs and open positions, which are delivered as one file per client and day."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.headers import SEPARATOR_PATTERN
from daybook.operators.reuse import cached
from daybook.plans.runs import Run
from daybook.session import run_concurrently
from daybook.sinks.rejects import record_rejects
from daybook.sinks.warehouse import TableSpec
from daybook.sources.csv_files import inspect_csv, read_by_name
from daybook.sources.deliveries import get_latest_deliveries
from daybook.sources.feeds import LARCH_CLOSEOUTS, LARCH_POSITIONS, Feed
from daybook.sources.layouts import (
    GROUPED_NUMBER,
    NUMBER,
    TEXT,
    WHOLE_NUMBER,
    Field,
    Layout,
    filter_accepted,
    mark_rejected,
)

CLOSEOUT_LAYOUT = Layout(
    (
        Field("short_client_code", TEXT, "CLIENT CODE", required=True),
        Field("ex_code", TEXT, "EXCHANGE", required=True),
        Field("contract_code", TEXT, "CONTRACT", required=True),
        Field("contract_delivery", TEXT, "DEL.MONTH", required=True),
        Field("call_put_fut", TEXT, "C/P/F", required=True),
        Field("strike_price", NUMBER, "STRIKE", required=True),
        Field("close_out_lot", WHOLE_NUMBER, "CLOSEOUT LOT", required=True),
        Field("long_price", GROUPED_NUMBER, "LONG TRADE PRICE", required=True),
        Field("short_price", GROUPED_NUMBER, "SHORT TRADE PRICE", required=True),
        Field("trade_pl_ccy", TEXT, "PL CCY", required=True),
        Field("realised_pl", GROUPED_NUMBER, "REALISED PL", required=True),
    ),
    strict=False,
)
POSITION_LAYOUT = Layout(
    (
        Field("client_code", TEXT, "CLIENTCODE"),
        Field("ex_code", TEXT, "EXCHANGE"),
        Field("contract", TEXT, "CONTRACT"),
        Field("del_month", TEXT, "DELMONTH"),
        Field("cpf", TEXT, "CPF"),
        Field("bs", TEXT, "BS"),
        Field("lot", WHOLE_NUMBER, "LOT"),
        Field("trade_price", GROUPED_NUMBER, "TRADEPRICE", required=True),
        Field("settlement_price", GROUPED_NUMBER, "SETTLEMENTPRICE", required=True),
        Field("unrealised_pl", GROUPED_NUMBER, "UNREALISEDPL", required=True),
    ),
    noise=SEPARATOR_PATTERN,
)

_FILE_COLUMNS_DDL = (
    "business_date date, folder string, file_name string, file_id bigint"
)
CLOSEOUTS = TableSpec(
    "larch_closeouts",
    f"{_FILE_COLUMNS_DDL}, settlement_date string, record_no bigint, {CLOSEOUT_LAYOUT.schema}",
)
POSITIONS = TableSpec(
    "larch_positions",
    f"{_FILE_COLUMNS_DDL}, {POSITION_LAYOUT.schema}, loaded_at timestamp",
)


def loaded_files_table(job_name: str) -> TableSpec:
    """Return the spec of the table that records the source files for each date partition a job loads."""
    return TableSpec(f"loaded_files/{job_name}", _FILE_COLUMNS_DDL)


def validate_client_files(deliveries: DataFrame, layout: Layout) -> DataFrame:
    return mark_rejected(inspect_csv(deliveries), layout.header_fault("header"))


def closeout_rows(files: DataFrame) -> DataFrame:
    """Parse validated files into typed close-outs. The target table's `record_no` is null as larch does not send it."""
    return read_by_name(files, CLOSEOUT_LAYOUT).withColumns(
        {
            "settlement_date": F.date_format("business_date", "yyyyMMdd"),
            "record_no": F.lit(None).cast("bigint"),
        }
    )


def load_multifile_closeouts(run: Run) -> None:
    """Overwrite each date partition of the close-out table from all current files for that date."""
    _overwrite_date_partitions(
        run,
        "load_multifile_closeouts",
        LARCH_CLOSEOUTS,
        CLOSEOUT_LAYOUT,
        CLOSEOUTS,
        closeout_rows,
    )


def load_multifile_positions(run: Run) -> None:
    """Overwrite each date partition of the open-position table from all current files for that date."""

    def parse_positions(files: DataFrame) -> DataFrame:
        return run.stamp(read_by_name(files, POSITION_LAYOUT))

    _overwrite_date_partitions(
        run,
        "load_multifile_positions",
        LARCH_POSITIONS,
        POSITION_LAYOUT,
        POSITIONS,
        parse_positions,
    )


def _overwrite_date_partitions(
    run: Run,
    job_name: str,
    feed: Feed,
    layout: Layout,
    table: TableSpec,
    parse_files: Callable[[DataFrame], DataFrame],
) -> None:
    deliveries = get_latest_deliveries(
        run.inputs["landed_files"], [feed], run.period, choose_once=True
    )
    with cached(validate_client_files(deliveries, layout)) as files:

        def write_partitions(spec: TableSpec, df: DataFrame) -> None:
            run.warehouse[spec].replace_partitions(
                df, run.scope_in(spec, run.dates_loaded(files))
            )

        run_concurrently(
            run.spark,
            lambda: write_partitions(table, parse_files(run.by_date(files))),
            lambda: write_partitions(
                loaded_files_table(job_name), filter_accepted(files)
            ),
            lambda: record_rejects(run.warehouse, job_name, files),
        )
