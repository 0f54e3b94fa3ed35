"""Format reportable positions as 80-character fixed-width large-trader records, based on 17 CFR 17.00(g).

Exchanges assign the firm code, exchange code and strike price scale, so verify a test filing with each exchange.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import map_lookup
from daybook.functions.contracts import (
    contract_delivery_month,
    contract_kind,
    contract_market,
    contract_strike,
)
from daybook.operators.calendars import Calendar
from daybook.operators.reuse import materialize
from daybook.plans.lines import POSITION_KEY
from daybook.plans.market.securities import contract_products
from daybook.plans.positions.exchange import find_reportable_positions
from daybook.plans.runs import Run
from daybook.settings import FilingRules
from daybook.sinks.exports import export_lines
from daybook.sources.layouts import first_failed_check

_TEXT, _NUMBER = "[ -~]", "[0-9]"
# Fields as (name, width, allowed characters). Text is right-padded with spaces; numbers are left-padded with zeros.
RECORD_LAYOUT = (
    ("report_type", 2, _TEXT),
    ("reporting_firm", 3, _TEXT),
    ("reserved", 2, _TEXT),
    ("account_number", 12, _TEXT),
    ("report_date", 8, _NUMBER),
    ("exchange_code", 2, _TEXT),
    ("put_or_call", 1, _TEXT),
    ("commodity_code", 5, _TEXT),
    ("expiration", 8, _TEXT),
    ("strike_price", 7, _NUMBER),
    ("exercise_style", 1, _TEXT),
    ("long_lots", 7, _NUMBER),
    ("short_lots", 7, _NUMBER),
    ("underlying_code", 5, _TEXT),
    ("underlying_expiration", 8, _TEXT),
    ("reserved", 1, _TEXT),
    ("record_type", 1, _TEXT),
)


def build_filing_records(
    reportable_positions: DataFrame, products: DataFrame, rules: FilingRules
) -> DataFrame:
    """Build one fixed-width `record` per reportable position.

    If any field is missing or invalid, `record` is null and `fault` names the first such field. Values are never
    truncated or imputed. `draft` holds the record with all missing or invalid fields filled with question marks.
    """
    market = contract_market("description")
    kind = contract_kind("description")
    strike_scale = F.lit(
        None if rules.strike_decimals is None else 10**rules.strike_decimals
    ).cast("int")
    strike = (
        contract_strike("description", decimal_strikes=True).try_cast("decimal(24,12)")
        * strike_scale
    )
    expiration = contract_delivery_month("description")
    month_offset = map_lookup("native_code", rules.months_to_underlying, "int")
    option_fields = {
        "put_or_call": kind,
        "strike_price": F.when(strike == F.floor(strike), F.floor(strike)).cast(
            "string"
        ),
        "exercise_style": map_lookup("native_code", rules.exercise_styles, "string"),
        "underlying_code": F.col("native_code"),
        "underlying_expiration": F.date_format(
            F.add_months(F.try_to_date(expiration, "yyyyMM"), month_offset), "yyyyMM"
        ),
    }
    field_values = {
        "report_type": F.lit("RP"),
        "reporting_firm": F.lit(rules.firm_code),
        "reserved": F.lit(""),
        "report_date": F.date_format("business_date", "yyyyMMdd"),
        "exchange_code": map_lookup(market, rules.exchange_codes, "string"),
        "commodity_code": F.col("native_code"),
        "expiration": expiration,
        **{
            name: F.when(kind == "F", "").otherwise(value)
            for name, value in option_fields.items()
        },
        "record_type": F.lit("A"),
    }
    invalid_flags, formatted_fields = {}, []
    for name, width, char_class in RECORD_LAYOUT:
        text = F.col(name).cast("string")
        invalid_flags[name] = text.isNull() | ~text.rlike(
            rf"\A{char_class}{{0,{width}}}\z"
        )
        padded = (
            F.lpad(text, width, "0")
            if char_class == _NUMBER
            else F.rpad(text, width, " ")
        )
        formatted_fields.append(
            F.when(invalid_flags[name], "?" * width).otherwise(padded)
        )
    return (
        reportable_positions.join(
            products.select("security_code", "native_code"), "security_code", "left"
        )
        .withColumns(field_values)
        .withColumns(
            {
                "fault": first_failed_check(**invalid_flags),
                "draft": F.concat(*formatted_fields),
            }
        )
        .selectExpr(
            "business_date",
            *POSITION_KEY,
            "IF(fault IS NULL, draft, NULL) AS record",
            "fault",
            "draft",
        )
    )


def exchange_filing(run: Run) -> DataFrame:
    """Export one large-trader file per run date and return the records.

    A date with any invalid record gets a `.draft` file instead, so it cannot be mistaken for a complete filing.
    """
    security_master = run.inputs["security_master"]
    positions = run.inputs["broker_positions"].where(run.period.covers("business_date"))
    products = contract_products(security_master, run.inputs["product_map"])
    records = materialize(
        build_filing_records(
            find_reportable_positions(positions, security_master),
            products,
            run.settings.filing,
        )
    )
    draft_dates = Calendar.of(records.where("fault IS NOT NULL"), "business_date").days
    file_names = {
        str(
            day
        ): f"large_trader_{day:%Y%m%d}.{'draft' if day in draft_dates else 'txt'}"
        for day in run.dates_reported(positions)
    }
    export_df = records.withColumn(
        "file_name",
        map_lookup(F.col("business_date").cast("string"), file_names, "string"),
    )
    output_dir = run.warehouse.outbox(f"filings/{run.label}")
    export_lines(
        export_df,
        F.col("draft"),
        output_dir,
        POSITION_KEY,
        expected=list(file_names.values()),
    )
    return records
