"""Parse numbers and missing values from strings. Invalid input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,6)"
MONEY_TOTAL_TYPE = "decimal(38,6)"

# Match values that fit MONEY_TYPE without rounding. Exponents, plus signs and surrounding whitespace are rejected.
_NUMBER_PATTERN = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,6})?\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,12}\z"

# Missing-value markers written by spreadsheets and export tools.
NA_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_na(text: ColumnOrName) -> Column:
    text = as_column(text)
    return F.when(~text.isin(*NA_TOKENS), text)


def is_number(text: ColumnOrName) -> Column:
    return F.regexp_like(text, F.lit(_NUMBER_PATTERN))


def is_integer(text: ColumnOrName) -> Column:
    return F.regexp_like(text, F.lit(_INTEGER_PATTERN))


def to_decimal(text: ColumnOrName) -> Column:
    return F.when(is_number(text), as_column(text)).cast(MONEY_TYPE)


def to_double(text: ColumnOrName) -> Column:
    return F.when(is_number(text), as_column(text)).cast("double")


def to_whole_number(text: ColumnOrName) -> Column:
    return F.when(is_integer(text), as_column(text)).cast("bigint")


def strip_thousands(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit(","))


def percent_to_fraction(percent: ColumnOrName) -> Column:
    return as_column(percent) / 100
