"""Extract dates and client codes that are only available in file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, regexp_extract_or_null
from daybook.functions.dates import parse_date


def year_first_date(name: ColumnOrName) -> Column:
    """Parse the first eight consecutive digits as `yyyyMMdd`."""
    return parse_date(F.regexp_extract(name, "[0-9]{8}", 0), "yyyyMMdd")


def day_first_date(name: ColumnOrName) -> Column:
    """Parse the first sequence of exactly eight or six digits as `ddMMyyyy` or `ddMMyy`."""
    digits = F.regexp_extract(name, "(?<![0-9])(?:[0-9]{8}|[0-9]{6})(?![0-9])", 0)
    return parse_date(F.regexp_replace(digits, r"\A.{4}(?=..\z)", r"$0\20"), "ddMMyyyy")


def extract_client_from_filename(name: ColumnOrName) -> Column:
    """Extract the first word after a ` - ` separator, e.g. `AB12` from `Newtrades_050324 - AB12.csv`."""
    return regexp_extract_or_null(name, r"(?U)\s-\s([\p{L}\p{N}_]+)")
