"""Normalize raw column names. Headers are treated as data because each file has its own."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, as_column

# Patterns removed by each normalization style. Case is always preserved.
SEPARATOR_PATTERN = r"(?U)[\s.&/]"
SEPARATOR_AND_HYPHEN_PATTERN = r"(?U)[\s.&/-]"
OUTER_DOT_HYPHEN_UNIT_PATTERN = r"\A\.+|\.+\z|-|\(USD\)"


def clean_headers(header: ColumnOrName, strip_pattern: str | None) -> Column:
    """Remove matches of `strip_pattern` from an array of column names, e.g. `P&L Amt.` becomes `PLAmt`."""
    if strip_pattern is None:
        return as_column(header)
    return F.transform(header, lambda name: F.regexp_replace(name, strip_pattern, ""))
