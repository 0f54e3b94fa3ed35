"""Column expressions. All use Spark built-in functions and run in the JVM."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, or return null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def map_lookup(
    key: ColumnOrName, mapping: Mapping[str, object], sql_type: str
) -> Column:
    """Look up `key` in a small static mapping, returning null if it is missing."""
    mapping_json = json.dumps(dict(mapping), default=str)
    return F.try_element_at(
        F.from_json(F.lit(mapping_json), f"map<string, {sql_type}>"), as_column(key)
    )
