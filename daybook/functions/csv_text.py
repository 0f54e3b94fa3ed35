"""Parse CSV content stored in a string column.

Spark's CSV reader requires file paths and a common header. Delivered files are stored in tables, archives
and emails, each with its own header, so they are parsed with regexes instead. A quote opens a quoted
field only at the start of a field, and lines end in LF or CRLF. All repetition in the patterns is
possessive, so matching takes linear time and long fields cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, as_column

_QUOTED = r'"(?:[^"]+|"")*+"?+'
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_FIELD_IN_TEXT = rf"(?:{_QUOTED})?+(?>[^,\n]*)"
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*)"
# Matches a quoted field as adjacent quoted segments. Each segment after the first starts with an escaped quote.
_QUOTED_PIECE = r'\G(?:\A"|("))([^"]*)"?'


def split_records(text: ColumnOrName) -> Column:
    """Split file content into records, including the header and skipping empty lines."""
    lines = F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    return F.when(
        F.contains(text, F.lit('"')), F.regexp_extract_all(text, F.lit(_RECORD), 0)
    ).otherwise(lines)


def first_record(text: ColumnOrName) -> Column:
    return F.regexp_substr(text, F.lit(_RECORD))


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into fields without unquoting them."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(F.contains(record, F.lit('"')), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: ColumnOrName) -> Column:
    unquoted = F.regexp_replace(field, _QUOTED_PIECE, "$1$2")
    return F.coalesce(F.when(F.startswith(field, F.lit('"')), unquoted), field)


def quote(value: ColumnOrName) -> Column:
    """Format a value as a CSV field, quoting only when needed. Null becomes an empty string."""
    text = F.coalesce(as_column(value).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def has_unclosed_quote(text: ColumnOrName) -> Column:
    """Check for an odd number of quotes, as in a file truncated inside a quoted field."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1


def has_at_most_n_fields(text: ColumnOrName, width: Column) -> Column:
    """Check that every record has at most `width` fields, in a single pass without allocating substrings."""
    pattern = rf"\A(?:{_FIELD_IN_TEXT}(?:,{_FIELD_IN_TEXT}){{0,%d}}+(?:\n|\z))*+\z"
    return F.regexp_like(
        text, F.format_string(pattern, F.greatest(width - 1, F.lit(0)))
    )
