"""Validate CSV files stored one per row and split them into records, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import csv_text
from daybook.operators.reshape import array_to_columns
from daybook.operators.reuse import evaluate_once
from daybook.sources.deliveries import lookup_by_feed, is_feed
from daybook.sources.feeds import Feed
from daybook.sources.layouts import (
    VERBATIM,
    Field,
    Layout,
    filter_accepted,
    first_failed_check,
)

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Spark supports Latin-1 but not Windows-1252, which differs only in bytes 0x80-0x9F and leaves five of them undefined.
_UNUSED_IN_1252 = bytes([0x81, 0x8D, 0x8F, 0x90, 0x9D])
_REDEFINED_IN_1252 = bytes(
    byte for byte in range(0x80, 0xA0) if byte not in _UNUSED_IN_1252
)


def is_empty_payload() -> Column:
    return F.expr("payload IS NULL OR length(payload) = 0")


def inspect_csv(files_df: DataFrame, feeds: Sequence[Feed] = ()) -> DataFrame:
    """Replace `payload` with `text`, `header` (an array of source column names) and `reason` (null if valid).

    Files that belong to `feeds` are read using their feed's dialect, and all others as standard CSV.
    """
    cp1252_feeds = [feed for feed in feeds if feed.dialect.windows_1252]
    lenient_feeds = [feed for feed in feeds if feed.dialect.drops_surplus_fields]
    field_counts = {
        feed: F.lit(count) for feed in feeds if (count := feed.dialect.headerless_width)
    }

    text = (
        F.when(is_feed(*cp1252_feeds), _decode_windows_1252()).otherwise(_decode_utf8())
        if cp1252_feeds
        else _decode_utf8()
    )
    header = F.transform(
        csv_text.split_raw_fields(csv_text.first_record("text")), csv_text.unquote
    )
    too_many_fields = ~csv_text.has_at_most_n_fields(
        "text", F.coalesce(lookup_by_feed(field_counts), F.size("header"))
    )
    reason = first_failed_check(
        no_bytes=F.col("_no_bytes"),
        bad_encoding=F.isnull("text"),
        open_quote=csv_text.has_unclosed_quote("text"),
        surplus_fields=(
            ~is_feed(*lenient_feeds) & too_many_fields
            if lenient_feeds
            else too_many_fields
        ),
    )
    decoded_df = evaluate_once(files_df, text=text, _no_bytes=is_empty_payload()).drop(
        "payload"
    )
    with_header_df = evaluate_once(decoded_df, header=F.coalesce(header, F.array()))
    return evaluate_once(with_header_df, reason=reason).drop("_no_bytes")


def record_count() -> Column:
    """Return the number of records in an inspected file, excluding the header, or zero if it was rejected."""
    return F.greatest(
        F.when(F.isnull("reason"), F.size(csv_text.split_records("text")) - 1), F.lit(0)
    ).cast("bigint")


def read_by_name(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the records of accepted files, mapping fields to `layout` by each file's own header."""

    def extract_field(field: Field) -> Column:
        value = F.get("_raw_fields", field.position)
        # A missing trailing field is treated as empty. Only VERBATIM fields distinguish that from null.
        return (
            F.coalesce(value, F.when(F.isnotnull(field.position), ""))
            if field.type is VERBATIM
            else value
        )

    records_df = _split_records(
        layout.locate(filter_accepted(files_df), "header")
    ).where("record_no > 0")
    extracted_df = records_df.withColumns(
        {field.column: extract_field(field) for field in layout.fields}
    )
    return _finalize_records(
        extracted_df.drop(*(field.position for field in layout.fields)), layout
    )


def read_by_position(
    files_df: DataFrame, layout: Layout, has_header: bool = True
) -> DataFrame:
    """Parse the records of accepted files, mapping fields to `layout` by position."""
    records_df = _split_records(filter_accepted(files_df)).where(
        "record_no > 0" if has_header else "true"
    )
    return _finalize_records(
        records_df.select("*", *array_to_columns("_raw_fields", layout.columns)), layout
    )


def read_fields(files_df: DataFrame, keep_header: bool = False) -> DataFrame:
    """Parse each record of the accepted files into a `fields` array as long as the header, which is record 0."""
    fields = F.transform(
        "header",
        lambda _, i: csv_text.unquote(F.coalesce(F.get("_raw_fields", i), F.lit(""))),
    )
    records_df = _split_records(filter_accepted(files_df)).where(
        "true" if keep_header else "record_no > 0"
    )
    return records_df.withColumn("fields", fields).drop("_raw_fields")


def _split_records(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per record, including the header, with a 0-based `record_no` and raw `record_text`."""
    records_df = files_df.select(
        "*",
        F.posexplode(csv_text.split_records("text")).alias("record_no", "record_text"),
    )
    return evaluate_once(
        records_df.drop("text"), _raw_fields=csv_text.split_raw_fields("record_text")
    )


def _finalize_records(records_df: DataFrame, layout: Layout) -> DataFrame:
    unquoted_df = records_df.withColumns(
        {column: csv_text.unquote(column) for column in layout.columns}
    )
    return layout.typed(unquoted_df.drop("_raw_fields", "header", "reason"))


def _decode_utf8() -> Column:
    has_bom = F.startswith("payload", F.lit(_BYTE_ORDER_MARK))
    content = F.coalesce(
        F.when(has_bom, F.substr("payload", F.lit(len(_BYTE_ORDER_MARK) + 1))),
        "payload",
    )
    return F.try_validate_utf8(content.cast("string"))


def _decode_windows_1252() -> Column:
    latin1_text = F.decode("payload", "ISO-8859-1")
    translated = F.translate(
        latin1_text,
        _REDEFINED_IN_1252.decode("latin-1"),
        _REDEFINED_IN_1252.decode("cp1252"),
    )
    return F.when(
        ~latin1_text.rlike(f"[{_UNUSED_IN_1252.decode('latin-1')}]"), translated
    )
