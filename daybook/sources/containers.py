"""Read archives, workbooks and emails on the executors. Python only unpacks them; business rules stay in Spark."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructField, StructType

from daybook.formats.mime import read_message
from daybook.formats.xlsx import read_sheets
from daybook.formats.zip import is_readable, read_members
from daybook.sources.csv_files import is_empty_payload
from daybook.sources.layouts import filter_accepted, first_failed_check, mark_rejected

_MEMBER_SCHEMA = "member_no int, member_name string, content binary, reason string"
_SHEETS_SCHEMA = """array<struct<sheet_name: string,
    rows: array<struct<row_no: int, cells: array<string>, numeric_columns: array<int>>>>>"""
_MESSAGE_SCHEMA = "struct<sender: string, attachments: array<struct<attachment_name: string, content: binary>>>"

# Decoded files are many times larger than their payloads, so flush results after this many input bytes.
_BYTES_PER_BATCH = 1024 * 1024
# Flush buffered archive members once they reach this size.
_MEMBER_BYTES_PER_BATCH = 8 * _BYTES_PER_BATCH


def extract_archives(files_df: DataFrame, password: str | None) -> DataFrame:
    """Replace `payload` with one row per archive member: `member_no` (1-based), `member_name` and `content`.

    An archive that cannot be fully extracted yields a single row with a `reason` instead. Each task buffers only
    a few members at a time, regardless of how many the archive contains.
    """
    member_schema = StructType.fromDDL(_MEMBER_SCHEMA)
    unpack = partial(
        _unpack_batches, password=password, member=to_arrow_schema(member_schema)
    )
    return files_df.mapInArrow(
        unpack,
        StructType([*files_df.drop("payload").schema.fields, *member_schema.fields]),
    )


def validate_containers(files_df: DataFrame, password: str | None) -> DataFrame:
    """Add `reason`, which is null if the archive or workbook can be fully extracted. Keeps `payload`."""

    @F.arrow_udf("boolean")
    def can_extract(payloads: pa.Array) -> pa.Array:
        return pa.array(
            is_readable(payload.as_py() or b"", password) for payload in payloads
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    checked_df = files_df.withColumn(
        "_unpacks", can_extract.asNondeterministic()("payload")
    )
    reason = first_failed_check(
        no_bytes=is_empty_payload(), bad_container=~F.col("_unpacks")
    )
    return checked_df.withColumn("reason", reason).drop("_unpacks")


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Replace `payload` with `sheets` and `reason`, which is null if the entire workbook is readable."""
    return decode_payloads(files_df, read_sheets, "sheets", _SHEETS_SCHEMA)


def get_sheet_rows(sheet_name: str) -> Column:
    """Return the rows of the named sheet in a parsed workbook, or null if there is no such sheet."""
    return F.get(
        F.filter("sheets", lambda sheet: sheet["sheet_name"] == sheet_name), 0
    )["rows"]


def explode_workbook_cells(workbooks_df: DataFrame) -> DataFrame:
    """Explode parsed workbooks into one row per non-empty cell, with 1-based sheet, row and column numbers."""
    return (
        _explode_with_position(filter_accepted(workbooks_df), "sheets", "sheet_no")
        .selectExpr("*", "inline(rows)")
        .selectExpr("*", "posexplode(cells) AS (place, cell_text)")
        .where("cell_text IS NOT NULL")
        .selectExpr(
            "*",
            "place + 1 AS column_no",
            "array_contains(numeric_columns, place + 1) AS is_numeric",
        )
        .drop("sheets", "reason", "rows", "cells", "numeric_columns", "place")
    )


def parse_messages(files_df: DataFrame, name_part: str = ".csv") -> DataFrame:
    """Replace `payload` with `message` and `reason`, keeping only attachments whose name contains `name_part`."""
    return decode_payloads(
        files_df, partial(read_message, name_part=name_part), "message", _MESSAGE_SCHEMA
    )


def explode_attachments(messages_df: DataFrame) -> DataFrame:
    """Return one row per attachment, with `sender`, `attachment_no` (1-based), `attachment_name` and `content`."""
    attachments_df = _explode_with_position(
        filter_accepted(messages_df), "message.attachments", "attachment_no"
    )
    return attachments_df.withColumn("sender", F.col("message.sender")).drop(
        "message", "reason"
    )


def decode_payloads(
    df: DataFrame, decode: Callable[[bytes], object], output_col: str, sql_type: str
) -> DataFrame:
    """Replace `payload` with the result of `decode` in `output_col`, and set `reason` where that result is null."""
    checked_df = df.withColumn(
        "reason", first_failed_check(no_bytes=is_empty_payload())
    )
    output_field = StructField(output_col, StructType.fromDDL(sql_type))
    schema = StructType([*checked_df.drop("payload").schema.fields, output_field])
    decoder = partial(
        _decode_batches,
        decode=decode,
        result=pa.field(output_col, to_arrow_type(output_field.dataType)),
    )
    return mark_rejected(
        checked_df.mapInArrow(decoder, schema),
        first_failed_check(bad_container=F.isnull(output_col)),
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    decode: Callable[[bytes], object],
    result: pa.Field,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough_batch = batch.drop_columns("payload")
        values, bytes_read = [], 0
        for rows_read, scalar in enumerate(batch["payload"], start=1):
            payload = scalar.as_py() or b""
            values.append(decode(payload) if payload else None)
            bytes_read += len(payload)
            if bytes_read >= _BYTES_PER_BATCH or rows_read == len(batch):
                output_batch = passthrough_batch.slice(
                    rows_read - len(values), len(values)
                )
                yield output_batch.append_column(result, pa.array(values, result.type))
                values, bytes_read = [], 0


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], password: str | None, member: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        input_batch: pa.RecordBatch, member_rows: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*member_rows, strict=True)
        output_batch = input_batch.drop_columns("payload").take(list(row_indices))
        for field, values in zip(member, columns, strict=True):
            output_batch = output_batch.append_column(
                field, pa.array(values, field.type)
            )
        return output_batch

    for batch in batches:
        buffer, buffered_bytes = [], 0
        for row_index, scalar in enumerate(batch["payload"]):
            for member_no, name, content, reason in _iter_member_rows(
                scalar.as_py(), password
            ):
                buffered_bytes += len(content or b"")
                if buffer and buffered_bytes > _MEMBER_BYTES_PER_BATCH:
                    yield build_batch(batch, buffer)
                    buffer, buffered_bytes = [], len(content or b"")
                buffer.append((row_index, member_no, name, content, reason))
        if buffer:
            yield build_batch(batch, buffer)


def _iter_member_rows(payload: bytes | None, password: str | None) -> Iterator[tuple]:
    members = read_members(payload, password) if payload else None
    if members is None:
        yield None, None, None, "bad_container" if payload else "no_bytes"
    for member_no, (name, content) in enumerate(members or (), start=1):
        yield member_no, name, content, "member_over_2_gb" if content is None else None


def _explode_with_position(
    df: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    """Explode an array of structs, adding the struct fields as columns and a 1-based `position_col`."""
    exploded_df = df.selectExpr("*", f"posexplode({array_col}) AS (_place, _item)")
    return exploded_df.selectExpr(
        *df.columns, f"_place + 1 AS {position_col}", "_item.*"
    )
