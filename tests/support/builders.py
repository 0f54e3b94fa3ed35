"""Builders for small test tables and files. All accounts, names, addresses and passwords are fictitious."""

import io
import struct
import zipfile
import zlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from email.message import EmailMessage
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.sources.tables import SCHEMAS

FRIDAY = date(2024, 3, 1)
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


_NOON = utc_datetime("2024-03-01 12:00")
_LINE_DEFAULTS = {"account_number": "001", "security_code": 1, "side": "B", "lots": 1}
_DEFAULTS = {
    "landed_files": {"folder": "F1", "arrived_at": utc_datetime("2024-03-02 04:00")},
    "fills": {
        **_LINE_DEFAULTS,
        "price": 10,
        "trade_date": FRIDAY,
        "executed_at": _NOON,
        "received_at": _NOON,
    },
    "broker_trades": {
        **_LINE_DEFAULTS,
        "price": 10,
        "broker_code": "ALD",
        "business_date": FRIDAY,
        "loaded_at": _NOON,
    },
    "broker_positions": {
        **_LINE_DEFAULTS,
        "broker_code": "ALD",
        "business_date": FRIDAY,
    },
    "cash_balances": {
        "account_number": "001",
        "currency": "USD",
        "balance_date": FRIDAY,
        "loaded_at": _NOON,
    },
    "market_quotes": {"ticker": "T", "field_name": "PX_LAST", "quoted_at": _NOON},
    "security_prices": {"price_date": FRIDAY},
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows. Missing IDs count from 1; other missing columns get defaults or null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    decimal_cols = [field.name for field in schema if pa.types.is_decimal(field.type)]
    records = []
    for n, row in enumerate(rows, start=1):
        row_id = {schema.names[0]: n} if pa.types.is_integer(schema.types[0]) else {}
        record = {**row_id, **_DEFAULTS.get(name, {}), **row}
        assert set(record) <= set(schema.names)
        records.append(
            record
            | {
                c: Decimal(str(record[c]))
                for c in decimal_cols
                if record.get(c) is not None
            }
        )
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_landed_file(
    source: str, name: str, payload: bytes | str | None, **columns: object
) -> dict:
    """Build a `landed_files` row."""
    content = payload.encode() if isinstance(payload, str) else payload
    return {"source_name": source, "file_name": name, "payload": content, **columns}


def make_archive(
    members: Sequence[tuple[str, bytes]], password: str | None = None
) -> bytes:
    """Build an uncompressed ZIP archive manually, since the standard library cannot write encrypted archives."""
    body, directory = b"", b""
    for name, content in members:
        crc, raw_name = zlib.crc32(content), name.encode()
        data = (
            _encrypt_zip_member(bytes(11) + bytes([crc >> 24]) + content, password)
            if password
            else content
        )
        flags = 0x800 | bool(password)
        entry = struct.pack(
            "<5H3L2H",
            20,
            flags,
            0,
            0,
            33,
            crc,
            len(data),
            len(content),
            len(raw_name),
            0,
        )
        directory += (
            b"PK\1\2\x14\0"
            + entry
            + struct.pack("<3H2L", 0, 0, 0, 0, len(body))
            + raw_name
        )
        body += b"PK\3\4" + entry + raw_name + data
    end_record = struct.pack(
        "<4H2LH", 0, 0, len(members), len(members), len(directory), len(body), 0
    )
    return body + directory + b"PK\5\6" + end_record


def _encrypt_zip_member(plaintext: bytes, password: str) -> bytes:
    keys = [0x12345678, 0x23456789, 0x34567890]

    def update_keys(byte: int) -> None:
        keys[0] = zlib.crc32(bytes([byte]), keys[0] ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
        keys[1] = ((keys[1] + keys[0] % 256) * 134775813 + 1) % 2**32
        keys[2] = zlib.crc32(bytes([keys[1] >> 24]), keys[2] ^ 0xFFFFFFFF) ^ 0xFFFFFFFF

    for byte in password.encode():
        update_keys(byte)
    ciphertext = bytearray()
    for byte in plaintext:
        ciphertext.append(byte ^ ((keys[2] | 2) * ((keys[2] | 2) ^ 1) >> 8) % 256)
        update_keys(byte)
    return bytes(ciphertext)


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared: bool = False
) -> bytes:
    """Build an XLSX workbook with worksheet parts numbered in reverse sheet order. Cells set to None are omitted."""
    strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
        if shared:
            return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{strings[-1]}</is></c>'

    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    parts, sheets_xml, rels_xml = {}, "", ""
    for n, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items(), strict=True):
        cells = (
            "".join(render_cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row))
            for r, row in enumerate(rows, 1)
        )
        rows_xml = "".join(
            f'<row r="{r}">{row}</row>' for r, row in enumerate(cells, 1) if row
        )
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        rels_xml += f'<Relationship Id="rId{n}" Target="worksheets/sheet{n}.xml"/>'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    parts["xl/workbook.xml"] = (
        f"<workbook {main_ns} {rels_ns}><sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    if shared:
        parts["xl/sharedStrings.xml"] = (
            f"<sst {main_ns}>{''.join(f'<si>{text}</si>' for text in strings)}</sst>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def make_email(
    sender: str | None, *attachments: tuple[str, bytes] | EmailMessage
) -> EmailMessage:
    """Build an email whose attachments are (name, content) pairs or forwarded messages."""
    message = EmailMessage()
    if sender:
        message["From"] = sender
    message.set_content("The figures are enclosed.")
    for attachment in attachments:
        if isinstance(attachment, EmailMessage):
            message.add_attachment(attachment)
        else:
            message.add_attachment(
                attachment[1], maintype="text", subtype="csv", filename=attachment[0]
            )
    return message
