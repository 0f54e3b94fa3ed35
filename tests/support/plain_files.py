"""Reference readers that parse landed files one at a time with the standard library, independently of the package."""

import csv
import email
import email.policy
import io
import re
import zipfile
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from fnmatch import fnmatchcase
from pathlib import Path
from xml.dom import minidom

import pyarrow.parquet as pq

csv.field_size_limit(1 << 30)

# Dummy password for the sample archives.
PASSWORD = "sample-only"
NA = {
    "",
    "#N/A N/A",
    *"NA N/A n/a NULL null NaN nan -NaN -nan <NA> #NA #N/A 1.#IND -1.#IND 1.#QNAN -1.#QNAN".split(),
}
FILE_NAME_TEMPLATES = {
    "router_fills": "fill_{date}_2130_EOD.txt",
    "alder_trades": "{date}_CoreTrades_{folder}.csv",
    "alder_positions": "{date}_CorePosition_{folder}.csv",
    "alder_balances": "{date}_CoreBalance_{folder}.csv",
    "birch_trades": "ST4_{date}.CSV",
    "birch_positions": "POS_{date}.CSV",
    "birch_balances": "MNY_{date}.CSV",
    "cedar_trades": "ST4F1_{date}.csv",
    "cedar_positions": "POSF1_{date}.csv",
    "cedar_balances": "MNYF1_{date}.csv",
    "hazel_archives": "*TradeFile*",
    "hazel_trades": "*Newtrades_*",
    "hazel_positions": "*Openpositions_*",
    "hazel_statements": "*Daily Statement*xlsx",
    "larch_closeouts": "*PS.CSV",
    "larch_positions": "*OP.CSV",
    "larch_balances": "{folder}_CashBalance_{date}.xlsx",
    "gate_a_log": "FixData_{date}.log",
    "gate_b_log": "FixData_{date}.log",
    "mailbox_messages": "*.eml",
}


class UnreadableFileError(Exception):
    pass


@dataclass
class Delivery:
    file_id: int
    source_name: str
    folder: str
    file_name: str
    arrived_at: datetime
    payload: bytes | None
    feed: str | None = None
    day: date | None = None
    number: int = 0
    is_current: bool = False

    @property
    def key(self) -> tuple:
        return self.source_name, self.folder, self.file_name

    def table(self) -> tuple[list[str], list[list[str]]] | None:
        """Parse the payload as CSV and return (header, records), or None if the file is unreadable."""
        try:
            return parse_csv(self.payload, self.feed)
        except UnreadableFileError:
            return None


def read_table(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def read_deliveries(
    data_dir: Path, *feeds: str, current: bool = False
) -> list[Delivery]:
    """Return the deliveries routed to `feeds` in arrival order, or all landed files if no feeds are given."""
    files = sorted(
        (Delivery(**row) for row in read_table(data_dir, "landed_files")), key=arrival
    )
    latest = {}
    for file in files:
        file.feed, file.day = _route_file(file)
        file.number = latest[file.key].number + 1 if file.key in latest else 1
        latest[file.key] = file
    for file in latest.values():
        file.is_current = True
    return [
        file
        for file in files
        if (not feeds or file.feed in feeds) and (file.is_current or not current)
    ]


def arrival(file: Delivery) -> tuple:
    return file.arrived_at, file.file_id


def _route_file(file: Delivery) -> tuple[str | None, date | None]:
    for feed, template in FILE_NAME_TEMPLATES.items():
        if feed.rsplit("_", 1)[0] != file.source_name:
            continue
        if "*" not in template:
            prefix, suffix = template.replace("{folder}", file.folder).split("{date}")
            date_token = file.file_name[len(prefix) : -len(suffix)]
            if prefix + date_token + suffix != file.file_name:
                continue
            if feed.endswith("_log"):
                date_token = (
                    "".join(reversed(date_token.split(".")))
                    if re.fullmatch(r"..\...\.....", date_token)
                    else ""
                )
        elif not fnmatchcase(file.file_name, template):
            continue
        elif feed == "mailbox_messages":
            return feed, None
        elif file.source_name == "larch":
            date_token = next(iter(re.findall("[0-9]{8}", file.file_name)), "")
        elif "A_C -MAIN" in file.file_name or "(GW) - MAIN" in file.file_name:
            continue
        else:
            digits = next(
                (
                    match
                    for match in re.findall("[0-9]+", file.file_name)
                    if len(match) in (6, 8)
                ),
                "",
            )
            date_token = ("20" + digits[4:])[-4:] + digits[2:4] + digits[:2]
        if day := to_date(date_token):
            return feed, day
    return None, None


def to_date(digits: str) -> date | None:
    try:
        return date.fromisoformat(digits) if re.fullmatch("[0-9]{8}", digits) else None
    except ValueError:
        return None


def next_weekday(day: date) -> date:
    return next(
        candidate for n in (1, 2, 3) if (candidate := day + timedelta(n)).weekday() < 5
    )


def text(value: str | None) -> str | None:
    return None if value in NA else value


def number(value: str | None) -> Decimal | None:
    return (
        Decimal(value)
        if re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]{1,6})?", value or "")
        else None
    )


def whole(value: str | None) -> int | None:
    return int(value) if number(value) is not None and "." not in value else None


def grouped(value: str | None) -> Decimal | None:
    return number((value or "").replace(",", ""))


def parse_csv(
    payload: bytes | None, feed: str | None = None
) -> tuple[list[str], list[list[str]]]:
    if not payload:
        raise UnreadableFileError("no_bytes")
    try:
        content = payload.decode("cp1252" if feed == "cedar_balances" else "utf-8-sig")
    except UnicodeDecodeError:
        raise UnreadableFileError("bad_encoding") from None
    if content.count('"') % 2:
        raise UnreadableFileError("open_quote")
    lines = [line for line in csv.reader(io.StringIO(content, newline="")) if line]
    header, *records = [[""] * 9, *lines] if feed == "router_fills" else lines or [[]]
    if feed != "birch_balances" and any(
        len(record) > len(header) for record in records
    ):
        raise UnreadableFileError("surplus_fields")
    return header, [(record + [""] * len(header))[: len(header)] for record in records]


def unzip(payload: bytes | None) -> list[tuple[str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload or b""))
        return [
            (m.filename, archive.read(m, PASSWORD.encode()))
            for m in archive.infolist()
            if not m.is_dir()
        ]
    except Exception:
        return None


def parse_sheets(
    payload: bytes | None,
) -> list[tuple[str, dict[int, dict[int, tuple[str, bool]]]]]:
    """Return (name, {row: {column: (text, is_numeric)}}) per sheet, or an empty list if the workbook is unreadable."""
    parts = {
        name: minidom.parseString(content) for name, content in unzip(payload) or ()
    }
    if not parts:
        return []

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = parts["xl/_rels/workbook.xml.rels"].getElementsByTagName(
        "Relationship"
    )
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target")
        for rel in relationships
    }
    strings_part = parts.get("xl/sharedStrings.xml")
    shared_strings = (
        [get_text(item, "t") for item in strings_part.getElementsByTagName("si")]
        if strings_part
        else []
    )
    sheets = []
    for sheet in parts["xl/workbook.xml"].getElementsByTagName("sheet"):
        grid = {}
        for cell in parts[targets[sheet.getAttribute("r:id")]].getElementsByTagName(
            "c"
        ):
            cell_type = cell.getAttribute("t") or "n"
            value = (
                shared_strings[int(get_text(cell, "v"))]
                if cell_type == "s"
                else get_text(cell, "t") + get_text(cell, "v")
            )
            letters, row = re.fullmatch(
                "([A-Z]+)([0-9]+)", cell.getAttribute("r")
            ).groups()
            column = sum(
                (ord(letter) - 64) * 26**n for n, letter in enumerate(reversed(letters))
            )
            if value:
                grid.setdefault(int(row), {})[column] = (value, cell_type == "n")
        sheets.append((sheet.getAttribute("name"), grid))
    return sheets


def read_attachments(
    data_dir: Path,
) -> list[tuple[Delivery, int, str | None, str, bytes]]:
    """Return (delivery, attachment number, sender, file name, content) for each CSV attachment, in arrival order."""
    attachments = []
    for file in read_deliveries(data_dir, "mailbox_messages"):
        message = email.message_from_bytes(
            file.payload or b"", policy=email.policy.default
        )
        sender = (
            message["From"].addresses[0].addr_spec.lower() if message["From"] else None
        )
        parts = [
            part
            for part in message.walk()
            if not part.is_multipart() and "Content-Disposition" in part
        ]
        csv_parts = [part for part in parts if ".csv" in (part.get_filename() or "")]
        for n, part in enumerate(csv_parts, start=1):
            attachments.append(
                (file, n, sender, part.get_filename(), part.get_payload(decode=True))
            )
    return attachments


def split_log_lines(payload: bytes | None) -> list[str]:
    lines = re.split("\r?\n", (payload or b"").decode("utf-8", "replace"))
    return lines if lines[-1] else lines[:-1]


def parse_fix_messages(payload: bytes | None) -> list[tuple[datetime, dict[str, str]]]:
    messages = []
    for line in split_log_lines(payload):
        timestamp, _, body = line.partition(" ")
        fields = [field.split("=", 1) for field in body.split("\x01")[:-1]]
        well_formed = (
            body.startswith("8=") and body.endswith("\x01") and len(timestamp) == 21
        )
        if well_formed and all(
            len(field) == 2 and field[0].isdigit() for field in fields
        ):
            try:
                messages.append(
                    (
                        datetime.strptime(timestamp + "Z", "%Y%m%d-%H:%M:%S.%f%z"),
                        dict(reversed(fields)),
                    )
                )
            except ValueError:
                continue
    return messages
