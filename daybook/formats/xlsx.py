"""Read cell values from XLSX workbooks and write single-sheet reports."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

from daybook.formats.zip import UNREADABLE, is_readable

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
TEXT_CELL = ('<c t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")

# (row number, cell values as strings starting at column A with None for blanks, 1-based numeric column indices)
SheetRow = tuple[int, list[str | None], list[int]]

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_SHARED_STRINGS_PATH = "xl/sharedStrings.xml"
_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def read_sheets(payload: bytes) -> list[tuple[str, list[SheetRow]]] | None:
    """Return (name, non-blank rows) for each sheet in workbook order, or None if the workbook is unreadable."""
    if not is_readable(payload):
        return None
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        relationships = ElementTree.parse(
            archive.open("xl/_rels/workbook.xml.rels")
        ).getroot()
        targets = {
            rel.get("Id"): posixpath.join("/xl", rel.get("Target", ""))
            for rel in relationships
        }
        string_items = (
            _iter_elements(archive.open(_SHARED_STRINGS_PATH), "si")
            if _SHARED_STRINGS_PATH in archive.namelist()
            else ()
        )
        shared_strings = [_read_string_item(*item) for item in string_items]
        sheets = []
        for sheet, _ in _iter_elements(archive.open("xl/workbook.xml"), "sheet"):
            [rel_id] = (value for key, value in sheet.items() if key.endswith("}id"))
            sheets.append(
                (
                    sheet.get("name"),
                    _rows(
                        archive.open(posixpath.normpath(targets[rel_id])[1:]),
                        shared_strings,
                    ),
                )
            )
        return sheets
    except (ElementTree.ParseError, LookupError, *UNREADABLE):
        return None


def write_sheet(
    target: BinaryIO, row_xml: Iterable[bytes], sheet_name: str, header: Iterable[str]
) -> None:
    """Stream a header and pre-serialized `<row>` elements into a single-sheet workbook."""
    header_cells = "".join(
        escape(column_name).join(TEXT_CELL) for column_name in header
    )
    content_type = "application/vnd.openxmlformats-officedocument.spreadsheetml"
    rels_template = (
        f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/{{}}" Target="{{}}"/></Relationships>'
    )
    metadata_parts = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{content_type}.sheet.main+xml"/>'
            f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{content_type}.worksheet+xml"/>'
            "</Types>"
        ),
        "_rels/.rels": rels_template.format("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
            f'<sheet name={quoteattr(sheet_name)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": rels_template.format(
            "worksheet", "worksheets/sheet1.xml"
        ),
    }
    with zipfile.ZipFile(
        target, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as workbook:
        for name, xml in metadata_parts.items():
            workbook.writestr(name, xml)
        with workbook.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(
                f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData><row>{header_cells}</row>'.encode()
            )
            sheet.writelines(row_xml)
            sheet.write(b"</sheetData></worksheet>")


def _rows(xml: BinaryIO, shared_strings: list[str]) -> list[SheetRow]:
    rows = []
    row_no = 0
    for row, namespace in _iter_elements(xml, "row"):
        row_no = int(row.get("r", row_no + 1))
        cell_values, numeric_columns = {}, []
        column_no = 0
        for cell in row:
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            cell_type = cell.get("t", "n")
            text = (
                _read_string_item(cell, namespace)
                if cell_type == "inlineStr"
                else cell.findtext(namespace + "v")
            )
            if text and cell_type == "s":
                text = shared_strings[int(text)]
            if text:
                cell_values[column_no] = text
                if cell_type == "n":
                    numeric_columns.append(column_no)
        if cell_values:
            if not (
                0 < row_no <= MAX_ROWS
                and 0 < min(cell_values)
                and max(cell_values) <= MAX_COLUMNS
            ):
                raise ValueError("cell outside the sheet")
            rows.append(
                (
                    row_no,
                    list(map(cell_values.get, range(1, max(cell_values) + 1))),
                    numeric_columns,
                )
            )
    return rows


def _iter_elements(
    xml: BinaryIO, tag: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield (element, namespace) for each matching tag, clearing elements after use to save memory on large sheets."""
    suffix = "}" + tag
    for _, element in ElementTree.iterparse(xml):
        if element.tag.endswith(suffix) or element.tag == tag:
            yield element, element.tag.removesuffix(tag)
            element.clear()


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Return the text of a string item, concatenating rich-text runs and dropping phonetic runs."""
    for phonetic_run in item.iter(namespace + "rPh"):
        phonetic_run.clear()
    text = "".join([element.text or "" for element in item.iter(namespace + "t")])
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
