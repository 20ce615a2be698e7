"""Parse a single .xlsx file into rows of string cells. Runs on executors; headers and columns are resolved in Spark."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from sparkprep.filesystem import register_pickle_by_value

SheetRows = dict[int, list[str | None]]

# Exceptions raised when parsing a truncated, encrypted or otherwise corrupt file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# The ids of the built-in date and time number formats in the OOXML standard.
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}


def read_sheets(content: bytes, sheet_names: Collection[str]) -> dict[str, SheetRows]:
    """Return the non-empty rows, keyed by row number, of each requested sheet that exists in the workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _parse(archive, "xl/workbook.xml")
        targets = {
            rel.get("Id"): rel.attrib["Target"]
            for rel in _parse(archive, "xl/_rels/workbook.xml.rels")
        }
        shared_strings = [
            _rich_text(item)
            for item in _iter_elements(
                archive, "xl/sharedStrings.xml", "si", optional=True
            )
        ]
        date_styles = _date_styles(archive)
        uses_1904_epoch = any(
            setting.get("date1904") in ("1", "true")
            for setting in workbook.iterfind("{*}workbookPr")
        )
        epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        sheets = {}
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            if sheet.get("name") in sheet_names:
                rel_id = {
                    name.rpartition("}")[2]: value for name, value in sheet.items()
                }["id"]
                part = posixpath.normpath(
                    posixpath.join("/xl", targets[rel_id])
                ).lstrip("/")
                sheets[sheet.get("name")] = _rows(
                    _iter_elements(archive, part, "row"),
                    shared_strings,
                    date_styles,
                    epoch,
                )
        return sheets


def _parse(archive: zipfile.ZipFile, part: str) -> Element:
    return ElementTree.fromstring(archive.read(part))


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str, optional: bool = False
) -> Iterator[Element]:
    if optional and part not in archive.namelist():
        return
    with archive.open(part) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _date_styles(archive: zipfile.ZipFile) -> set[str]:
    if "xl/styles.xml" not in archive.namelist():
        return set()
    styles = _parse(archive, "xl/styles.xml")
    date_format_ids = _DATE_FORMAT_IDS | {
        int(custom_format.attrib["numFmtId"])
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "(?i)[dmyhs]",
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode", "")),
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _rows(
    elements: Iterator[Element],
    shared_strings: list[str],
    date_styles: set[str],
    epoch: datetime,
) -> SheetRows:
    rows, row_no = {}, 0
    for row in elements:
        row_no, column_no, cells = int(row.get("r", row_no + 1)), 0, {}
        for cell in row:
            column_no = _column_no(cell.get("r", "")) or column_no + 1
            if text := _cell_text(
                cell, shared_strings, epoch if cell.get("s") in date_styles else None
            ):
                cells[column_no] = text
        if cells:
            rows[row_no] = [
                cells.get(position) for position in range(1, max(cells) + 1)
            ]
    return rows


def _column_no(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789")[:3]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cell_text(
    cell: Element, shared_strings: list[str], epoch: datetime | None
) -> str | None:
    namespace = cell.tag[:-1]
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_rich_text, cell.findall(namespace + "is")))
    value = cell.findtext(namespace + "v")
    if not value or cell_type not in ("s", "b", "n"):
        return value
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return str(value == "1").lower()
    if epoch:
        return str(epoch + timedelta(seconds=round(float(value) * 86_400)))
    return (
        str(int(float(value)))
        if re.search("[.eE]", value) and float(value).is_integer()
        else value
    )


def _rich_text(item: Element) -> str:
    namespace = item.tag[:-2]
    text = "".join(
        run.findtext(namespace + "t", "")
        for run in (item, *item.findall(namespace + "r"))
    )
    return re.sub(
        "_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_",
        lambda match: chr(int(match[1], 16)),
        text,
    )


register_pickle_by_value(__name__)
