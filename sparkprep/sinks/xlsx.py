"""Stream rendered worksheet rows into an .xlsx file. Runs on executors and holds one row in memory at a time."""

from __future__ import annotations

import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable
from xml.sax.saxutils import escape, quoteattr

from sparkprep.filesystem import resolve_filesystem, register_pickle_by_value

# Namespaces and media types defined by the Office Open XML standard.
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_MEDIA = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Characters that are invalid in XML, and underscores that would be parsed as the start of an `_xHHHH_` escape.
_NEEDS_CODE = re.compile(
    "[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})"
)

# Row number placeholder, replaced at write time. It cannot occur in escaped text.
_ROW_NO = "<>"

ROW = f'<row r="{_ROW_NO}">{{}}</row>'
TEXT_CELL = ' t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'
NUMBER_CELL = "><v>{}</v></c>"


def cell_start(column_no: int) -> str:
    """Return the start of a cell's XML, to be followed by `TEXT_CELL` or `NUMBER_CELL`."""
    return f'<c r="{_column_letters(column_no)}{_ROW_NO}"'


def text_row(texts: Iterable[str]) -> str:
    return ROW.format(
        "".join(
            cell_start(i) + TEXT_CELL.format(escape(text))
            for i, text in enumerate(texts, 1)
        )
    )


def write_workbook(location: str, sheet: str, row_markup: Iterable[str]) -> None:
    """Write a single-sheet workbook to a hidden temporary file, then rename it to avoid exposing partial output."""
    filesystem, path = resolve_filesystem(location)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(folder)
    output_stream = filesystem.open_output_stream(temp_path)
    try:
        with output_stream, zipfile.ZipFile(
            output_stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as archive:
            for part, markup in _fixed_parts(sheet).items():
                archive.writestr(part, markup)
            with archive.open("xl/worksheets/sheet1.xml", "w") as sheet_stream:
                sheet_stream.write(f'<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
                for row_no, row in enumerate(row_markup, 1):
                    escaped = _NEEDS_CODE.sub(
                        lambda match: f"_x{ord(match[0]):04X}_", row
                    )
                    sheet_stream.write(
                        escaped.replace("\r", "&#13;")
                        .replace(_ROW_NO, str(row_no))
                        .encode()
                    )
                sheet_stream.write(b"</sheetData></worksheet>")
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def _column_letters(column_no: int) -> str:
    return (
        _column_letters((column_no - 1) // 26) + chr(ord("A") + (column_no - 1) % 26)
        if column_no
        else ""
    )


def _fixed_parts(sheet: str) -> dict[str, str]:
    def render_relationship(rel_type: str, target: str) -> str:
        return (
            f'<Relationships xmlns="{_PACKAGE}/relationships">'
            f'<Relationship Id="rId1" Type="{_LINKS}/{rel_type}" Target="{target}"/></Relationships>'
        )

    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE}/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA}.sheet.main+xml"/>'
            f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA}.worksheet+xml"/></Types>'
        ),
        "_rels/.rels": render_relationship("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">'
            f'<sheets><sheet name={quoteattr(sheet)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationship(
            "worksheet", "worksheets/sheet1.xml"
        ),
    }


register_pickle_by_value(__name__)
