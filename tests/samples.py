"""Small test inputs with known expected results. All names, IDs and files are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from sparkprep.audit.schema import LOG_COLUMNS, LOG_SCHEMA, ROSTER_COLUMNS
from sparkprep.functions.documents import string_struct
from sparkprep.sources.inline import literal_table

START, END = date(2024, 2, 29), date(2024, 3, 1)

STAFF = [
    ("Ana Lima", "DIRETOR EXECUTIVO", "ATIVO"),
    ("João Reis", "Membro do Comite", "ATIVO"),
    ("Caio Melo", "PRESIDENTE", "DESLIGADO COMPLETAMENTE"),
    ("Dora Paz", "ANALISTA", "ATIVO"),
    ("Eva Luz", "DIRETOR", None),
    ("Gil Rocha", "DIRETOR", "ATIVO"),
    ("Gil Rocha", "PRESIDENTE", "ATIVO"),
    ("Ivo Cruz", None, "ATIVO"),
]

LOOKUPS = [
    (1, "u1", "ANA LIMA", "29/02/2024"),
    (2, "u1", "ana lima", "01/03/2024"),
    (3, "u1", "ana lima", "01/03/2024"),
    (4, "u2", " Ana Lima.", "01/03/2024"),
    (5, "u2", "JOAO REIS", "01/03/2024"),
    (6, "u2", "joão reis", "01/03/2024"),
    (7, "u2", "Caio Melo", "01/03/2024"),
    (8, "u2", "Dora Paz", "01/03/2024"),
    (9, "u3", "Eva Luz", "01/03/2024"),
    (10, "u3", "Gil Rocha", "01/03/2024"),
    (11, "u3", "Ana Lima", "28/02/2024"),
    (12, "u3", "Ana Lima", "31/02/2024"),
    (13, "Ana Lima", "Ivo Cruz", "01/03/2024"),
    (14, "Ana Lima", "Ivo Cruz", "01/03/2024"),
    (15, None, None, "01/03/2024"),
    (16, "u1", "Ana Lima", "02/03/2024"),
]

# Exclude the lookups with an ambiguous name or an invalid date so that all data quality checks pass.
CLEAN_LOOKUPS = [lookup for lookup in LOOKUPS if lookup[0] not in (10, 12)]


def make_access_log(spark: SparkSession, lookups: list[tuple] = LOOKUPS) -> DataFrame:
    """Build an access log from rows of seq, actor, subject name, date text and, optionally, subject ID."""
    defaults = {
        "time_text": "10:30",
        "note": "",
        "loaded_at": datetime(2024, 3, 2, 1, 2, 3, 456),
        "flag": 1,
    }
    input_cols = ("seq", "actor", "subject_name", "date_text", "subject_id")
    rows = (
        defaults | {"subject_id": "00000000042"} | dict(zip(input_cols, lookup))
        for lookup in lookups
    )
    return literal_table(
        spark, ([row.get(name) for name in LOG_COLUMNS] for row in rows), LOG_SCHEMA
    )


def make_roster(
    spark: SparkSession, staff: list[tuple] = STAFF, hr_status: str = "ATIVO"
) -> DataFrame:
    """Build a roster from rows of name, title, access status and, optionally, tax ID and login."""
    input_cols = ("full_name", "title", "access_status", "tax_id", "login")
    rows = (
        {"hr_status": hr_status} | dict(zip(input_cols, person)) for person in staff
    )
    return literal_table(
        spark,
        ([row.get(name) for name in ROSTER_COLUMNS] for row in rows),
        string_struct(ROSTER_COLUMNS),
    )


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def make_workbook(sheets: Mapping[str, list[list] | str], **parts: str) -> bytes:
    """Build an .xlsx file and return its bytes.

    Each sheet is either raw XML or rows of strings, numbers and None. Each entry in `parts` adds `xl/<name>.xml`.
    """
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_num: int, row: list) -> str:
        cells = "".join(
            render_cell(f"{chr(65 + col_index)}{row_num}", value)
            for col_index, value in enumerate(row)
        )
        return f'<row r="{row_num}">{cells}</row>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        sheets_xml = "".join(
            f'<sheet name="{name}" r:id="id{i}"/>' for i, name in enumerate(sheets, 1)
        )
        relationships_xml = "".join(
            f'<Relationship Id="id{i}" Target="worksheets/sheet{i}.xml"/>'
            for i, _ in enumerate(sheets, 1)
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {xmlns} xmlns:r="urn:links"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        for sheet_num, rows in enumerate(sheets.values(), 1):
            body = (
                rows
                if isinstance(rows, str)
                else "".join(render_row(i, row) for i, row in enumerate(rows, 1))
            )
            archive.writestr(
                f"xl/worksheets/sheet{sheet_num}.xml",
                f"<worksheet {xmlns}><sheetData>{body}</sheetData></worksheet>",
            )
        for name, body in parts.items():
            archive.writestr(f"xl/{name}.xml", f"<part {xmlns}>{body}</part>")
    return buffer.getvalue()
