"""Brute-force reference implementations for testing operators that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import math
import re
import unicodedata
import zipfile
from collections.abc import Iterable
from xml.etree import ElementTree

# Letter groups for American Soundex digits 1 to 6.
SOUNDEX_CLASSES = ("BFPV", "CGJKQSXZ", "DT", "L", "MN", "R")


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def pairs_within_distance(
    left: Iterable[str], right: Iterable[str], max_distance: int
) -> list[tuple[str, str, int]]:
    right = list(right)
    # An edit changes the length by at most one, and the set of letters by at most two.
    candidates = (
        (a, b)
        for a in left
        for b in right
        if abs(len(a) - len(b)) <= max_distance and len({*a} ^ {*b}) <= 2 * max_distance
    )
    return [
        (a, b, distance)
        for a, b in candidates
        if (distance := edit_distance(a, b)) <= max_distance
    ]


def groups_of(nodes: Iterable, edges: Iterable[tuple]) -> dict[object, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def sound_key(name: str) -> str:
    def encode_letter(letter: str) -> str:
        return next(
            (
                str(digit)
                for digit, letters in enumerate(SOUNDEX_CLASSES, 1)
                if letter in letters
            ),
            "0",
        )

    def encode_word(word: str) -> str:
        digits = encode_letter(word[0]) + "".join(
            encode_letter(letter) for letter in word[1:] if letter not in "HW"
        )
        return (
            word[0] + re.sub(r"(.)\1+", r"\1", digits)[1:].replace("0", "") + "000"
        )[:4]

    normalized = "".join(
        char
        for char in unicodedata.normalize("NFD", name.upper())
        if not unicodedata.combining(char)
    )
    return " ".join(map(encode_word, re.findall("[A-Z]+", normalized)))


def ring_contains(ring: list[tuple[float, float]], x: float, y: float) -> bool:
    edges = zip(ring, ring[1:] + ring[:1])
    crossings = [
        ax + (bx - ax) * (y - ay) / (by - ay)
        for (ax, ay), (bx, by) in edges
        if (ay > y) != (by > y)
    ]
    return sum(x < crossing for crossing in crossings) % 2 == 1


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance between two (lon, lat) points, computed from the chord length."""

    def to_unit_vector(lon: float, lat: float) -> tuple[float, float, float]:
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def csv_records(text: str) -> list[list[str | None]]:
    """Parse CSV text into records, skipping the header and converting empty fields to None."""
    return [
        [field or None for field in record]
        for record in csv.reader(io.StringIO(text, newline=""))
    ][1:]


def xml_root(text: str | None) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(text or "")
    except ElementTree.ParseError:
        return None


def workbook_cells(content: bytes) -> dict[str, dict[int, dict[int, str]]] | None:
    """Return each sheet's non-empty cells by row and column number, or None if the file is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    sheets = {}
    for sheet_no, sheet in enumerate(
        parts["xl/workbook.xml"].iterfind(".//{*}sheet"), 1
    ):
        rows = sheets[sheet.get("name")] = {}
        for cell in parts[f"xl/worksheets/sheet{sheet_no}.xml"].iterfind(".//{*}c"):
            text = "".join(cell.itertext())
            letters, row_no = re.fullmatch(r"(\D+)(\d+)", cell.get("r")).groups()
            column_no = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            if text := shared_strings[int(text)] if cell.get("t") == "s" else text:
                rows.setdefault(int(row_no), {})[column_no] = text
    return sheets
