"""String cleansing, matching and encoding."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkprep.functions.columns import ColumnOrName, any_of, column, columns

WHITE_SPACE = " \t\r\n"
NO_BREAK_SPACE = "\u00a0"

# Maps accented Latin letters to their ASCII base letters, using Unicode NFD decomposition.
_UNACCENTED_LETTERS = {
    chr(code_point): plain
    for code_point in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
    if (plain := unicodedata.normalize("NFD", chr(code_point))[0]).isascii()
}


def is_empty(col: ColumnOrName) -> Column:
    """Check whether a string is null or empty. Whitespace does not count as empty."""
    text = column(col)
    return text.isNull() | (text == "")


def null_as_empty(col: ColumnOrName) -> Column:
    return F.coalesce(column(col), F.lit(""))


def empty_as_null(col: ColumnOrName) -> Column:
    return F.nullif(column(col), F.lit(""))


def trim_white_space(col: ColumnOrName) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks. Spark's `trim` removes spaces only."""
    return F.btrim(column(col), F.lit(WHITE_SPACE))


def pad_left(col: ColumnOrName, width: int, fill: str) -> Column:
    """Left-pad to `width`. Unlike Spark's `lpad`, this does not truncate longer strings."""
    text = column(col)
    return F.when(F.length(text) < width, F.lpad(text, width, fill)).otherwise(text)


def full_match(col: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `^...$`, this does not allow a trailing newline."""
    return column(col).rlike(rf"\A(?:{pattern})\z")


def regex_replace(
    col: ColumnOrName, pattern: str, replacement: str, *, ignore_case: bool = False
) -> Column:
    """Replace every match of a Java regex. `$1` in the replacement refers to the first capture group."""
    return F.regexp_replace(
        column(col), f"(?iu){pattern}" if ignore_case else pattern, replacement
    )


def starts_with_any(col: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check whether a string starts with any of the prefixes, ignoring case. Null yields false."""
    text = column(col)
    return text.isNotNull() & any_of(
        F.upper(text).startswith(prefix.upper()) for prefix in prefixes
    )


def composite_key(cols: Iterable[ColumnOrName], separator: str = "") -> Column:
    """Concatenate columns into a string key. Nulls become empty strings, so their separators are preserved."""
    return F.concat_ws(
        separator, *(null_as_empty(col.cast("string")) for col in columns(cols))
    )


def cleanse_text(
    col: ColumnOrName,
    *,
    strip_digits: bool = False,
    strip_punctuation: bool = False,
    collapse_spaces: bool = False,
    case: Literal["upper", "lower", "title"] | None = None,
) -> Column:
    """Replace null with "", strip ASCII digits and punctuation, collapse and trim whitespace, then convert case."""
    text = null_as_empty(col)
    chars_to_strip = ("0-9" if strip_digits else "") + (
        r"\p{Punct}" if strip_punctuation else ""
    )
    if chars_to_strip:
        text = regex_replace(text, f"[{chars_to_strip}]+", "")
    if collapse_spaces:
        text = regex_replace(text, f"[{WHITE_SPACE}{NO_BREAK_SPACE}]+", " ")
    text = trim_white_space(text)
    return (
        {"upper": F.upper, "lower": F.lower, "title": F.initcap}[case](text)
        if case
        else text
    )


def fold_accents(col: ColumnOrName) -> Column:
    """Remove diacritics, handling both precomposed characters and combining marks."""
    unaccented = F.translate(
        column(col), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return regex_replace(unaccented, r"\p{Mn}+", "")


def name_words(col: ColumnOrName) -> Column:
    """Split a name into uppercase alphabetic tokens with accents removed."""
    return F.regexp_extract_all(fold_accents(F.upper(column(col))), F.lit("[A-Z]+"), 0)


def sound_key(col: ColumnOrName) -> Column:
    """Return the space-separated American Soundex codes of a name's words, or null if it has no words."""
    return empty_as_null(
        F.array_join(F.transform(name_words(col), lambda word: F.soundex(word)), " ")
    )


def snake_case(col: ColumnOrName) -> Column:
    """Headers held as values, in snake case: `Gestor(a) E-mail` gives `gestor_a_e_mail`."""
    return F.btrim(
        regex_replace(F.lower(fold_accents(col)), "[^a-z0-9]+", "_"), F.lit("_")
    )


def snake_case_name(name: str) -> str:
    """Convert a column name to snake case, as `snake_case` does for column values."""
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", name)
        if unicodedata.category(char) != "Mn"
    )
    return re.sub("[^a-z0-9]+", "_", unaccented.lower()).strip("_")


def escape_markup(col: ColumnOrName) -> Column:
    """Escape a string for use as HTML or XML element content."""
    text = column(col)
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
