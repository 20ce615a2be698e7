"""Parsers for string columns. Malformed input never raises an error."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkprep.functions.columns import case_when, column
from sparkprep.functions.dates import MANUAL_ENTRY_FORMATS, parse_mixed_date
from sparkprep.functions.documents import (
    CORRUPT_RECORD_FIELD,
    as_struct,
    is_json_object,
    parse_json_document,
    json_value,
    parse_xml_elements,
    xml_part,
)
from sparkprep.functions.text import is_empty

PARSED = "parsed"
BLANK = "blank"
UNREADABLE = "unreadable"


def regex_parse(
    df: DataFrame, col: str, pattern: str, names: Sequence[str], flag: str = "is_match"
) -> DataFrame:
    """Add a match `flag` and one column per capture group of the first match. Groups are null if nothing matches."""
    text = column(col)
    groups = {
        name: F.when(column(flag), F.regexp_extract(text, pattern, i))
        for i, name in enumerate(names, 1)
    }
    return df.withColumn(flag, text.rlike(pattern).eqNullSafe(True)).withColumns(groups)


def parse_dates(
    df: DataFrame,
    col: str,
    date_col: str,
    status_col: str,
    formats: Sequence[str] = MANUAL_ENTRY_FORMATS,
) -> DataFrame:
    """Parse dates in mixed `formats` into `date_col`, and set `status_col` to `parsed`, `blank` or `unreadable`.

    The status distinguishes a blank end date, which means ongoing, from an unreadable one, which means unknown.
    """
    parsed_date = parse_mixed_date(col, formats)
    status = case_when(
        [(parsed_date.isNotNull(), PARSED), (is_empty(F.trim(column(col))), BLANK)],
        UNREADABLE,
    )
    return df.withColumns({date_col: parsed_date, status_col: status})


def text_to_columns(
    df: DataFrame, col: str, delimiter: str, names: Sequence[str]
) -> DataFrame:
    """Split `col` on a literal delimiter and add the leading tokens as the columns in `names`.

    Missing tokens are null; empty tokens remain empty strings.
    """
    tokens = F.split(column(col), re.escape(delimiter), len(names) + 1)
    return df.withColumns({name: F.get(tokens, i) for i, name in enumerate(names)})


def text_to_rows(
    df: DataFrame,
    col: str,
    delimiter: str,
    pos_col: str = "piece_no",
    name: str = "piece",
) -> DataFrame:
    """Replace `col` with one row per token, numbered from 1. Empty tokens are kept; null input produces no rows."""
    tokens = F.posexplode(F.split(column(col), re.escape(delimiter)))
    return (
        df.select("*", tokens.alias(pos_col, name))
        .withColumn(pos_col, column(pos_col) + 1)
        .drop(col)
    )


def json_parse(
    df: DataFrame, col: str, schema: StructType | str, flag: str = "is_valid"
) -> DataFrame:
    """Replace `col` with `flag` (true for a well-formed JSON object) and one column per schema field.

    Invalid JSON yields null for every field. In a valid object, a type mismatch nulls only the affected field.
    """
    struct = as_struct(schema)
    document = F.col("_document")
    parsed = df.withColumn("_document", parse_json_document(col, struct)).withColumn(
        flag, is_json_object(col, document)
    )
    fields = [
        F.when(column(flag), json_value(document, name)).alias(name)
        for name in struct.names
    ]
    return parsed.drop(col).select("*", *fields).drop("_document")


def xml_parse(
    df: DataFrame,
    col: str,
    tag: str,
    selectors: Mapping[str, str],
    pos_col: str = "element_no",
) -> DataFrame:
    """Replace `col` with one row per `tag` element directly under the XML root, numbered from 1.

    `selectors` maps each new string column to `@attribute`, a child element name or `#text`.
    Malformed documents produce no rows.
    """
    document = F.col("_document")
    elements = F.posexplode(
        F.when(document[CORRUPT_RECORD_FIELD].isNull(), document[tag])
    )
    parsed = df.withColumn(
        "_document", parse_xml_elements(col, tag, selectors.values())
    ).drop(col)
    values = {
        name: xml_part(F.col("_element"), selector)
        for name, selector in selectors.items()
    }
    exploded = parsed.select("*", elements.alias(pos_col, "_element"))
    return exploded.withColumns({pos_col: column(pos_col) + 1, **values}).drop(
        "_document", "_element"
    )
