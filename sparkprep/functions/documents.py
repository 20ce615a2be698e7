"""Strict JSON and XML parsing.

Spark's parsers stop after the first value and return partial results for malformed input. These
wrappers validate the entire document, so truncated or concatenated files are never accepted as valid.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from sparkprep.functions.columns import ColumnOrName, case_when, column
from sparkprep.functions.text import empty_as_null, regex_replace, trim_white_space

CORRUPT_RECORD_FIELD = "_fault"
XML_VALUE_TAG = "#text"

# Name of the wrappers and sentinels injected into documents. Randomized so input cannot collide with or spoof it.
_WRAPPER_NAME = f"_{secrets.token_hex(6)}"

_CDATA = r"(?s:<!\[CDATA\[.*?]]>)"
_COMMENT_OR_INSTRUCTION = r"<!--(?:[^-]++|-(?!-))*+-->|(?s:<\?.*?\?>)"
_BETWEEN_TAGS = rf"\s++|{_COMMENT_OR_INSTRUCTION}"
_ATTRIBUTES = r"""(?:\s++[^\s=/>]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*+\s*+"""

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}
_XML_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": XML_VALUE_TAG,
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def string_struct(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def parse_json_document(col: ColumnOrName, schema: StructType) -> Column:
    """Parse JSON once for `json_value` and `is_json_object`. Syntax or type errors set `CORRUPT_RECORD_FIELD`."""
    element_schema = StructType([*schema, StructField(_WRAPPER_NAME, BooleanType())])
    return _parse_wrapped_json(
        col, [StructField(_WRAPPER_NAME, ArrayType(element_schema))]
    )


def json_value(document: Column, name: str) -> Column:
    return F.get(document[_WRAPPER_NAME], 0)[name]


def is_json_object(col: ColumnOrName, document: Column) -> Column:
    """Check whether the string is exactly one complete JSON object."""
    # A corrupt record can be a type mismatch or a syntax error. Parsing with no data fields checks only the syntax.
    is_well_formed = (
        document[CORRUPT_RECORD_FIELD].isNull()
        | _parse_wrapped_json(col, [])[CORRUPT_RECORD_FIELD].isNull()
    )
    followed_by_sentinel = F.get(document[_WRAPPER_NAME], 1)[_WRAPPER_NAME].isNotNull()
    return followed_by_sentinel & trim_white_space(col).startswith("{") & is_well_formed


def parse_xml_elements(col: ColumnOrName, tag: str, fields: Iterable[str]) -> Column:
    """Parse XML into a struct of the root's direct `tag` children and `CORRUPT_RECORD_FIELD`, set if malformed.

    `fields` selects what to read from each element: `@name` is an attribute, `XML_VALUE_TAG` is the text before its
    first child, and any other name is a child element. Use `xml_part` to extract the values.
    """
    # Add the same suffix to the first and last tags, so they match only if no content follows the root.
    text = regex_replace(
        col,
        rf"\A﻿?((?:{_BETWEEN_TAGS}|<!DOCTYPE[^>]*>)*+<[^\s/>]+)",
        f"$1{_WRAPPER_NAME}",
    )
    text = regex_replace(
        text, rf"</([^\s>]++)(\s*+>(?:{_BETWEEN_TAGS})*+)\z", f"</$1{_WRAPPER_NAME}$2"
    )
    has_content_after_empty_root = text.rlike(
        rf"{_WRAPPER_NAME}{_ATTRIBUTES}/>(?!(?:{_BETWEEN_TAGS})*+\z)"
    )

    # Spark truncates text at comments and processing instructions. Stripping them could mask errors, so validate first.
    has_comments = text.rlike(r"<!--|(?!\A)<\?")
    is_malformed = has_content_after_empty_root | (
        has_comments
        & F.from_xml(text, string_struct([CORRUPT_RECORD_FIELD]), _XML_OPTIONS)[
            CORRUPT_RECORD_FIELD
        ].isNotNull()
    )
    text = case_when(
        [
            (is_malformed, "<"),
            (
                has_comments,
                regex_replace(text, f"({_CDATA})|{_COMMENT_OR_INSTRUCTION}", "$1"),
            ),
        ],
        text,
    )

    field_names = [
        _WRAPPER_NAME if field == XML_VALUE_TAG else field for field in fields
    ]
    if _WRAPPER_NAME in field_names:
        # Spark drops an element's text if it is blank or mixed with children, so wrap it in its own child element.
        start_tag_pattern = f"<{re.escape(tag)}{_ATTRIBUTES}>"
        element_text_pattern = rf"\G((?:{_CDATA}|[^<]++|(?!{start_tag_pattern})<)*+{start_tag_pattern})((?:[^<]++|{_CDATA})*+)"
        text = regex_replace(
            text, element_text_pattern, f"$1<{_WRAPPER_NAME}>$2</{_WRAPPER_NAME}>"
        )
    schema = StructType(
        [
            StructField(tag, ArrayType(string_struct(field_names))),
            *string_struct([CORRUPT_RECORD_FIELD]),
        ]
    )
    return F.from_xml(text, schema, _XML_OPTIONS)


def xml_part(element: Column, field: str) -> Column:
    """Extract an untrimmed field from a `parse_xml_elements` element. Missing and empty values yield null."""
    return empty_as_null(element[_WRAPPER_NAME if field == XML_VALUE_TAG else field])


def _parse_wrapped_json(col: ColumnOrName, fields: list[StructField]) -> Column:
    """Parse JSON wrapped in an array with a trailing sentinel, which is reached only if all input is consumed."""
    wrapped = F.concat(
        F.lit(f'{{"{_WRAPPER_NAME}":['),
        column(col),
        F.lit(f',{{"{_WRAPPER_NAME}":true}}]}}'),
    )
    return F.from_json(
        wrapped,
        StructType([*fields, *string_struct([CORRUPT_RECORD_FIELD])]),
        _JSON_OPTIONS,
    )
