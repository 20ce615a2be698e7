"""Readers for CSV, JSON Lines and XML records with an explicit schema.

Each reader accepts a file or a folder, which is scanned recursively for files with the format's extension
(case-insensitive). The first output column is `_source_file`. Strings are never trimmed, so ids keep their leading
zeros. Files are parsed once and materialized in the shared folder; both valid and rejected records are read from there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sparkprep.functions.casts import try_cast_text
from sparkprep.functions.columns import (
    any_of,
    case_when,
    column,
    columns,
    evaluate_once,
    named,
)
from sparkprep.functions.documents import (
    CORRUPT_RECORD_FIELD,
    as_struct,
    is_json_object,
    parse_json_document,
    json_value,
    string_struct,
    parse_xml_elements,
    xml_part,
)
from sparkprep.functions.text import (
    composite_key,
    empty_as_null,
    regex_replace,
    trim_white_space,
)
from sparkprep.sources.lineage import SOURCE_FILE, ReadResult, to_rejected_records
from sparkprep.sources.trees import readable_roots, scan_tree, tree_options
from sparkprep.workspace import materialize

# Standard CSV: quotes are escaped by doubling, backslashes are literal and quoted fields may span lines. Setting
# lineSep explicitly stops Spark from normalizing line breaks inside fields.
CSV_DIALECT = {"header": "true", "escape": '"', "multiLine": "true", "lineSep": "\n"}

_EXTRA_COL = "_spare"
_TYPE_MISMATCH_REASON = "a value does not fit its type"
_TEXT_ENCODED_TYPES = (DateType, TimestampNTZType, TimestampType)


def csv_options() -> dict[str, str]:
    """Return the reader options for loading all CSV files under a folder recursively."""
    return {
        **CSV_DIALECT,
        **tree_options("csv"),
        "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
    }


def csv_schema(
    spark: SparkSession, path: str, infer: bool = False, keep_text: Sequence[str] = ()
) -> StructType:
    """Build a schema from the CSV header. Columns are strings unless `infer` is set and they are not in `keep_text`.

    Inferred integer types are widened to 64 bits, so that larger ids in later files do not overflow.
    """

    def resolve_type(field: StructField) -> DataType:
        if field.name in keep_text:
            return StringType()
        return (
            LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        )

    reader = spark.read.options(
        **csv_options(), inferSchema=infer, ignoreTrailingWhiteSpace=True
    )
    csv_df = reader.csv(readable_roots(spark, path, "csv"))
    return StructType(
        [StructField(field.name, resolve_type(field)) for field in csv_df.schema]
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> ReadResult:
    """Read CSV files with a header row, mapping columns by position. Empty fields become null.

    A record is rejected if it has the wrong number of fields or a value that cannot be cast to its column's type.
    """
    struct = csv_schema(spark, path) if schema is None else as_struct(schema)
    scan_df = scan_tree(spark, path, "csv", csv_reader(spark, struct)).rows
    return validate_csv_records(materialize(csv_records(scan_df), "records"), struct)


def csv_reader(
    spark: SparkSession, schema: StructType
) -> Callable[[str | list[str]], DataFrame]:
    return spark.read.schema(csv_scan_schema(schema)).options(**csv_options()).csv


def csv_scan_schema(schema: StructType) -> StructType:
    """Return an all-string scan schema with an extra column and the corrupt record column.

    Records lack the extra column, so Spark treats them as corrupt and also returns their raw text.
    """
    return string_struct([*schema.names, _EXTRA_COL, CORRUPT_RECORD_FIELD])


def csv_records(scan_df: DataFrame) -> DataFrame:
    """Normalize a CSV scan so that `CORRUPT_RECORD_FIELD` is set only for records with the wrong field count.

    Expects `_source_file` followed by the `csv_scan_schema` columns. The raw text determines whether a trailing
    carriage return in the last field is quoted data or part of a CRLF line ending.
    """
    _, *names, _, _ = scan_df.columns
    raw = F.col(CORRUPT_RECORD_FIELD)
    last_field = column(names[-1])
    unquoted_text = F.when(
        raw.contains('"'), regex_replace(raw, '(?<![^,])"(?:[^"]++|"")*+"', "")
    ).otherwise(raw)
    corrupt_record = F.when(F.size(F.split(unquoted_text, ",")) != len(names), raw)
    normalized_cols = {
        names[-1]: F.when(raw.endswith('"'), last_field).otherwise(
            empty_as_null(F.rtrim(last_field, F.lit("\r")))
        ),
        CORRUPT_RECORD_FIELD: F.when(
            raw.isNull(), composite_key([*names, _EXTRA_COL], ",")
        ).otherwise(corrupt_record),
    }
    return (
        scan_df.filter(~raw.eqNullSafe(""))
        .withColumns(normalized_cols)
        .drop(_EXTRA_COL)
    )


def validate_csv_records(records_df: DataFrame, schema: StructType) -> ReadResult:
    """Split the result of `csv_records` into typed rows and rejected records."""
    string_cols = columns(schema.names)
    is_malformed = F.col(CORRUPT_RECORD_FIELD).isNotNull()
    is_invalid = is_malformed | _has_type_mismatch(string_cols, schema)
    reason = F.when(is_malformed, "wrong number of fields").otherwise(
        _TYPE_MISMATCH_REASON
    )
    return ReadResult(
        records_df.filter(~is_invalid).select(
            SOURCE_FILE, *_cast_to_schema(string_cols, schema)
        ),
        to_rejected_records(
            records_df.filter(is_invalid),
            reason,
            F.coalesce(CORRUPT_RECORD_FIELD, F.to_json(F.struct(*string_cols))),
        ),
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> ReadResult:
    """Read JSON Lines files. Missing keys become null and unknown keys are ignored.

    A line is rejected, without affecting other lines, if it is not a complete object or a value does not match
    its column's type. Blank lines are skipped.
    """
    struct = as_struct(schema)
    datetime_schema = StructType(
        [field for field in struct if isinstance(field.dataType, _TEXT_ENCODED_TYPES)]
    )
    parse_schema = StructType(
        [
            StructField(f.name, StringType()) if f in datetime_schema else f
            for f in struct
        ]
    )
    document = F.col("_document")
    read = partial(spark.read.options(**tree_options("json")).text, lineSep="\n")
    lines_df = scan_tree(spark, path, "json", read).rows.filter(
        trim_white_space("value") != ""
    )
    lines_df = lines_df.withColumn(
        "_document", evaluate_once(parse_json_document("value", parse_schema))
    )
    values = {name: json_value(document, name) for name in struct.names}
    type_mismatch = document[CORRUPT_RECORD_FIELD].isNotNull() | _has_type_mismatch(
        [values[name] for name in datetime_schema.names], datetime_schema
    )
    values |= {
        field.name: try_cast_text(values[field.name], field.dataType)
        for field in datetime_schema
    }
    reasons = [
        (~is_json_object("value", document), "not a complete JSON object"),
        (type_mismatch, _TYPE_MISMATCH_REASON),
    ]
    reason = F.col("_reason")
    validated_df = lines_df.withColumn("_reason", evaluate_once(case_when(reasons)))
    output_cols = {"_record": F.when(reason.isNotNull(), F.col("value")), **values}
    parsed_df = materialize(
        validated_df.select(SOURCE_FILE, reason, *named(output_cols)), "records"
    )
    rejected_df = to_rejected_records(
        parsed_df.filter(reason.isNotNull()), reason, F.col("_record")
    )
    return ReadResult(
        parsed_df.filter(reason.isNull()).drop("_reason", "_record"), rejected_df
    )


def read_xml(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    row_tag: str,
    attributes: Sequence[str] = (),
) -> ReadResult:
    """Read the `row_tag` elements under each file's root. Columns map to child elements unless listed in `attributes`.

    A malformed file is rejected entirely, including the rows before the error, so each file is read by
    a single task. Values that are missing, empty or cannot be cast become null.
    """
    struct = as_struct(schema)
    selectors = [f"@{name}" if name in attributes else name for name in struct.names]
    document = F.col("_document")
    read = partial(spark.read.options(**tree_options("xml")).text, wholetext=True)
    files_df, empty_files_df = scan_tree(spark, path, "xml", read)
    parsed_df = materialize(
        files_df.select(
            SOURCE_FILE,
            parse_xml_elements("value", row_tag, selectors).alias("_document"),
        ),
        "records",
    )
    elements_df = parsed_df.filter(document[CORRUPT_RECORD_FIELD].isNull()).select(
        SOURCE_FILE, F.explode(document[row_tag]).alias("_row")
    )
    strings_df = elements_df.select(
        SOURCE_FILE, *(xml_part(F.col("_row"), selector) for selector in selectors)
    )
    malformed_df = (
        parsed_df.filter(document[CORRUPT_RECORD_FIELD].isNotNull())
        .select(SOURCE_FILE)
        .union(empty_files_df)
    )
    return ReadResult(
        strings_df.toDF(SOURCE_FILE, *struct.names).select(
            SOURCE_FILE, *_cast_to_schema(columns(struct.names), struct)
        ),
        to_rejected_records(malformed_df, "not well-formed XML"),
    )


def _cast_to_schema(string_cols: Sequence[Column], schema: StructType) -> list[Column]:
    return [
        try_cast_text(col, field.dataType).alias(field.name)
        for col, field in zip(string_cols, schema)
    ]


def _has_type_mismatch(string_cols: Sequence[Column], schema: StructType) -> Column:
    return any_of(
        col.isNotNull() & try_cast_text(col, field.dataType).isNull()
        for col, field in zip(string_cols, schema)
        if field.dataType != StringType()
    )
