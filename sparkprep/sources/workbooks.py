"""Readers for folders of .xlsx workbooks. All cells are read as strings.

Workbooks are not splittable, so parallelism comes from the number of files. Tasks parse each file once into a
materialized table of cell arrays; column selection, layout validation and error reporting are queries on that table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.filesystem import register_pickle_by_value
from sparkprep.functions.text import snake_case, trim_white_space
from sparkprep.operators.skew import skew_safe_join
from sparkprep.sources.inline import collect_small_table
from sparkprep.sources.lineage import SOURCE_FILE, ReadResult, to_rejected_records
from sparkprep.sources.trees import scan_tree, tree_options
from sparkprep.sources.xlsx import CORRUPT_FILE_ERRORS, read_sheets
from sparkprep.workspace import materialize

SHEET_ROW = "sheet_row"
SOURCE_SHEET = "source_sheet"

# Excel's limit on the number of columns per sheet.
MAX_COLUMNS = 16_384

_CELL_ROWS_SCHEMA = pa.schema(
    {
        SOURCE_FILE: pa.string(),
        SOURCE_SHEET: pa.string(),
        SHEET_ROW: pa.int32(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_BATCH_ROWS = 10_000


def read_cells(spark: SparkSession, path: str, sheets: Sequence[str]) -> ReadResult:
    """Read the named sheets of each workbook at or under `path`, with one `cells` array per row.

    Row 1 is always included; later rows only if they have a non-empty cell. A workbook that is unreadable or missing
    one of the sheets is rejected entirely.
    """
    reader = spark.read.format("binaryFile").options(**tree_options("xlsx"))
    files_df, empty_files_df = scan_tree(spark, path, "xlsx", reader.load)
    parsed_df = files_df.select(SOURCE_FILE, "content").mapInArrow(
        partial(_parse_workbook_batches, tuple(sheets)),
        spark.createDataFrame(_CELL_ROWS_SCHEMA.empty_table()).schema,
    )
    cells_df = materialize(parsed_df, "cells")
    reason = F.col("problem")
    rejected_empty_df = to_rejected_records(
        empty_files_df, "unreadable: the file is empty"
    )
    rejected_df = to_rejected_records(
        cells_df.filter(reason.isNotNull()), reason
    ).union(rejected_empty_df)
    return ReadResult(cells_df.filter(reason.isNull()).drop("problem"), rejected_df)


def read_workbooks(
    spark: SparkSession, path: str, sheet: str, headers: Mapping[str, str] | None = None
) -> ReadResult:
    """Read the data rows of one sheet from each workbook, with `_source_file` and `sheet_row`.

    `headers` maps trimmed row 1 headers, in any position, to column names; by default each header is used as its
    column name. If a header is duplicated, the leftmost column is used. Missing columns and empty cells become null.
    """
    cells_df, rejected_df = read_cells(spark, path, [sheet])
    header_rows_df = _header_rows(cells_df).withColumn(
        "header", F.transform("cells", lambda text: trim_white_space(text))
    )
    if headers is None:
        headers = {
            header: header for header in _distinct_headers(header_rows_df) if header
        }
    return ReadResult(
        _select_by_headers(cells_df, header_rows_df, headers, SHEET_ROW), rejected_df
    )


def union_sheets(
    spark: SparkSession, path: str, sheets: Sequence[str], column_names: Sequence[str]
) -> ReadResult:
    """Union the data rows of several sheets per workbook by column position, ignoring header names.

    A column inserted in one sheet would silently shift the rest, so a workbook is rejected entirely unless row 1
    of each sheet populates exactly the first `len(column_names)` columns.
    """
    cells_df, rejected_df = read_cells(spark, path, sheets)
    header_count = F.size(F.array_compact("cells"))
    invalid_sheets_df = _header_rows(cells_df).filter(
        (header_count != len(column_names)) | (F.size("cells") != len(column_names))
    )
    reason = F.format_string(
        "sheet %s has %d headers in %d columns",
        SOURCE_SHEET,
        header_count,
        F.size("cells"),
    )
    invalid_files_df = invalid_sheets_df.groupBy(SOURCE_FILE).agg(
        F.min(reason).alias("complaint")
    )
    valid_df = skew_safe_join(
        _data_rows(cells_df),
        invalid_files_df.select(SOURCE_FILE),
        [SOURCE_FILE],
        "left_anti",
    )
    value_cols = [
        F.get("cells", index).alias(name) for index, name in enumerate(column_names)
    ]
    return ReadResult(
        valid_df.select(SOURCE_FILE, SOURCE_SHEET, SHEET_ROW, *value_cols),
        rejected_df.union(
            to_rejected_records(
                invalid_files_df, F.concat(F.lit("layouts disagree: "), "complaint")
            )
        ),
    )


def standard_headers(cells_df: DataFrame) -> DataFrame:
    """Return one row per header from `read_cells`, with its snake_case `column_name` and a `collides` flag."""
    headers_df = _header_rows(cells_df).select(
        SOURCE_FILE, SOURCE_SHEET, F.posexplode("cells").alias("column_no", "header")
    )
    name_count = F.count("*").over(
        Window.partitionBy(SOURCE_FILE, SOURCE_SHEET, "column_name")
    )
    return (
        headers_df.filter(F.col("header").isNotNull())
        .withColumns(
            {"column_no": F.col("column_no") + 1, "column_name": snake_case("header")}
        )
        .withColumn("collides", name_count > 1)
    )


def apply_standard_headers(sheets: ReadResult) -> ReadResult:
    """Return the data rows from `read_cells` with snake_case column names, rejecting workbooks with name collisions.

    Standardized names never start with an underscore, so that prefix is used for the lineage columns and for
    `_unnamed`, the column for a header with no letters or digits.
    """
    collisions_df = standard_headers(sheets.rows).filter("collides")
    invalid_files_df = collisions_df.groupBy(SOURCE_FILE).agg(
        F.min("column_name").alias("name")
    )
    valid_headers_df = skew_safe_join(
        _header_rows(sheets.rows),
        invalid_files_df.select(SOURCE_FILE),
        [SOURCE_FILE],
        "left_anti",
    )
    standardized_df = valid_headers_df.withColumn(
        "header", F.transform("cells", lambda text: snake_case(text))
    )
    column_mapping = {
        name: name or "_unnamed" for name in _distinct_headers(standardized_df)
    }
    return ReadResult(
        _select_by_headers(
            sheets.rows, standardized_df, column_mapping, f"_{SHEET_ROW}"
        ),
        sheets.rejected.union(
            to_rejected_records(
                invalid_files_df, F.format_string("several headers become '%s'", "name")
            )
        ),
    )


def _header_rows(cells_df: DataFrame) -> DataFrame:
    return cells_df.filter(F.col(SHEET_ROW) == 1)


def _data_rows(cells_df: DataFrame) -> DataFrame:
    return cells_df.filter(F.col(SHEET_ROW) > 1)


def _select_by_headers(
    cells_df: DataFrame,
    header_rows_df: DataFrame,
    headers: Mapping[str, str],
    row_number_col: str,
) -> DataFrame:
    """Project the data rows into named columns, resolving header positions once per sheet from `header_rows_df`."""
    positions = F.array(
        *(F.array_position("header", header).cast("int") - 1 for header in headers)
    ).cast("array<int>")
    join_keys = [SOURCE_FILE, SOURCE_SHEET]
    joined_df = skew_safe_join(
        _data_rows(cells_df),
        header_rows_df.select(*join_keys, positions.alias("places")),
        join_keys,
    )
    value_cols = [
        F.get("cells", F.col("places")[index]).alias(name)
        for index, name in enumerate(headers.values())
    ]
    return joined_df.select(
        SOURCE_FILE, F.col(SHEET_ROW).alias(row_number_col), *value_cols
    )


def _distinct_headers(header_rows_df: DataFrame) -> list[str]:
    headers_df = header_rows_df.select(
        F.posexplode("header").alias("place", "name")
    ).dropna()
    positions = dict(
        collect_small_table(
            headers_df.groupBy("name").min("place"), MAX_COLUMNS
        ).collect()
    )
    return sorted(positions, key=lambda name: (positions[name], name))


def _parse_workbook_batches(
    sheets: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_path, content in zip(*batch.columns):
            records = [
                (file_path.as_py(), *record)
                for record in _workbook_records(content.as_py(), sheets)
            ]
            for start in range(0, len(records), _BATCH_ROWS):
                yield pa.record_batch(
                    list(zip(*records[start : start + _BATCH_ROWS])),
                    schema=_CELL_ROWS_SCHEMA,
                )


def _workbook_records(content: bytes, sheets: Sequence[str]) -> list[tuple]:
    try:
        rows_by_sheet = read_sheets(content, sheets)
    except CORRUPT_FILE_ERRORS as error:
        return [(None, None, None, f"unreadable: {error}")]
    if missing := [sheet for sheet in sheets if sheet not in rows_by_sheet]:
        return [(None, None, None, f"no sheet named {missing[0]}")]
    return [
        (sheet, row_no, cells, None)
        for sheet, rows in rows_by_sheet.items()
        for row_no, cells in {1: [], **rows}.items()
    ]


register_pickle_by_value(__name__)
