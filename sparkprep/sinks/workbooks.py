"""Write .xlsx reports in parallel. Spark renders and sorts the rows; tasks stream them into the files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from sparkprep.filesystem import register_pickle_by_value
from sparkprep.functions.columns import case_when, column, columns
from sparkprep.functions.text import escape_markup
from sparkprep.operators.sets import union_by_name
from sparkprep.operators.skew import skew_safe_join
from sparkprep.operators.windows import paginate
from sparkprep.sinks.xlsx import (
    NUMBER_CELL,
    ROW,
    TEXT_CELL,
    cell_start,
    text_row,
    write_workbook,
)
from sparkprep.workspace import materialize

WRITTEN = "written"
MARKER = "marker"
TOO_LARGE = "too_large"

# Spreadsheets have 15 digits of precision. Longer numbers are written as text.
_EXACT_NUMBER = r"\A-?[0-9.]{1,15}\z"


@dataclass(frozen=True)
class SheetFormat:
    """Report formatting options. `headers` renames columns; `marker` is the header and only cell of an empty report."""

    name: str = "Report"
    headers: Mapping[str, str] = field(default_factory=dict)
    order_by: Sequence[str] = ()
    marker: tuple[str, str] = ("note", "No records")
    max_rows: int = 500_000


def split_oversized_reports(
    df: DataFrame, path_col: str, sheet: SheetFormat
) -> DataFrame:
    """Assign rows beyond the row limit to numbered files, e.g. `a.xlsx` continues in `a_part-2-of-3.xlsx`."""
    paged = paginate(
        df,
        sheet.max_rows,
        [path_col],
        sheet.order_by or df.columns,
        "_volume",
        "_volumes",
    )
    part_suffix = F.format_string("_part-%d-of-%d$0", "_volume", "_volumes")
    part_path = F.regexp_replace(column(path_col), r"(?i)\.xlsx\z", part_suffix)
    path = F.when(F.col("_volume") > 1, part_path).otherwise(column(path_col))
    return paged.withColumn(path_col, path).drop("_volume", "_volumes")


def write_reports(
    df: DataFrame,
    folder: str,
    path_col: str,
    sheet: SheetFormat = SheetFormat(),
    expected: DataFrame | None = None,
) -> DataFrame:
    """Write one workbook per value of `path_col`, a path relative to `folder`, overwriting existing files.

    Paths listed in the `path_col` column of `expected` get a marker workbook if they have no rows. Reports over
    the row limit are skipped to bound the work per task, leaving any existing file in place; use
    `split_oversized_reports` to avoid this. `df` is counted before it is written, so it should be materialized.
    Return the manifest: path, `rows` and `outcome`.
    """
    manifest = _plan_reports(df, path_col, expected, sheet.max_rows)
    invalid_count_expr = F.count_if(
        F.col("_path").isNull() | F.col("_path").rlike(r"(^|/)\.\.(/|$)")
    )
    outcomes, invalid_path_count = manifest.agg(
        F.collect_set("outcome"), invalid_count_expr
    ).first()
    if invalid_path_count:
        raise ValueError(
            f"{invalid_path_count} report path(s) are missing or do not lie below the folder"
        )

    def select_paths(outcome: str) -> DataFrame:
        return manifest.filter(F.col("outcome") == outcome).select("_path")

    if WRITTEN in outcomes:
        rows = df.withColumn("_path", column(path_col))
        if TOO_LARGE in outcomes:
            rows = skew_safe_join(rows, select_paths(TOO_LARGE), ["_path"], "left_anti")
        write_workbooks(rows.drop("_path"), folder, path_col, sheet)
    if MARKER in outcomes:
        header, text = sheet.marker
        _write_sorted_markup(
            select_paths(MARKER),
            F.lit(text_row([text])),
            [],
            partial(_write_files, folder, sheet.name, [header]),
        )
    return manifest.withColumnRenamed("_path", path_col)


def write_workbooks(
    df: DataFrame, folder: str, path_col: str, sheet: SheetFormat
) -> None:
    """Write one workbook per value of `path_col`, assuming each is within the sheet's row limit."""
    fields = [
        struct_field for struct_field in df.schema if struct_field.name != path_col
    ]
    headers = [
        sheet.headers.get(struct_field.name, struct_field.name)
        for struct_field in fields
    ]
    write = partial(_write_files, folder, sheet.name, headers)
    _write_sorted_markup(
        df.withColumn("_path", column(path_col)), _record(fields), sheet.order_by, write
    )


def _plan_reports(
    df: DataFrame, path_col: str, expected: DataFrame | None, max_rows: int
) -> DataFrame:
    path = column(path_col).alias("_path")
    row_count = F.count("present")
    path_dfs = [df.select(path, F.lit(True).alias("present"))]
    if expected is not None:
        path_dfs.append(expected.select(path))
    outcome = case_when(
        [(row_count == 0, MARKER), (row_count > max_rows, TOO_LARGE)], WRITTEN
    )
    manifest = (
        union_by_name(path_dfs)
        .groupBy("_path")
        .agg(row_count.alias("rows"), outcome.alias("outcome"))
    )
    return materialize(manifest, "manifest")


def _record(fields: Sequence[StructField]) -> Column:
    """Build the XML for one worksheet row, omitting cells for null values."""
    cells = [
        F.concat(F.lit(cell_start(i)), _cell_content(struct_field))
        for i, struct_field in enumerate(fields, 1)
    ]
    return _wrap_in_template(F.concat_ws("", *cells), ROW)


def _cell_content(struct_field: StructField) -> Column:
    text = column(struct_field.name).cast("string")
    text_cell = _wrap_in_template(escape_markup(text), TEXT_CELL)
    if not isinstance(struct_field.dataType, NumericType):
        return text_cell
    is_float = isinstance(struct_field.dataType, (FloatType, DoubleType))
    is_representable = (
        F.abs(column(struct_field.name)) < float("inf")
        if is_float
        else text.rlike(_EXACT_NUMBER)
    )
    return F.when(is_representable, _wrap_in_template(text, NUMBER_CELL)).otherwise(
        text_cell
    )


def _wrap_in_template(content: Column, template: str) -> Column:
    prefix, suffix = template.split("{}")
    return F.concat(F.lit(prefix), content, F.lit(suffix))


def _write_sorted_markup(
    df: DataFrame, markup: Column, order_by: Sequence[str], write: partial
) -> None:
    rendered = df.select("_path", markup.alias("_markup"), *columns(order_by))
    ordered = rendered.repartition("_path").sortWithinPartitions(
        "_path", *columns(order_by)
    )
    ordered.select("_path", "_markup").mapInArrow(write, "path string").write.format(
        "noop"
    ).mode("append").save()


def _write_files(
    folder: str, sheet: str, headers: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(values.to_pylist() for values in batch.columns))
    )
    for path, report_rows in groupby(rows, itemgetter(0)):
        write_workbook(
            f"{folder}/{path}",
            sheet,
            chain([text_row(headers)], map(itemgetter(1), report_rows)),
        )
        yield pa.record_batch({"path": [path]})


register_pickle_by_value(__name__)
