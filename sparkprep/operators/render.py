"""Render HTML tables for report emails. Rows are sorted ascending by `order_by`; nulls render as empty cells."""

from __future__ import annotations

import html
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions.columns import column, columns
from sparkprep.functions.text import escape_markup, null_as_empty
from sparkprep.operators.windows import Order, paginate

PAGE_ROWS = 1_000
# A string value cannot exceed 2 GB, and building one takes several times its size in memory.
MAX_TABLE_BYTES = 1 << 30


def render_pages(
    df: DataFrame,
    by: Sequence[str],
    cols: Sequence[str],
    order_by: Order,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Render each group as pages of up to `page_rows` rows, with `html`, `rows`, 1-based `page_no` and `page_count`.

    Each page is a complete table. A skewed group's pages are spread across tasks, so any group size works.
    """
    return _render_page_rows(df, by, cols, order_by, page_rows).withColumn(
        "html", _html_table(cols, F.col("html"))
    )


def render_tables(
    df: DataFrame,
    by: Sequence[str],
    cols: Sequence[str],
    order_by: Order,
    max_bytes: int = MAX_TABLE_BYTES,
) -> DataFrame:
    """Return one row per group with its `rows` count, complete `html` table and a `part_no` of 1.

    A single task builds each table, so prefer `render_pages` for large groups. `max_bytes` is a soft limit on
    each value: larger tables are split into additional parts at page boundaries. No rows are dropped.
    """
    preceding_window = (
        Window.partitionBy(*columns(by))
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    byte_offset = F.coalesce(
        F.sum(F.octet_length("html")).over(preceding_window), F.lit(0)
    )
    pages_df = _render_page_rows(df, by, cols, order_by, PAGE_ROWS).withColumn(
        "part_no", (byte_offset / max_bytes).cast("int") + 1
    )
    table_html = _html_table(cols, _concat_ordered(F.col("html"), ["page_no"]))
    return pages_df.groupBy(*columns(by), "part_no").agg(
        F.sum("rows").alias("rows"), table_html.alias("html")
    )


def render_row_as_table(cols: Sequence[str]) -> Column:
    """Render the given columns of a single row, such as a summary, as a complete HTML table."""
    return _html_table(cols, _html_row(cols))


def _render_page_rows(
    df: DataFrame,
    by: Sequence[str],
    cols: Sequence[str],
    order_by: Order,
    page_rows: int,
) -> DataFrame:
    grouped_pages = paginate(df, page_rows, by, order_by).groupBy(
        *columns(by), "page_no", "page_count"
    )
    return grouped_pages.agg(
        F.count("*").alias("rows"),
        _concat_ordered(_html_row(cols), order_by).alias("html"),
    )


def _html_row(cols: Sequence[str]) -> Column:
    cells = [null_as_empty(escape_markup(column(name).cast("string"))) for name in cols]
    return F.concat(
        F.lit("<tr><td>"), F.concat_ws("</td><td>", *cells), F.lit("</td></tr>")
    )


def _html_table(cols: Sequence[str], table_rows: Column) -> Column:
    header = "".join(f"<th>{html.escape(name, quote=False)}</th>" for name in cols)
    return F.concat(F.lit(f"<table><tr>{header}</tr>"), table_rows, F.lit("</table>"))


def _concat_ordered(text: Column, order_by: Order) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*columns(order_by), text.alias("_text"))))[
            "_text"
        ],
        "",
    )
