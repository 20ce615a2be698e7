"""Validate a migrated table against the legacy system's output."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sparkprep.functions.columns import column
from sparkprep.operators.prepare import blank_to_null
from sparkprep.quality.reconcile import Reconciliation, reconcile
from sparkprep.quality.rules import enforce
from sparkprep.sources.landing import TEXT_KINDS, FileLayout, read_any, source_kind
from sparkprep.sources.lineage import SOURCE_FILE
from sparkprep.sources.workbooks import SHEET_ROW

logger = logging.getLogger(__name__)


def compare_with_baseline(
    actual_df: DataFrame,
    baseline: str,
    keys: Sequence[str] = (),
    *,
    sheet: str | None = None,
    rename: Mapping[str, str] | None = None,
    ignore: Sequence[str] = (),
) -> Reconciliation:
    """Reconcile `actual_df` with a baseline workbook, CSV file, Parquet path or table.

    `rename` maps the baseline's headers to column names, and columns in `ignore` are dropped from both sides.
    Workbooks and CSV files are untyped and do not distinguish empty strings from nulls, so these baselines are
    cast to the types of `actual_df`, and empty strings in `actual_df` are treated as null.
    """
    expected_df, rejected_df = read_any(
        actual_df.sparkSession, baseline, FileLayout(sheet=sheet)
    )
    if rejected_row := rejected_df.first():
        raise ValueError(
            f"the baseline {rejected_row[SOURCE_FILE]} cannot be read in full: {rejected_row.reason}"
        )
    expected_df = expected_df.withColumnsRenamed(dict(rename or {})).drop(
        SOURCE_FILE, SHEET_ROW, *ignore
    )
    actual_df = actual_df.drop(*ignore)
    if source_kind(baseline) in TEXT_KINDS:
        expected_df, actual_df = align_with_text_baseline(expected_df, actual_df)
    return reconcile(expected_df, actual_df, keys)


def align_with_text_baseline(
    expected_df: DataFrame, actual_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Cast a text baseline to the types of `actual_df`, and replace empty strings in `actual_df` with null."""
    shared_fields = [
        field for field in actual_df.schema if field.name in expected_df.columns
    ]
    typed_df = expected_df.withColumns(
        {
            field.name: column(field.name).try_cast(field.dataType)
            for field in shared_fields
        }
    )
    return typed_df, blank_to_null(actual_df)


def validate_against_baseline(
    actual_df: DataFrame,
    baseline: str,
    keys: Sequence[str] = (),
    *,
    sheet: str | None = None,
    stop: bool = True,
) -> DataFrame:
    """Log differences from the baseline and return the check results. With `stop`, raise if any check fails."""
    results_df, findings_df = compare_with_baseline(
        actual_df, baseline, keys, sheet=sheet
    )
    for finding in findings_df.collect():
        logger.warning("differs from the baseline: %s", finding.asDict())
    enforce(results_df, stop)
    return results_df
