"""Helpers for comparing results and for reading the test tables without Spark."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


def data_dir(name: str) -> str:
    """Return the directory of a sample dataset. `odd`, a copy with nulls and duplicate rows, is optional."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not os.path.isdir(folder):
        pytest.skip("there is no odd copy of the tables")
    return folder


def table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.collect())


def collect_values(df: DataFrame, col: str) -> list:
    return [value for (value,) in collect_rows(df.select(col))]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows into a canonical order, with nulls first and floats used only as the final tie-breaker."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
            for value in row
        ]
        return exact_keys, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates, in any order. Floats use a tolerance."""
    actual_rows = collect_rows(df)
    expected_rows = sort_rows(expected)
    for ours, theirs in zip(actual_rows, expected_rows):
        assert len(ours) == len(theirs) and all(
            map(_values_match, ours, theirs)
        ), f"found {ours}, expected {theirs}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    expected_columns, expected_rows = run_sql(sql, folder)
    assert (
        df.columns == expected_columns
    ), f"found columns {df.columns}, expected {expected_columns}"
    assert_rows(df, expected_rows)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def capture_plans(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str
) -> list[str]:
    """Patch a function or method to append its first argument's physical plan to the returned list on each call."""
    plans, original = [], getattr(target, name)

    def spy(df: DataFrame, *args: object, **kwargs: object) -> object:
        plans.append(get_physical_plan(df))
        return original(df, *args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return plans
