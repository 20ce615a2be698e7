"""Batch and iterative execution of DataFrame transformations."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sparkprep.operators.sets import union_by_name
from sparkprep.workspace import discard, materialize, scratch_folder, write_and_reload

_RUNS_PER_PLAN = 100


class ConvergenceError(RuntimeError):
    """Raised when the iteration limit is reached before the result converges."""


def batch_macro(
    df: DataFrame,
    control: DataFrame,
    transform: Callable[[DataFrame, Row], DataFrame],
    label: str = "label",
) -> DataFrame:
    """Union the results of `transform(df, row)` for each control table row, tagged with that row's `label`.

    Runs are planned and materialized in batches, so the query plan stays manageable for any number of runs.
    If the parameters only filter rows, prefer a join, which scans `df` once.
    """
    runs = (
        transform(df, row).select(F.lit(row[label]).alias(label), "*")
        for row in control.toLocalIterator()
    )
    batches = []
    while batch := list(islice(runs, _RUNS_PER_PLAN)):
        batches.append(materialize(union_by_name(batch), "runs"))
    if not batches:
        raise ValueError("the control table has no rows")
    return union_by_name(batches)


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    converged: Callable[[DataFrame, DataFrame], bool],
    max_passes: int = 100,
) -> DataFrame:
    """Apply `step` until `converged(previous, current)`, or raise `ConvergenceError` after `max_passes` iterations.

    Each state is checkpointed to shared storage and kept until the next one is written. This truncates the
    lineage, so losing an executor recomputes at most part of one iteration.
    """
    folder = scratch_folder(df.sparkSession, "pass")
    current = write_and_reload(df, folder)
    for _ in range(max_passes):
        previous_folder = folder
        folder = scratch_folder(df.sparkSession, "pass")
        previous = current
        current = write_and_reload(step(current), folder)
        done = converged(previous, current)
        discard(previous_folder)
        if done:
            return current
    raise ConvergenceError(f"the result was still changing after {max_passes} passes")
