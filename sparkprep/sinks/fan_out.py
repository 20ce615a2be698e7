"""Write one DataFrame to multiple sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from sparkprep.workspace import staged


def fan_out(df: DataFrame, sinks: Iterable[Callable[[DataFrame], object]]) -> None:
    """Materialize `df` once and pass it to each sink in order, stopping at the first failure.

    Unlike a cache, a staged copy gives all sinks the same rows even if executors are lost or the sources
    change between writes. The copy is deleted afterwards, even on failure.
    """
    with staged(df) as staged_df:
        for sink in sinks:
            sink(staged_df)
