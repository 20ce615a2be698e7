"""High-water mark tracking for incremental reads of the log."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkprep.sinks.tables import set_table_property, table_properties

_PROGRESS_PROPERTY = "audit.progress"


@dataclass(frozen=True)
class Progress:
    """High-water mark for the log.

    Tracks the number of completed `reads`, the latest (`loaded_at`, `seq`) and the highest `seq` among rows with no
    load time. It uses ingestion order rather than event date, so late-arriving rows are picked up exactly once.
    """

    reads: int = 0
    loaded_at: str | None = None
    seq: int | None = None
    untimed_seq: int | None = None

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> Progress:
        """Load the progress saved in the table's properties, or return the initial state if there is none."""
        properties = (
            table_properties(spark, table) if spark.catalog.tableExists(table) else {}
        )
        return cls(**json.loads(properties.get(_PROGRESS_PROPERTY, "{}")))

    def save(self, spark: SparkSession, table: str) -> None:
        set_table_property(spark, table, _PROGRESS_PROPERTY, json.dumps(asdict(self)))

    def unread(
        self, log: DataFrame, by_seq: bool
    ) -> tuple[DataFrame, Callable[[], Progress]]:
        """Return the rows past this high-water mark and a function that returns the new mark once they are read.

        Use `by_seq` when `seq` is known to increase with every load, so Parquet statistics can skip old files.
        Spark cannot skip files on a TIMESTAMP_NTZ column, so filtering by load time still scans the old rows.
        """
        loaded_at = F.col("loaded_at")
        seq = F.col("seq")
        observation = Observation()
        load_time_filter = F.lit(False) if by_seq else loaded_at.isNotNull()
        seq_filter = ~load_time_filter
        latest = F.max(F.when(load_time_filter, F.struct(loaded_at, seq)))
        progress_metrics = [
            latest.loaded_at.cast("string").alias("loaded_at"),
            latest.seq.alias("seq"),
        ]
        progress_metrics.append(F.max(F.when(seq_filter, seq)).alias("untimed_seq"))

        if self.loaded_at is not None:
            last_loaded_at = F.lit(self.loaded_at).cast(
                log.schema["loaded_at"].dataType
            )
            load_time_filter = (loaded_at > last_loaded_at) | (
                (loaded_at == last_loaded_at) & (seq > self.seq)
            )
        if self.untimed_seq is not None:
            seq_filter &= seq > self.untimed_seq

        def get_next_progress() -> Progress:
            updates = {
                name: value
                for name, value in observation.get.items()
                if value is not None
            }
            return replace(self, reads=self.reads + 1, **updates)

        return (
            log.filter(load_time_filter | seq_filter).observe(
                observation, *progress_metrics
            ),
            get_next_progress,
        )
