"""Streaming file source for a landing folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkprep.workspace import scratch

_FETCH_SECONDS = 60


@dataclass(frozen=True)
class Feed:
    """A stream of the files in `folder`. Processed files are tracked across restarts in `checkpoint`.

    Without a trigger `interval` such as `"5 minutes"`, the job processes the available files and stops.
    """

    folder: str
    checkpoint: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        kind: str = "parquet",
        **options: str,
    ) -> DataFrame:
        reader = (
            spark.readStream.format(kind)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        # Raise maxFileAge: by default Spark ignores files modified over a week before the newest file it has seen.
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d", **options
        ).load(self.folder)

    def run(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
        tables: Sequence[str],
        fetch: Callable[[], object] = lambda: None,
    ) -> None:
        """Run the query, passing each micro-batch and its id to `batch_handler`, which writes to `tables`.

        Intermediate data is cleaned up after each batch. Batch numbers restart with every new checkpoint, so batch ids
        are prefixed with the checkpoint's query id, making them stable on replay and unique across feeds.
        `fetch` is called at startup and then once a minute.
        """
        query_id: Future[str] = Future()

        @scratch()
        def handle_batch(batch_df: DataFrame, batch_no: int) -> None:
            batch_handler(batch_df, f"{query_id.result()}-{batch_no:08}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(handle_batch).option(
            "checkpointLocation", self.checkpoint
        )
        fetch()
        query = writer.trigger(**trigger).start()
        query_id.set_result(query.id)
        try:
            while not query.awaitTermination(_FETCH_SECONDS):
                fetch()
        finally:
            query.stop()
            # Batches run in a cloned session, so this session's cached file listings may be stale.
            for table in tables:
                stream_df.sparkSession.catalog.refreshTable(table)
