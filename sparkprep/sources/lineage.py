"""Track row lineage and rejected records."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.filesystem import is_folder, get_absolute_path

SOURCE_FILE = "_source_file"
BATCH_ID = "_batch_id"
INGESTED_AT = "_ingested_at"

REJECTED_SCHEMA = f"{SOURCE_FILE} string, reason string, record string"


class ReadResult(NamedTuple):
    """A reader's result: the valid rows, and one `REJECTED_SCHEMA` row per rejected record or file."""

    rows: DataFrame
    rejected: DataFrame


def source_file(root: str) -> Column:
    """Return the path of the file being scanned: relative to `root` if that is a folder, otherwise absolute."""
    uri = F.replace("_metadata.file_path", F.lit("://"), F.lit(":"))
    if is_folder(root):
        start = (
            F.length(
                F.substring_index(uri, "/", get_absolute_path(root).count("/") + 1)
            )
            + 2
        )
    else:
        start = F.instr(uri, "/")
    path = F.substr(uri, start)
    # Escape plus signs: they are literal in a URI, but `url_decode` treats them as form-encoded spaces.
    return F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)


def with_source_file(scan: DataFrame, root: str) -> DataFrame:
    """Prepend the `source_file` column to a batch or streaming file scan."""
    return scan.select(source_file(root).alias(SOURCE_FILE), "*")


def to_rejected_records(
    df: DataFrame, reason: Column | str, record: Column | None = None
) -> DataFrame:
    """Convert rows with a `SOURCE_FILE` column to `REJECTED_SCHEMA`. `record` is null for file-level rejections."""
    return df.select(
        SOURCE_FILE,
        F.lit(reason).alias("reason"),
        F.lit(record).cast("string").alias("record"),
    )


def with_lineage(
    df: DataFrame,
    batch_id: str,
    ingested_at: datetime | None = None,
    source: str | None = None,
) -> DataFrame:
    """Add the batch ID and ingestion timestamp, and add `source` as `SOURCE_FILE` if that column is missing.

    The timestamp is fixed at call time rather than at each evaluation, so all outputs of a load share it.
    """
    lineage = (
        {} if SOURCE_FILE in df.columns else {SOURCE_FILE: F.lit(source).cast("string")}
    )
    timestamp = ingested_at or datetime.now(timezone.utc)
    return df.withColumns(
        {**lineage, BATCH_ID: F.lit(batch_id), INGESTED_AT: F.lit(timestamp)}
    )
