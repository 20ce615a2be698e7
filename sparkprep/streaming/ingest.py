"""Incremental ingestion of landed CSV files into bronze."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkprep.filesystem import make_folder
from sparkprep.functions.documents import as_struct, string_struct
from sparkprep.sinks.tables import (
    TableSpec,
    create_table_if_not_exists,
    replace_partitions,
)
from sparkprep.sources.lineage import (
    BATCH_ID,
    INGESTED_AT,
    REJECTED_SCHEMA,
    SOURCE_FILE,
    with_lineage,
    with_source_file,
)
from sparkprep.sources.listing import extension_glob, list_files
from sparkprep.sources.records import (
    validate_csv_records,
    csv_options,
    csv_records,
    csv_scan_schema,
)
from sparkprep.sources.trees import with_original_source_file, mirror_hidden_files
from sparkprep.streaming.feed import Feed
from sparkprep.workspace import materialize


def ingest_incremental(
    spark: SparkSession, feed: Feed, schema: StructType, table: str, rejected_table: str
) -> None:
    """Append records from new CSV files with lineage columns, and quarantine malformed records in `rejected_table`.

    Both tables are partitioned by batch id, so a replayed batch overwrites only its own partition. Files
    that Spark treats as hidden are read from copies in the checkpoint folder.
    """
    lineage_schema = as_struct(f"{BATCH_ID} string, {INGESTED_AT} timestamp")
    targets = {
        table: (
            [*string_struct([SOURCE_FILE]), *schema],
            "Bronze: records from landed files, as delivered.",
        ),
        rejected_table: (
            as_struct(REJECTED_SCHEMA),
            "Bronze: malformed records from landed files.",
        ),
    }
    for name, (fields, comment) in targets.items():
        create_table_if_not_exists(
            spark,
            name,
            TableSpec(
                StructType([*fields, *lineage_schema]), comment, partition_by=[BATCH_ID]
            ),
        )

    def write_batch(records_df: DataFrame, batch_id: str) -> None:
        for df, name in zip(
            validate_csv_records(materialize(records_df, "records"), schema), targets
        ):
            replace_partitions(with_lineage(df, batch_id), name)

    def sync_hidden_files() -> None:
        mirror_hidden_files(
            list_files(spark, feed.folder, extension_glob("csv")),
            feed.folder,
            mirror_feed.folder,
        )

    mirror_feed = replace(feed, folder=f"{feed.checkpoint}/hidden_files")
    make_folder(mirror_feed.folder)
    visible_df, hidden_df = (
        source.read(spark, csv_scan_schema(schema), "csv", **csv_options())
        for source in (feed, mirror_feed)
    )
    scan_df = with_source_file(visible_df, feed.folder).union(
        with_original_source_file(hidden_df, mirror_feed.folder)
    )
    feed.run(csv_records(scan_df), write_batch, list(targets), sync_hidden_files)
