"""Read files from a landing folder, choosing the reader by file extension."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkprep.filesystem import file_info, is_folder
from sparkprep.functions.columns import case_when
from sparkprep.functions.documents import as_struct, string_struct
from sparkprep.operators.aggregate import count_records
from sparkprep.operators.sets import union_by_name
from sparkprep.operators.skew import skew_safe_join
from sparkprep.sources.inline import literal_table
from sparkprep.sources.lineage import (
    REJECTED_SCHEMA,
    SOURCE_FILE,
    ReadResult,
    source_file,
    with_source_file,
)
from sparkprep.sources.listing import match_files, matches_any
from sparkprep.sources.records import (
    validate_csv_records,
    csv_reader,
    csv_records,
    read_csv,
    read_json,
    read_xml,
)
from sparkprep.sources.trees import is_hidden, union_hidden_files
from sparkprep.sources.workbooks import read_workbooks
from sparkprep.workspace import materialize

TEXT_KINDS = ("csv", "json", "xml", "xlsx")


@dataclass(frozen=True)
class FileLayout:
    """Reader options. Each file format uses only the fields that apply to it."""

    schema: StructType | str | None = None
    row_tag: str | None = None
    attributes: Sequence[str] = ()
    sheet: str | None = None
    headers: Mapping[str, str] | None = None


class DynamicInputResult(NamedTuple):
    """Files matching a template, with their rows and rejected records. `files` and `rows` include the matched value."""

    files: DataFrame
    rows: DataFrame
    rejected: DataFrame


def source_kind(source: str) -> str:
    """Infer the format: `table` for a non-file name with no slash, else the lowercase extension or `parquet` for a folder."""
    if "/" not in source and not file_info(source).is_file:
        return "table"
    extension = source.rpartition(".")[2].lower()
    if extension in (*TEXT_KINDS, "parquet"):
        return extension
    if is_folder(source):
        return "parquet"
    raise ValueError(f"cannot tell what kind of file this is: {source}")


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a catalog table by name, or a Parquet file or folder by path, using its stored schema."""
    return (
        spark.table(source)
        if source_kind(source) == "table"
        else spark.read.parquet(source)
    )


def read_any(
    spark: SparkSession,
    source: str,
    layout: FileLayout = FileLayout(),
    kind: str | None = None,
) -> ReadResult:
    """Read a table, file or folder and add `_source_file`. `kind` selects which file format to read from a folder."""
    kind = kind or source_kind(source)
    required_fields = {
        "json": ["schema"],
        "xml": ["schema", "row_tag"],
        "xlsx": ["sheet"],
    }.get(kind, [])
    if missing := [
        field for field in required_fields if getattr(layout, field) is None
    ]:
        raise ValueError(
            f"reading {kind} files needs a layout with {' and '.join(missing)}"
        )
    match kind:
        case "csv":
            return read_csv(spark, source, layout.schema)
        case "json":
            return read_json(spark, source, layout.schema)
        case "xml":
            return read_xml(
                spark, source, layout.schema, layout.row_tag, layout.attributes
            )
        case "xlsx":
            return read_workbooks(spark, source, layout.sheet, layout.headers)
        case "parquet" | "table":
            rows = read_table(spark, source)
            source_expr = source_file(source) if kind == "parquet" else F.lit(source)
            return ReadResult(
                rows.withColumn(SOURCE_FILE, source_expr),
                literal_table(spark, [], REJECTED_SCHEMA),
            )
    raise ValueError(f"there is no reader for {kind} files")


def file_outcomes(
    files: DataFrame, loaded_dfs: Sequence[DataFrame], rejected: DataFrame
) -> DataFrame:
    """Return the load status of every listed file: its `kind`, `outcome` and, if loaded, its `records` count."""
    counts = count_records(
        union_by_name(df.select(SOURCE_FILE) for df in loaded_dfs), [SOURCE_FILE]
    )
    rejected_files = (
        rejected.filter(F.col("record").isNull())
        .select(SOURCE_FILE, F.lit(True).alias("refused"))
        .distinct()
    )
    extension = F.lower(F.regexp_extract(SOURCE_FILE, r"\.([^./]*)\z", 1))
    is_supported = extension.isin(*TEXT_KINDS)
    outcome = case_when(
        [(~is_supported, "unsupported"), (F.col("refused"), "unreadable")], "loaded"
    )
    return (
        files.select(F.col("file_path").alias(SOURCE_FILE))
        .join(counts, SOURCE_FILE, "left")
        .join(rejected_files, SOURCE_FILE, "left")
        .select(
            F.col(SOURCE_FILE).alias("file_path"),
            F.when(is_supported, extension).otherwise("unknown").alias("kind"),
            outcome.alias("outcome"),
            F.when(outcome == "loaded", F.coalesce("records", F.lit(0))).alias(
                "records"
            ),
        )
    )


def dynamic_input(
    spark: SparkSession,
    root: str,
    template: str,
    values: Sequence[str],
    schema: StructType | str,
    value_col: str = "value",
) -> DynamicInputResult:
    """Read the CSV files under `root` matching the glob `template`, with each value substituted for `{}`, in one scan.

    Values that match no files are ignored. A file matched by several values is included once per value.
    """
    globs = {value: template.replace("{}", value) for value in values}
    value_matches = F.array(
        *(
            F.when(matches_any("file_path", [glob]), value)
            for value, glob in globs.items()
        )
    )
    listing = match_files(spark, root, list(globs.values()))
    files = materialize(
        listing.withColumn(value_col, F.explode(F.array_compact(value_matches))),
        "files",
    )
    # Spark raises an error for a glob that matches nothing.
    matched_values = files.agg(F.collect_set(value_col)).first()[0]
    if matched_values:
        read = csv_reader(spark, as_struct(schema))
        matched_globs = [globs[value] for value in sorted(matched_values)]
        # Spark would launch one listing task per globbed file. A path filter prunes files without opening them.
        scan = with_source_file(
            read(
                sorted({f"{root}/{posixpath.dirname(glob)}" for glob in matched_globs})
            ),
            root,
        )
        visible = scan.filter(
            matches_any(SOURCE_FILE, matched_globs) & ~is_hidden(SOURCE_FILE)
        )
        rows, rejected = validate_csv_records(
            csv_records(union_hidden_files(visible, files, root, read)),
            as_struct(schema),
        )
    else:
        rows = literal_table(
            spark, [], StructType([*string_struct([SOURCE_FILE]), *as_struct(schema)])
        )
        rejected = literal_table(spark, [], REJECTED_SCHEMA)
    value_lookup = files.select(F.col("file_path").alias(SOURCE_FILE), value_col)
    return DynamicInputResult(
        files, skew_safe_join(rows, value_lookup, [SOURCE_FILE]), rejected
    )
