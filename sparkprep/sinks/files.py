"""Lossless CSV exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkprep.functions.columns import column
from sparkprep.functions.documents import string_struct
from sparkprep.sources.records import CSV_DIALECT


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with UTF-8 CSV files, each with a header.

    Preserves leading and trailing whitespace and microseconds, which Spark drops by default. Nulls are
    written as empty fields and empty strings as `""`.
    """
    string_df = df.select(*(column(name).cast("string") for name in df.columns))
    writer = string_df.write.options(
        **CSV_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.mode("overwrite").csv(folder)


def read_exported_csv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read files written by `write_csv` and cast them to `schema`, restoring the original values exactly."""
    # With a `nullValue` sentinel that no file contains, Spark reads only unquoted empty fields as null.
    reader = spark.read.options(
        **CSV_DIALECT, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    string_df = reader.schema(string_struct(schema.names)).csv(folder)
    return string_df.select(
        *(column(field.name).cast(field.dataType) for field in schema)
    )
