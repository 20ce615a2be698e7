"""Unique document keys for operators that compare documents with each other.

Ids are expected, but not required, to be unique. Rows with the same id and text count as one document. Rows with
the same id (including null) but different text are separate documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.operators.skew import skew_safe_join

KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return one row per document with a unique key `doc`, its `text` (empty if null), and the input `row` as a struct.

    Ids are checked first, so no text is hashed or shuffled in the common case where they are unique and non-null.
    """
    doc_id = F.col("doc_id").cast("bigint")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    has_unique_ids = (
        docs.groupBy(doc_id.alias("id"))
        .count()
        .filter("count > 1 OR id IS NULL")
        .isEmpty()
    )
    variant = F.lit(0).cast("bigint") if has_unique_ids else F.xxhash64(doc_id, text)
    doc_key = F.struct(doc_id.alias("doc_id"), variant.alias("variant"))
    keyed_df = docs.select(
        doc_key.alias("doc"), text.alias("text"), F.struct("*").alias("row")
    )
    return keyed_df if has_unique_ids else keyed_df.dropDuplicates(["doc"])


def exclude_documents(corpus_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the output of `with_document_key` with `excluded_df` on `doc` and restore the original columns."""
    return skew_safe_join(
        corpus_df.select("doc", "row"), excluded_df.select("doc"), ["doc"], "left_anti"
    ).select("row.*")
