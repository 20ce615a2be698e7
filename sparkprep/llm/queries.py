"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.classifier import train_classifiers
from sparkprep.llm.decontamination import find_contamination
from sparkprep.llm.exact_dedup import exact_duplicates
from sparkprep.llm.language import identify_language, train_language_model
from sparkprep.llm.likelihood import score_likelihood, train_masked_model
from sparkprep.llm.near_dedup import near_duplicates
from sparkprep.llm.packing import tokenize_and_split, pack_pieces
from sparkprep.llm.quality import score_quality
from sparkprep.llm.secrets import find_secrets
from sparkprep.llm.substring_dedup import remove_repeats
from sparkprep.llm.token_counts import UnigramVocabulary, count_tokens
from sparkprep.llm.tokenizing import resolve_tokenizer_path
from sparkprep.queries.tables import load

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of the documents flagged `held_out` is excluded from training."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out().alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-log-likelihood under a masked model trained on the whole corpus."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return score_likelihood(docs, train_masked_model(docs)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return contamination.select("doc_id", "contaminated", "item_ids", "similarity")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, using a public vocabulary's pieces and scores as a unigram model."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    return count_tokens(load(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "n_tokens"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        load(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return pack_pieces(pieces.drop("ids"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the id kept from its exact-duplicate group and a digest of the lowercased text."""
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    docs = load(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(lowercased, 256)
    )
    return exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DEDUP_SQL = f"""
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY text)
"""


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicates(load(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents; return removal counts and a digest of what remains."""
    return remove_repeats(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, and flag it as `kept` if it passes both filters.

    Documents have no URL, so source is used as the host and language as the path. Labels for the `held_out` third
    are excluded from training.
    """
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels").filter(~_is_held_out())
    classifiers = train_classifiers(docs, labels, ["quality", "toxic"])
    scored = score_quality(docs, classifiers, {"host": "source", "path": "lang"})
    is_kept = (F.col("quality_score") >= 0.5) & (F.col("toxic_score") < 0.5)
    return scored.withColumns({"kept": is_kept, "held_out": _is_held_out()})


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the pattern-based matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
