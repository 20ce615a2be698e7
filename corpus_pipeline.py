"""Preprocessing pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. The four filter
stages pass all input columns through unchanged. Every stage supports empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkprep.llm.decontamination import decontaminate
from sparkprep.llm.exact_dedup import drop_exact_duplicates
from sparkprep.llm.language import filter_by_language, train_language_model
from sparkprep.llm.near_dedup import drop_near_duplicates
from sparkprep.llm.packing import tokenize_and_split, pack_pieces
from sparkprep.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from sparkprep.llm.resuming import get_or_compute_checkpoint
from sparkprep.llm.tokenizing import resolve_tokenizer_path
from sparkprep.queries.tables import load
from sparkprep.session import session_builder
from sparkprep.workspace import discard, scratch, scratch_folder, write_and_reload


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on rows labeled with `lang` and keep only confidently classified documents.

    Documents whose text is null or has no letters are dropped. Unlabeled rows are classified like any other.
    If no rows are labeled, there is no training data, so all remaining documents are kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return decontaminate(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids` and sequence position. Null text counts as empty."""
    return pack_pieces(
        tokenize_and_split(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]
# Tables that a stage reads in addition to the documents.
SIDE_TABLES = {"decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results as Parquet."""
    *filter_stages, (_, pack_stage) = STAGES
    with scratch() as keep:
        docs, stage_dirs = load(spark, sf_dir, "documents"), []
        for name, stage in filter_stages:
            stage_dirs.append(scratch_folder(spark, name))
            with scratch():
                docs = write_and_reload(stage(spark, docs, sf_dir), stage_dirs[-1])
            for stale_dir in stage_dirs[:-1]:
                discard(stale_dir)
        return keep(pack_stage(spark, docs, sf_dir))


def run_resumable(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> dict[str, str]:
    """Run all stages with checkpoints under `checkpoint_dir` and return each stage's Parquet output path.

    Stages already completed for the same input are skipped, so an interrupted run resumes at the unfinished
    stage, and a new benchmark reruns only decontamination and packing.
    """
    docs = load(spark, sf_dir, "documents")
    output_paths = {}
    for name, stage in STAGES:
        inputs = [
            docs,
            *(load(spark, sf_dir, table) for table in SIDE_TABLES.get(name, ())),
        ]
        output_paths[name] = get_or_compute_checkpoint(
            partial(stage, spark, docs, sf_dir),
            inputs,
            f"{checkpoint_dir.rstrip('/')}/{name}",
        )
        docs = spark.read.parquet(output_paths[name])
    return output_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Take raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work_folder",
        help="a shared folder for the stages' results; give it again to resume",
    )
    args = parser.parse_args(argv)
    spark = session_builder("corpus-pipeline").getOrCreate()
    for name, output_path in run_resumable(
        spark, args.tables, args.work_folder
    ).items():
        print(name, spark.read.parquet(output_path).count(), output_path, sep="\t")


if __name__ == "__main__":
    main()
