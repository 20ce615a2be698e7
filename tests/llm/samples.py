"""Helpers for building small synthetic test corpora with known properties."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.sources.inline import literal_table

SYLLABLES = "ka lo mi nu pe ra si to vu za bé ño".split()

# Column names the operators use internally. Tests add them to inputs with an incompatible type to expose collisions.
CONFLICTING_COLUMNS = (
    "doc row variant rank score family kept keep_id name value node root group length start piece ids "
    "contaminated similarity n_tokens n_words n_shingles signature spans kind draw n total chance key_0"
).split()


def random_text(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def edge_case_texts(long_text_words: int = 200_000) -> list[str | None]:
    """Return null, empty, blank, special-character and repetitive texts, plus one longer than a chunk by default."""
    short_texts = [
        None,
        "",
        " ",
        "\t\r\n\x0b\x0c",
        "12 34 !",
        "a",
        "\x00",
        "İß ǅ 😀 中文 é x",
        "z" * 3_000,
        "la " * 700,
    ]
    return [*short_texts, random_text(random.Random(0), long_text_words)]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return literal_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: F.array(F.lit("clash")) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )
