import math
import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from sparkprep.llm import decontamination
from sparkprep.llm.decontamination import (
    HammingIndex,
    WindowSearchConfig,
    decontaminate,
    find_contamination,
)
from sparkprep.llm.texts import ngram_hashes
from tests.llm.samples import (
    make_corpus,
    replace_random_words,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(texts, items, min_similarity=0.75):
    def get_shingles(words, size):
        return {
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        }

    items = [item.split() for item in items]
    shingle_sets = [get_shingles(item, min(5, len(item))) for item in items]
    item_frequencies = Counter(
        shingle for item_shingles in shingle_sets for shingle in item_shingles
    )

    def sum_idf(shingles):
        return math.fsum(
            math.log1p(len(items) / item_frequencies[shingle]) for shingle in shingles
        )

    for doc_id, words in enumerate(map(str.split, texts)):
        matches = {}
        for item_id, (item, item_shingles) in enumerate(zip(items, shingle_sets)):
            shingle_size, window_size = (
                min(5, len(item)),
                len(item) + len(item) // 8 * 2,
            )
            starts = range(
                len(words) if item_shingles & get_shingles(words, shingle_size) else 0
            )
            max_overlap = max(
                (
                    sum_idf(
                        item_shingles
                        & get_shingles(words[start : start + window_size], shingle_size)
                    )
                    for start in starts
                ),
                default=0,
            )
            if round(max_overlap / sum_idf(item_shingles), 12) >= min_similarity:
                matches[item_id] = max_overlap / sum_idf(item_shingles)
        yield doc_id, bool(matches), list(matches), pytest.approx(
            max(matches.values(), default=0.0)
        )


def run_decontamination(spark, table, texts, items, config=WindowSearchConfig()):
    result_df = find_contamination(
        make_corpus(spark, enumerate(texts)).coalesce(1),
        table(enumerate(items), ITEMS_SCHEMA),
        config,
    )
    return sorted(map(tuple, result_df.drop("text").collect()))


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(60)] * 2
    queries = [
        rng.choice(fingerprints)
        ^ sum(1 << bit for bit in rng.sample(range(64), i % 14))
        for i in range(900)
    ]
    batches = HammingIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    pairs = product(range(len(queries)), range(len(fingerprints)))
    expected = {
        (query, entry)
        for query, entry in pairs
        if (queries[query] ^ fingerprints[entry]).bit_count() <= radius
    }
    assert {pair for batch in batches for pair in zip(*batch)} == expected


@pytest.mark.parametrize("sizes", [[2, 15, 255], [3, 700]])
def test_sliding_fingerprints_match_per_window_computation(sizes):
    hashes = np.random.default_rng(0).integers(1 << 64, size=900, dtype=np.uint64)
    bits = ngram_hashes(hashes, 2)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    for size, fingerprints in decontamination.window_fingerprints(hashes, sizes):
        majority_masks = (
            bits[start : start + size - 1].mean(axis=0) > 0.5
            for start in range(901 - size)
        )
        assert fingerprints.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(mask))
            for mask in majority_masks
        ]


def test_detects_items_of_any_length_at_any_position(spark, table):
    rng = random.Random(1)
    items = [
        " ".join(f"w{size}n{i}" for i in range(size))
        for size in [*range(1, 70), 300, 1_000]
    ]
    rows = [
        (
            item_id,
            template.format(
                item=item,
                loud=item.upper().replace(" ", ",\n“"),
                other=random_text(rng, 150),
            ),
        )
        for item_id, item in enumerate(items)
        for template in (
            "{item}",
            "{item} {other}",
            "{other}:{item}",
            "{other} {loud}! {other}",
        )
    ]
    result_df = find_contamination(
        make_corpus(spark, rows).coalesce(1), table(enumerate(items), ITEMS_SCHEMA)
    )
    assert_rows(
        result_df.drop("text"), [(item_id, True, [item_id], 1.0) for item_id, _ in rows]
    )


def test_detects_edited_items_but_not_fragments(spark, table):
    rng = random.Random(2)
    items = [random_text(rng, 60) for _ in range(100)]
    benchmark_df = table(enumerate(items), ITEMS_SCHEMA)
    edited_rows = [
        (
            item_id,
            f"{random_text(rng, 50)} {replace_random_words(rng, item, 1)} {random_text(rng, 50)}",
        )
        for item_id, item in enumerate(items)
    ]
    matches = (
        find_contamination(make_corpus(spark, edited_rows), benchmark_df)
        .filter("contaminated")
        .collect()
    )
    assert len(matches) >= 97 and all(
        row.item_ids == [row.doc_id] and 0.9 < row.similarity < 1 for row in matches
    )

    halves = [
        " ".join(half)
        for item in items
        for half in (item.split()[:30], item.split()[30:])
    ]
    shuffled = [" ".join(rng.sample(item.split(), 60)) for item in items]
    clean_df = make_corpus(spark, enumerate(halves + shuffled)).coalesce(1)
    assert find_contamination(clean_df, benchmark_df).filter("contaminated").isEmpty()


@pytest.mark.parametrize("block_bytes", [1 << 20, 10_000])
def test_downweights_template_shared_by_all_items(spark, table, block_bytes):
    rng = random.Random(3)
    template = random_text(rng, 44)
    benchmark_df = table(
        [
            (item_id, f"{template} q{item_id} {random_text(rng, 7)}")
            for item_id in range(50)
        ],
        ITEMS_SCHEMA,
    )
    docs_df = make_corpus(spark, [(1, f"{template} other {random_text(rng, 7)}")])
    config = WindowSearchConfig(radius=24, block_bytes=block_bytes)
    assert_rows(
        find_contamination(docs_df, benchmark_df, config).drop("text"),
        [(1, False, [], 0.0)],
    )
    low_threshold_row = find_contamination(
        docs_df, benchmark_df, replace(config, min_similarity=0.1)
    ).first()
    assert low_threshold_row.item_ids == list(range(50))
    assert low_threshold_row.similarity == pytest.approx(
        40 * math.log(2) / (40 * math.log(2) + 8 * math.log(51))
    )


@pytest.mark.parametrize(
    "method", [WindowSearchConfig(), WindowSearchConfig(radius=0, block_bytes=10_000)]
)
def test_matches_brute_force_on_truncated_and_edited_copies(spark, table, method):
    # The items and their modified copies are synthetic.
    rng = random.Random(4)
    template = random_text(rng, 20)
    questions = [random_text(rng, 30) for _ in range(30)]
    items, copies = [random_text(rng, size) for size in [24, 30, 40, 44, 59] * 6], list(
        questions
    )
    for item in items:
        words = item.split()
        trim_count = len(words) // 5
        edit_index = rng.randrange(len(words))
        variants = (
            words[trim_count:],
            words[:-trim_count],
            [*words[:edit_index], "new", *words[edit_index:]],
            words[:edit_index] + words[edit_index + 1 :],
        )
        split_copy = (
            f"{' '.join(words[:14])} {random_text(rng, 30)} {' '.join(words[10:])}"
        )
        copies += [
            *map(" ".join, variants),
            split_copy,
            replace_random_words(rng, item, 1),
            replace_random_words(rng, item, 2),
        ]
    items += [f"{template} {question}" for question in questions]
    texts = [f"{random_text(rng, 30)} {copy} {random_text(rng, 30)}" for copy in copies]

    actual = run_decontamination(spark, table, texts, items, method)
    assert actual == list(brute_force_contamination(texts, items))
    assert sum(0.75 <= similarity <= 0.9 for *_, similarity in actual) > 100


def test_matches_brute_force_on_repetitive_texts(spark, table):
    rng = random.Random(5)
    items = [" ".join(rng.choices("ab", k=size)) for size in range(9, 40, 2)]
    texts = [" ".join(rng.choices("aaabbbc", k=size)) for size in range(0, 150, 3)]
    assert run_decontamination(spark, table, texts, items) == list(
        brute_force_contamination(texts, items)
    )


def test_detects_contamination_in_text_shorter_than_item(spark, table):
    rng = random.Random(6)
    items = [random_text(rng, size) for size in [40, 3, 8, 15, 16, 32, 59, 300]]
    word_slices = (
        slice(-1),
        slice(1, None),
        slice(-2),
        slice(2, -2),
        slice(-9),
        slice(-10),
    )
    texts = [
        " ".join(item.split()[word_slice])
        for item in items
        for word_slice in word_slices
    ]
    actual = run_decontamination(spark, table, texts, items)
    assert actual[0] == (0, True, [0], pytest.approx(35 / 36))
    assert actual == list(brute_force_contamination(texts, items))


def test_handles_edge_cases_in_corpus_and_benchmark(spark, table):
    item = "one two three four five six"
    benchmark_df = table(
        [(7, item), (7, item), (2, item), (None, item), (3, None), (4, ""), (5, "?!")],
        ITEMS_SCHEMA,
    )
    contaminated_rows = [
        (None, item),
        (1, item),
        (1, item),
        (2, f"{edge_case_texts()[-1]} {item}"),
    ]
    docs_df = with_conflicting_columns(
        make_corpus(
            spark, contaminated_rows + [(9, text) for text in edge_case_texts()]
        )
    )
    result_df = find_contamination(
        docs_df, with_conflicting_columns(benchmark_df)
    ).select("doc_id", "item_ids", "similarity")
    assert_rows(
        result_df,
        [(doc_id, [2, 7, None], 1.0) for doc_id, _ in contaminated_rows]
        + [(9, [], 0.0)] * len(edge_case_texts()),
    )
    assert collect_rows(decontaminate(docs_df, benchmark_df)) == collect_rows(
        docs_df.filter("doc_id = 9")
    )
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert decontaminate(docs_df.limit(0), benchmark_df).isEmpty()
