"""Language identification tests using synthetic languages. Languages in the same family differ by one syllable."""

import random

import pytest
from pyspark.sql import functions as F

from sparkprep.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from sparkprep.sources.inline import literal_table
from tests.llm.samples import (
    make_corpus,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, collect_values

NORTH = "sk ør en da vi ke ho".split()
SOUTH = "ção la mi os que te ri".split()
SYLLABLES = {
    "da": [*NORTH, "æg"],
    "nb": [*NORTH, "kj"],
    "sv": [*NORTH, "äck"],
    "es": [*SOUTH, "ñu"],
    "pt-BR": [*SOUTH, "nh"],
    "unheard": "жи ло мы ту".split(),
}
LABELLED_SCHEMA = "text string, lang string"


def texts(seed, texts_per_language):
    rng = random.Random(seed)
    return [
        (random_text(rng, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(texts_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xx"), ("123", "xx"), ("unlabelled words", None)]
    return train_language_model(
        with_conflicting_columns(
            literal_table(spark, texts(1, 30) + invalid_rows, LABELLED_SCHEMA)
        )
    )


def test_distinguishes_languages_within_same_family(table, model):
    assert model.families.names == ["germanic", "romance", "unlisted"]
    assert [len(classifier.machines) for classifier in model.languages] == [3, 1, 0]
    predictions = identify_language(
        table(texts(2, 50), LABELLED_SCHEMA), model
    ).collect()
    assert sum(row.lang == row.lang_pred for row in predictions) >= 0.99 * len(
        predictions
    )
    assert all(0.3 < row.score <= 1 for row in predictions)


def test_prediction_uses_entire_text(spark, model):
    rng = random.Random(3)
    text = (
        random_text(rng, 20_000, SYLLABLES["es"])
        + " "
        + random_text(rng, 200_000, SYLLABLES["sv"])
    )
    assert collect_values(
        identify_language(make_corpus(spark, [(1, text)]), model), "lang_pred"
    ) == ["sv"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        make_corpus(spark, [(None, text) for text in edge_case_texts(10) * 2])
    )
    predictions = identify_language(docs_df, model).collect()
    assert len(predictions) == docs_df.count()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES
            if has_letter
            else (row.lang_pred, row.score, row.family) == ("und", 0, None)
        )
    assert identify_language(docs_df.limit(0), model).isEmpty()


def test_capped_training_sample_is_independent_of_duplicates_and_partitioning(table):
    rows = [row for row in texts(4, 40) if row[1] in ("da", "nb")]
    input_dfs = table(rows, LABELLED_SCHEMA), table(
        rows[::-1] + rows[:1] * 500, LABELLED_SCHEMA
    ).repartition(3)
    first_weights, second_weights = (
        train_language_model(docs_df, max_examples=10).languages[0].machines[0]
        for docs_df in input_dfs
    )
    assert (first_weights == second_weights).all()
    assert (
        first_weights != train_language_model(input_dfs[0]).languages[0].machines[0]
    ).any()


def test_handles_empty_and_single_language_training_data(spark, table):
    docs_df = make_corpus(spark, [(1, "words")])
    for rows, expected in (([], ("und", 0.0)), ([("other", "en")], ("en", 1.0))):
        predictions_df = identify_language(
            docs_df, train_language_model(table(rows, LABELLED_SCHEMA))
        )
        assert_rows(predictions_df.select("lang_pred", "score"), [expected])


def test_breaks_ties_alphabetically(spark, table):
    trained_model = train_language_model(
        table([("aaa", "sv"), ("bbb", "da")], LABELLED_SCHEMA)
    )
    assert_rows(
        identify_language(make_corpus(spark, [(1, "q")]), trained_model).select(
            "lang_pred", "score"
        ),
        [("da", 0.5)],
    )


def test_filter_returns_matching_rows_unchanged(table, model):
    docs_df = with_conflicting_columns(
        table([*texts(5, 2), (None, "da"), ("ωωω", "da")], LABELLED_SCHEMA)
    )
    expected_df = docs_df.filter(F.length("text") > 9)
    assert collect_rows(filter_by_language(docs_df, model)) == collect_rows(expected_df)
    assert collect_rows(filter_by_language(docs_df, model, ["es"])) == collect_rows(
        expected_df.filter("lang = 'es'")
    )
