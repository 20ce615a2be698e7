"""Name matching with a similarity model trained on labelled examples.

Edit distance and phonetic matching both miss names with reordered, abbreviated or omitted words, or with several
small errors at once. Equi-joins generate a broad candidate set that includes different people with similar names;
a logistic regression then scores each pair on its similarity features.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import column, evaluate_once
from sparkprep.functions.text import name_words
from sparkprep.operators.matching import fuzzy_match
from sparkprep.operators.sets import union_by_name
from sparkprep.operators.skew import skew_safe_join
from sparkprep.sinks.tables import write_table
from sparkprep.sources.inline import literal_table
from sparkprep.workspace import materialize

# Portuguese name particles, which are often omitted and do not affect identity.
PARTICLES = ("DA", "DAS", "DE", "DO", "DOS")

_INTERCEPT = "intercept"
_WORD_COLUMNS = ("_left_words", "_right_words")


class InsufficientExamplesError(ValueError):
    """Raised when the training examples do not include both classes."""


@dataclass(frozen=True)
class NameModel:
    """Logistic regression coefficients for the similarity features, small enough to easily save, inspect and apply."""

    weights: Mapping[str, float]
    intercept: float

    def score(self, pairs: DataFrame, left: str, right: str) -> DataFrame:
        """Add `score`, the probability that both names refer to the same person, rounded to four decimals."""
        features = _similarity_features()
        logit = sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        probability = evaluate_once(F.round(1 / (1 + F.exp(-logit)), 4))
        return (
            _with_word_columns(pairs, left, right)
            .withColumn("score", probability)
            .drop(*_WORD_COLUMNS)
        )

    def save(self, spark: SparkSession, table: str) -> None:
        weights_df = literal_table(
            spark,
            [*self.weights.items(), (_INTERCEPT, self.intercept)],
            "term string, weight double",
        )
        write_table(
            weights_df.coalesce(1),
            table,
            comment="The learned weights of the name similarities.",
        )

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> NameModel:
        weights = dict(sorted(spark.table(table).collect()))
        intercept = weights.pop(_INTERCEPT)
        return cls(weights, intercept)


# Fallback when training data is unavailable: every input word must closely match a word in the other name.
CONSERVATIVE_MODEL = NameModel({"worst_word": 20.0}, -14.0)


def fit_name_model(
    examples: DataFrame, left: str, right: str, label_col: str
) -> NameModel:
    """Fit a model on (input name, full name) pairs. The boolean `label_col` is true if both are the same person."""
    features = _similarity_features()
    training = _with_word_columns(examples, left, right).select(
        F.array(*features.values()).alias("features"),
        column(label_col).cast("double").alias("label"),
    )
    training = materialize(training, "examples")
    if training.select("label").distinct().count() < 2:
        raise InsufficientExamplesError(
            "learning needs examples both of the same and of different people"
        )
    estimator = LogisticRegression(regParam=0.0001, tol=1e-4, maxIter=40)
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))
    return NameModel(
        dict(zip(features, model.coefficients.toArray().tolist())), model.intercept
    )


def generate_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    max_distance: int = 3,
) -> DataFrame:
    """Return the distinct candidate name pairs to score.

    Accents, punctuation, initials and particles are ignored. A pair qualifies if the names are within `max_distance`
    edits, or if they share at least two words, in any order, and at most one left word is missing from the right name.
    """

    def normalize_names(df: DataFrame, col: str, side: str) -> DataFrame:
        names = df.select(
            column(col),
            F.filter(_words_without_particles(col), lambda word: F.length(word) > 1),
        )
        tokenized = materialize(names.toDF(side, "words"), "words").filter(
            "size(words) > 0"
        )
        return tokenized.withColumn(f"{side}_plain", F.array_join("words", " "))

    def add_join_keys(names: DataFrame, side: str, words: Column) -> DataFrame:
        def build_word_pairs(word: Column) -> Column:
            return F.transform(
                F.filter(words, lambda other: word < other),
                lambda other: F.concat_ws(" ", word, other),
            )

        pair = F.explode(F.flatten(F.transform(words, build_word_pairs))).alias("pair")
        return names.select(side, F.col("words").alias(f"{side}_words"), pair)

    left_names = normalize_names(left, left_on, "left")
    right_names = normalize_names(right, right_on, "right")
    # At most one left word can be missing, so any three left words include a shared pair.
    words = F.array_distinct("words")
    word_matches = skew_safe_join(
        add_join_keys(left_names, "left", F.slice(words, 1, 3)),
        add_join_keys(right_names, "right", words),
        ["pair"],
    )
    candidates = [
        fuzzy_match(
            left_names.drop("words"),
            right_names.drop("words"),
            "left_plain",
            "right_plain",
            max_distance,
        ),
        word_matches.filter(F.size(F.array_except("left_words", "right_words")) <= 1),
    ]
    return union_by_name(
        (pairs.select("left", "right") for pairs in candidates), distinct=True
    ).toDF(left_on, right_on)


def _words_without_particles(col: str) -> Column:
    return F.filter(name_words(col), lambda word: ~word.isin(*PARTICLES))


def _with_word_columns(pairs: DataFrame, left: str, right: str) -> DataFrame:
    for name, col in zip(_WORD_COLUMNS, (left, right)):
        pairs = pairs.withColumn(name, evaluate_once(_words_without_particles(col)))
    return pairs


def _similarity_features() -> dict[str, Column]:
    """Build the similarity features for the two word arrays, each ranging from 0 to 1."""
    a, b = map(F.col, _WORD_COLUMNS)

    def edit_similarity(x: Column, y: Column) -> Column:
        return 1 - F.try_divide(
            F.levenshtein(x, y), F.greatest(F.length(x), F.length(y))
        )

    def word_similarity(input_word: Column, full_word: Column) -> Column:
        return F.when(F.startswith(full_word, input_word), 1.0).otherwise(
            edit_similarity(input_word, full_word)
        )

    def overlap_coefficient(x: Column, y: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(x, y)), F.least(F.size(x), F.size(y))
        )

    left_scores = F.transform(
        a, lambda x: F.array_max(F.transform(b, lambda y: word_similarity(x, y)))
    )
    right_scores = F.transform(
        b, lambda y: F.array_max(F.transform(a, lambda x: word_similarity(x, y)))
    )
    concatenated = [F.array_join(words, "") for words in (a, b)]
    features = {
        "spelling": edit_similarity(*concatenated),
        "spelling_in_any_order": edit_similarity(
            *(F.array_join(F.sort_array(words), " ") for words in (a, b))
        ),
        "few_edits": F.greatest(1 - F.levenshtein(*concatenated) / 5, F.lit(0.0)),
        "worst_word": F.array_min(left_scores),
        "every_word_fits": F.floor(F.array_min(left_scores)).cast("double"),
        "first_word": F.get(right_scores, 0),
        "last_word": F.try_element_at(right_scores, F.lit(-1)),
        "least_covered_word": F.array_min(right_scores),
        "shared_words": overlap_coefficient(a, b),
        "shared_sounds": overlap_coefficient(
            *(F.transform(words, lambda word: F.soundex(word)) for words in (a, b))
        ),
        "words_given": F.try_divide(
            F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
        ),
    }
    return {name: F.coalesce(feature, F.lit(0.0)) for name, feature in features.items()}
