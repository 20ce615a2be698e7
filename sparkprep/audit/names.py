"""Fuzzy name matching for lookups that exact matching misses because of spelling differences."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.audit.conform import filter_senior_staff
from sparkprep.functions.ids import normalize_id
from sparkprep.functions.text import full_match, sound_key
from sparkprep.operators.aggregate import count_records
from sparkprep.operators.joins import join_semi
from sparkprep.operators.learned_matching import (
    CONSERVATIVE_MODEL,
    NameModel,
    InsufficientExamplesError,
    generate_candidate_pairs,
    fit_name_model,
)
from sparkprep.operators.matching import (
    fuzzy_match,
    cluster_similar_texts,
    phonetic_match,
)
from sparkprep.operators.skew import skew_safe_join
from sparkprep.workspace import materialize

logger = logging.getLogger(__name__)

NAME_PAIR_COLUMNS = ("subject_name", "full_name")
MAX_EDIT_DISTANCE = 2


def count_lookups_by_name(log: DataFrame) -> DataFrame:
    """Count `lookups` per uppercased, non-empty `subject_name`."""
    names = log.filter("subject_name != ''").select(
        F.upper("subject_name").alias("subject_name")
    )
    return count_records(names, ["subject_name"], "lookups")


def get_senior_names(roster: DataFrame) -> DataFrame:
    """Return the distinct uppercased, non-empty `full_name` values of senior staff, including terminated staff."""
    return (
        filter_senior_staff(roster)
        .filter("full_name != ''")
        .select(F.upper("full_name").alias("full_name"))
        .distinct()
    )


def match_names_by_edit_distance(
    log: DataFrame, roster: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Match subject names to senior staff names within an edit distance of `max_distance`."""
    name_counts = materialize(count_lookups_by_name(log), "names")
    pairs = fuzzy_match(
        name_counts, get_senior_names(roster), *NAME_PAIR_COLUMNS, max_distance
    )
    return pairs.select(*NAME_PAIR_COLUMNS, "distance", "lookups")


def match_names_phonetically(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Match subject names to senior staff names by phonetic key."""
    pairs = phonetic_match(
        count_lookups_by_name(log), get_senior_names(roster), *NAME_PAIR_COLUMNS
    )
    return pairs.select(*NAME_PAIR_COLUMNS, "sound_key", "lookups")


def cluster_name_spellings(log: DataFrame) -> DataFrame:
    """Assign each subject name `spelling` to a cluster of names connected by single edits."""
    spellings = count_lookups_by_name(log).withColumnRenamed("subject_name", "spelling")
    return cluster_similar_texts(spellings, "spelling").select(
        "spelling", "group_name", "group_size", "lookups"
    )


def match_names_by_model(
    log: DataFrame, roster: DataFrame, model_table: str, min_score: float = 0.5
) -> DataFrame:
    """Match subject names to senior staff names with a model score of at least `min_score`.

    Loads the model from `model_table`. If none exists, one is trained on `label_candidate_pairs` and saved there.
    `beyond_rules` flags pairs missed by both `match_names_by_edit_distance` and `match_names_phonetically`.
    """
    spark = log.sparkSession
    name_counts = materialize(count_lookups_by_name(log), "names")
    candidates = materialize(
        generate_candidate_pairs(
            name_counts, get_senior_names(roster), *NAME_PAIR_COLUMNS
        ),
        "candidates",
    )
    try:
        if not spark.catalog.tableExists(model_table):
            fit_name_model(
                label_candidate_pairs(candidates, log, roster),
                *NAME_PAIR_COLUMNS,
                "same",
            ).save(spark, model_table)
        model = NameModel.load(spark, model_table)
    except InsufficientExamplesError as exc:
        logger.warning("matching names by a fixed rule: %s", exc)
        model = CONSERVATIVE_MODEL
    matches = model.score(candidates, *NAME_PAIR_COLUMNS).filter(
        F.col("score") >= min_score
    )
    missed_by_rules = (F.levenshtein(*NAME_PAIR_COLUMNS) > MAX_EDIT_DISTANCE) & (
        sound_key("subject_name") != sound_key("full_name")
    )
    return matches.join(name_counts, "subject_name").select(
        *NAME_PAIR_COLUMNS, "score", missed_by_rules.alias("beyond_rules"), "lookups"
    )


def label_candidate_pairs(
    candidates: DataFrame, log: DataFrame, roster: DataFrame
) -> DataFrame:
    """Label training pairs automatically using the tax id that most lookups include.

    `same` is true if the two names ever share a tax id, and false if both have ids but never share one.
    Dissimilar names are not candidates even if they share an id, which keeps incorrect ids from adding label noise.
    """
    subject_tax_ids = materialize(
        _get_name_tax_id_pairs(log, "subject_name", "subject_id"), "spellings"
    )
    senior_tax_ids = _get_name_tax_id_pairs(
        filter_senior_staff(roster), "full_name", "tax_id"
    )
    positive_pairs = (
        skew_safe_join(subject_tax_ids, senior_tax_ids, ["tax_id"])
        .select(*NAME_PAIR_COLUMNS, F.lit(True).alias("same"))
        .distinct()
    )
    for name_col, name_id_pairs in zip(
        NAME_PAIR_COLUMNS, (subject_tax_ids, senior_tax_ids)
    ):
        candidates = join_semi(candidates, name_id_pairs, name_col, name_col)
    return candidates.join(positive_pairs, list(NAME_PAIR_COLUMNS), "left").fillna(
        False, "same"
    )


def _get_name_tax_id_pairs(df: DataFrame, name_col: str, tax_id_col: str) -> DataFrame:
    name_id_pairs = df.select(
        F.upper(name_col).alias(name_col), normalize_id(tax_id_col).alias("tax_id")
    )
    return name_id_pairs.filter(
        (F.col(name_col) != "") & full_match("tax_id", "[0-9]+")
    ).distinct()
