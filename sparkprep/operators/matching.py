"""Fuzzy and phonetic name joins that avoid an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import column, columns, evaluate_once
from sparkprep.functions.text import sound_key
from sparkprep.operators.filters import drop_null_rows
from sparkprep.operators.graphs import connected_components
from sparkprep.operators.joins import join_inner, prefix_colliding_columns
from sparkprep.operators.sets import union_by_name
from sparkprep.operators.skew import skew_safe_join
from sparkprep.workspace import materialize

# Buckets with more strings than this are split further before candidates are compared.
BUCKET_TEXTS = 64


def fuzzy_match(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    max_distance: int,
    block_cols: Sequence[str] = (),
) -> DataFrame:
    """Return all row pairs whose strings are within `max_distance` edits, with their Levenshtein `distance`.

    Strings are compared by code point, without normalisation. `block_cols` are blocking columns that must be
    equal on both sides.
    """
    # The literal keeps the struct non-empty when there are no blocking columns.
    block_key = F.struct(F.lit(True), *columns(block_cols))

    def get_distinct_texts(df: DataFrame, col: str) -> DataFrame:
        return (
            drop_null_rows(df, [col, *block_cols])
            .select(column(col).alias("text"), block_key.alias("block"))
            .distinct()
        )

    length_diffs = range(-max_distance, max_distance + 1)
    pairs = _find_pairs_within_distance(
        get_distinct_texts(left, left_on),
        get_distinct_texts(right, right_on),
        max_distance,
        length_diffs,
    )
    pairs = materialize(pairs.toDF("_block", "_left", "_right", "_distance"), "pairs")
    right_matches = join_inner(
        right, pairs, [right_on, block_key], ["_right", "_block"]
    )
    matched = join_inner(left, right_matches, [left_on, block_key], ["_left", "_block"])
    return matched.drop("_block", "_left", "_right").withColumnRenamed(
        "_distance", "distance"
    )


def cluster_similar_texts(
    df: DataFrame, col: str, max_distance: int = 1, max_passes: int = 100
) -> DataFrame:
    """Cluster strings that are transitively connected by matches within `max_distance` edits.

    `df` must have one row per string. Adds `group_name` (the cluster's first string in sort order) and `group_size`.
    """
    input_df = materialize(df, "texts")
    texts = input_df.select(column(col).alias("text"), F.lit(0).alias("block")).dropna()
    edges = _find_pairs_within_distance(
        texts, texts, max_distance, range(max_distance + 1)
    ).filter("distance > 0")
    components = connected_components(edges, "text", "target", max_passes)
    groups = components.groupBy("group").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    assignments = (
        skew_safe_join(components, groups, ["group"])
        .drop("group")
        .withColumnRenamed("node", col)
    )
    return input_df.join(assignments, [col], "left").withColumns(
        {
            "group_name": F.coalesce("group_name", column(col)),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def phonetic_match(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Return all row pairs whose names match phonetically word by word, with their shared `sound_key`."""
    keyed_left = left.withColumn("sound_key", evaluate_once(sound_key(left_on)))
    keyed_right = right.withColumn("sound_key", evaluate_once(sound_key(right_on)))
    return skew_safe_join(
        keyed_left, prefix_colliding_columns(keyed_right, left), ["sound_key"]
    )


def _find_pairs_within_distance(
    texts: DataFrame, targets: DataFrame, max_edits: int, length_diffs: Sequence[int]
) -> DataFrame:
    """Return (`block`, `text`, `target`, `distance`) for pairs within `max_edits` edits.

    Only pairs where the text length minus the target length is in `length_diffs` are considered.

    If a target is split into `max_edits` + 1 segments, any matching text contains one of them unchanged near the
    same position (Li, Deng, Wang and Feng, Pass-Join, 2011), so segments serve as join keys. A common first name
    puts a fixed fraction of all names in one bucket, which would make the join quadratic. Removing the shared
    segment preserves a matching pair's edit distance, so oversized buckets are split again on the remainders
    until they are small enough. No matches are lost, and hash collisions can only add candidates.
    """
    initial_cols = {"rest": F.col("text"), "bucket": F.xxhash64("block")}
    index = targets.withColumns({**initial_cols, "gap": F.lit(0)})
    probes = texts.withColumns(initial_cols).withColumn(
        "gap", F.explode(F.lit(list(length_diffs)))
    )
    candidates = []
    while True:
        index = materialize(_cut(index, max_edits, shifted=False), "segments")
        probes = _cut(probes, max_edits, shifted=True)
        bucket_sizes = (
            index.filter(F.length("rest") > max_edits).groupBy("bucket").count()
        )
        oversized = bucket_sizes.filter(F.col("count") > BUCKET_TEXTS).select("bucket")
        if oversized.isEmpty():
            candidates.append(_join_candidates(probes, index))
            break
        probes = materialize(
            _filter_by_buckets(probes, index.select("bucket").distinct()), "probes"
        )
        candidates.append(
            _join_candidates(
                probes, skew_safe_join(index, oversized, ["bucket"], "left_anti")
            )
        )
        index = _filter_by_buckets(index, oversized)
        probes = _filter_by_buckets(probes, oversized)
    scored = union_by_name(candidates).withColumn(
        "distance", F.levenshtein("text", "target", max_edits)
    )
    return scored.filter("distance >= 0").distinct()


def _cut(df: DataFrame, max_edits: int, shifted: bool) -> DataFrame:
    """Emit one row per segment of `rest`, hashing the segment into `bucket` and removing it from `rest`.

    If `shifted` is true, emit a row for every offset that edits could move the segment to.
    """
    # At least one unchanged segment has no more edits than segments on each side of it, which bounds the shift.
    shifts = f"sequence(greatest(-segment, gap - {max_edits} + segment), least(segment, gap + {max_edits} - segment))"
    return (
        df.selectExpr("*", "length(rest) - gap AS size")
        .filter("size >= 0")
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS segment")
        .selectExpr("*", f"explode({shifts}) AS shift" if shifted else "0 AS shift")
        .selectExpr(
            "*",
            f"int(size * segment div {max_edits + 1}) + shift AS low",
            f"int(size * (segment + 1) div {max_edits + 1}) + shift AS high",
        )
        .filter("low >= 0 AND high <= size + gap")
        .selectExpr(
            "block",
            "text",
            "gap",
            "xxhash64(bucket, size, segment, substr(rest, low + 1, high - low)) AS bucket",
            "left(rest, low) || substr(rest, high + 1) AS rest",
        )
    )


def _filter_by_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
    return skew_safe_join(df, buckets, ["bucket"], "left_semi")


def _join_candidates(probes: DataFrame, index: DataFrame) -> DataFrame:
    entries = index.select(
        "bucket", F.col("block").alias("target_block"), F.col("text").alias("target")
    )
    joined = skew_safe_join(
        probes.select("bucket", "block", "text"), entries, ["bucket"]
    )
    return joined.filter("block = target_block").select("block", "text", "target")
