"""Detect secrets using regexes for known formats and randomness tests for the rest. Uses no Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.llm.documents import with_document_key
from sparkprep.llm.randomness import filter_random_tokens, with_randomness_tests
from sparkprep.operators.skew import skew_safe_join
from sparkprep.workspace import materialize, scratch

# Span kinds in tie-breaking order. A `random` match is only a candidate until it passes the randomness tests.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
    "random": "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}",
}
MIN_ASSIGNED_LENGTH = 8

# Lowercase, uppercase and capitalized runs of letters are treated as plain words rather than encoded data.
_PLAIN_WORD = "^([A-Z]?[a-z]+|[A-Z]+)=*$"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return one row per document with its `doc_id` and secret `spans` (`start`, exclusive `end` and `kind`).

    Offsets are zero-based code point positions. Spans are sorted by start, then by kind in `PATTERNS` order. Matches
    of the same kind are leftmost and non-overlapping. An `assign` span runs from the keyword to the end of a value of
    at least `MIN_ASSIGNED_LENGTH` characters. A `random` span is a token that passes the randomness tests, using
    corpus-wide thresholds, and is not contained in another span.

    Null or empty text has no spans. Rows with the same id and text are deduplicated. Other columns are ignored, and
    empty input produces empty output. Materialized intermediate results contain offsets, never the secrets themselves.
    """
    corpus = with_document_key(docs).select("doc", "text")
    with scratch() as materialize_result:
        matches = materialize(
            _resolve_spans(_validate_matches(_extract_matches(corpus))), "matches"
        )
        random_spans = filter_random_tokens(
            matches.filter("kind = 'random'"), false_discovery_rate
        )
        spans = matches.filter("kind != 'random'").unionByName(random_spans)
        # The collected list is bounded because a document has fewer spans than characters.
        sorted_spans = F.array_sort(
            F.collect_list(F.struct("start", _pattern_priority(), "end", "kind"))
        )
        output_spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
        spans_by_doc = materialize_result(
            spans.groupBy("doc").agg(output_spans.alias("spans"))
        )
    all_docs = skew_safe_join(corpus.select("doc"), spans_by_doc, ["doc"], "left")
    return all_docs.select(
        "doc.doc_id", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def _extract_matches(corpus: DataFrame) -> DataFrame:
    """Return one row per `match`, with its index within its kind (`place`) and the `gap` since the previous match."""

    def pair_with_gap(match: Column, gap: Column) -> Column:
        return F.struct(match.alias("match"), F.length(gap).alias("gap"))

    def match_pattern(kind: str, pattern: str) -> Column:
        def with_gaps(matches: Column) -> Column:
            paired = F.zip_with(
                matches,
                F.slice(F.split("text", pattern), 1, F.size(matches)),
                pair_with_gap,
            )
            return F.struct(
                F.lit(kind).alias("kind"),
                F.when(F.size(matches) > 0, paired).alias("found"),
            )

        return F.transform(
            F.array(F.regexp_extract_all("text", F.lit(pattern), 0)), with_gaps
        )

    by_kind = corpus.select(
        "doc",
        F.inline(F.concat(*(match_pattern(*entry) for entry in PATTERNS.items()))),
    )
    exploded = by_kind.select(
        "doc", "kind", F.posexplode("found").alias("place", "found")
    )
    return exploded.select("doc", "kind", "place", "found.*")


def _validate_matches(matches: DataFrame) -> DataFrame:
    """Replace the matched text with its `length`, a `valid` flag and, for `random` candidates, the test results."""
    kind, match = F.col("kind"), F.col("match")
    token = F.when(
        (kind == "random") & ~match.rlike(_PLAIN_WORD), F.rtrim(match, F.lit("="))
    )
    has_min_length = (
        F.length(F.regexp_extract(match, PATTERNS["assign"], 2)) >= MIN_ASSIGNED_LENGTH
    )
    is_valid = F.when(kind == "assign", has_min_length).otherwise(
        (kind != "random") | F.col("encoding").isNotNull()
    )
    new_columns = {
        "length": F.length(match),
        "valid": is_valid,
        "digest": F.xxhash64("token"),
    }
    return (
        with_randomness_tests(matches.withColumn("token", token))
        .withColumns(new_columns)
        .drop("match", "token")
    )


def _resolve_spans(matches: DataFrame) -> DataFrame:
    """Compute offsets from gaps and lengths, then drop invalid matches and candidates inside a known-format span."""
    running_window = (
        Window.partitionBy("doc", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.col("gap") + F.col("length")).over(running_window)
    spans = (
        matches.repartition("doc")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
    )

    known_end = F.when(F.col("kind") != "random", F.col("end")).otherwise(0)
    max_known_end = F.max(known_end).over(Window.partitionBy("doc").orderBy("start"))
    valid_spans = (
        spans.filter("valid")
        .withColumn("reach", max_known_end)
        .filter("kind != 'random' OR reach < end")
    )
    return valid_spans.select(
        "doc", "kind", "start", "end", "length", "encoding", "p_value", "digest"
    )


def _pattern_priority() -> Column:
    return F.array_position(F.lit(list(PATTERNS)), F.col("kind")).alias("rank")
