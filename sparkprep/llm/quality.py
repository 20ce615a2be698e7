"""Document quality scoring with hierarchical empirical Bayes.

A classifier predicts the probability that each document is high quality. Each host's mean probability is shrunk toward
the corpus mean, and each path's toward its host's, with more shrinkage for smaller groups. The prior strength is
estimated from the between-site variance, as in hierarchical credibility (Jewell, 1975). A document's prior is the
leave-one-out estimate for its path, which the classifier's likelihood ratio updates to a posterior.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import ColumnOrName, column, columns, named
from sparkprep.llm.classifier import TextClassifier, extract_features
from sparkprep.llm.texts import with_text_metrics
from sparkprep.operators.aggregate import summarize
from sparkprep.operators.skew import skew_safe_join
from sparkprep.workspace import materialize

# Pseudo-counts, in documents: the minimum prior strength, and an effectively infinite weight for known values.
_MIN_STRENGTH, _CERTAIN = 1.0, 1e18
_MIN_PRIOR = 1e-6


def parse_url_levels(url: ColumnOrName) -> dict[str, Column]:
    """Extract a URL's host (lowercased, without `www.`) and top-level directory. Both are null for a malformed URL."""
    host, path = (
        F.try_parse_url(column(url), F.lit(part)) for part in ("HOST", "PATH")
    )
    return {
        "host": F.regexp_replace(F.lower(host), r"^www\.", ""),
        "path": F.regexp_extract(path, "^/([^/]*)/", 1),
    }


def score_quality(
    docs: DataFrame,
    classifiers: Mapping[str, TextClassifier],
    levels: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Return each row's `doc_id` and, per label, `<label>_text`, one `<label>_<level>` per level, and `<label>_score`.

    These are the text-only probability, the group's shrunken mean probability at each level, and the posterior.
    `levels` lists the nested groups from coarsest to finest, as `parse_url_levels` does; null is a valid group key.
    A null text, or one without words, has probability 0 and is excluded from its site's statistics. Duplicate rows
    are each counted and returned. Other columns are ignored, and empty input gives an empty result.
    """

    def predict_log_odds(texts: pa.StringArray) -> list[pa.Array]:
        features = extract_features(texts)
        return [classifier.log_odds(*features) for classifier in classifiers.values()]

    site_key = F.array(
        *(column(level).cast("string") for level in levels.values())
    ).cast("array<string>")
    log_odds_cols = [f"log_odds_{i}" for i in range(len(classifiers))]
    docs_with_site = docs.select("doc_id", "text", site_key.alias("site"))
    predictions = with_text_metrics(
        docs_with_site,
        ", ".join(f"{name} double" for name in log_odds_cols),
        lambda: predict_log_odds,
    )
    result = predictions = materialize(predictions.drop("text"), "evidence")

    for (label, classifier), log_odds in zip(
        classifiers.items(), map(F.col, log_odds_cols)
    ):
        probability = F.coalesce(_logistic(log_odds), F.lit(0.0))
        doc_weight = log_odds.isNotNull().cast("double")
        site_posteriors = compute_site_posteriors(
            predictions.select("site", _logistic(log_odds).alias("chance")), len(levels)
        )
        # Use a leave-one-out prior to avoid double-counting the document's own evidence.
        prior = (F.col("weight") * F.col("mean") - probability) / (
            F.col("weight") - doc_weight
        )
        posterior = _logistic(
            log_odds - _logit(F.lit(classifier.base_rate)) + _logit(prior)
        )
        scores = {
            "text": probability,
            **{level: F.col("means")[depth] for depth, level in enumerate(levels)},
        }
        scores["score"] = F.coalesce(posterior, F.lit(0.0))
        score_cols = (score.alias(f"{label}_{name}") for name, score in scores.items())
        result = skew_safe_join(result, site_posteriors, ["site"]).select(
            *columns(result.columns), *score_cols
        )
    return result.drop("site", *log_odds_cols)


def compute_site_posteriors(probabilities: DataFrame, depth: int) -> DataFrame:
    """Compute the posterior `mean`, its `weight` and the per-level `means` for each `site` (an array of `depth` keys).

    Sums are aggregated bottom-up. A group of `n` documents has weight `n * strength / (n + strength)` in its parent,
    so one very large path cannot dominate its host. In the top-down pass, each group's prior is its parent's
    posterior with the group's own contribution removed.
    """
    aggregations = {
        "n": F.count("chance").cast("double"),
        "total": F.sum("chance"),
        "spread": F.var_pop("chance"),
    }
    groups = materialize(
        summarize(probabilities, ["site"], aggregations).fillna(0), "sites"
    )
    n, total = F.col("n"), F.col("total")
    within_variance = (
        groups.filter(n > 0)
        .agg(F.try_divide(F.sum(n * F.col("spread")), F.sum(n - 1)))
        .first()[0]
    )

    levels = []
    for level in reversed(range(depth)):
        groups = groups.withColumn("parent", F.slice("site", 1, level))
        strength = _strength(groups.filter(n > 0), within_variance)
        groups = groups.withColumn("share", strength / (n + strength))
        levels.append((groups, strength))
        weighted_sums = {
            name: F.sum(F.col(name) * F.col("share")) for name in ("n", "total")
        }
        groups = materialize(
            summarize(groups, ["parent"], weighted_sums).withColumnRenamed(
                "parent", "site"
            ),
            "sites",
        )

    global_prior = {
        "weight": F.lit(_CERTAIN),
        "mean": F.coalesce(F.try_divide(total, n), F.lit(0.5)),
    }
    posteriors = groups.select(
        "site", *named(global_prior), F.array().cast("array<double>").alias("means")
    )
    for groups, strength in reversed(levels):
        leave_one_out_weight = F.col("weight") - n * F.col("share")
        prior_mean = (
            F.col("weight") * F.col("mean") - total * F.col("share")
        ) / leave_one_out_weight
        prior_weight = (
            leave_one_out_weight * strength / (leave_one_out_weight + strength)
        )
        mean = (prior_weight * prior_mean + total) / (prior_weight + n)
        posterior_cols = {
            "weight": prior_weight + n,
            "mean": mean,
            "means": F.array_append("means", mean),
        }
        children = skew_safe_join(
            groups, posteriors.withColumnRenamed("site", "parent"), ["parent"]
        )
        posteriors = materialize(
            children.select("site", *named(posterior_cols)), "posteriors"
        )
    return posteriors


def _strength(groups: DataFrame, within_variance: float | None) -> float:
    """Estimate the prior strength, in documents, as the ratio of within-group to between-group variance.

    The latter is estimated across sibling groups by the method of moments. Siblings are fully pooled if sampling
    noise alone explains their differences.
    """
    n, total = F.col("n"), F.col("total")
    moments = {
        "excess": F.sum(total * total / n)
        - F.pow(F.sum(total), 2) / F.sum(n)
        - (F.count("*") - 1) * F.lit(within_variance),
        "scale": F.sum(n) - F.sum(n * n) / F.sum(n),
        "siblings": F.count("*"),
    }
    parent_stats = summarize(groups, ["parent"], moments).filter("siblings > 1")
    between_variance = parent_stats.agg(
        F.try_divide(F.sum("excess"), F.sum("scale"))
    ).first()[0]
    return (
        min(max(within_variance / between_variance, _MIN_STRENGTH), _CERTAIN)
        if between_variance and between_variance > 0
        else _CERTAIN
    )


def _logistic(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _logit(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    return F.log(clipped / (1 - clipped))
