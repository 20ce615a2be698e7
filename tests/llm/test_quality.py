"""All spam, insults and sites in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sparkprep.functions.columns import named
from sparkprep.llm import quality
from sparkprep.llm.classifier import TextClassifier, extract_features, train_classifiers
from sparkprep.llm.quality import score_quality, parse_url_levels
from tests.llm.samples import (
    make_corpus,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_values

PAGES = "doc_id bigint, text string, url string"
LABELS = "doc_id bigint, good int, rude boolean"
HOSTS = [("fine", 0.8), ("spam", 0.2)]


@pytest.fixture(scope="module")
def by_one_word():
    """A classifier that scores `good` near 1, `bad` near 0 and any other text 0.5."""
    style_features, _ = extract_features(pa.array([""]))
    return {
        "good": TextClassifier(
            pa.array(["good", "bad"]),
            np.append(style_features[0] * 0, [9.0, -9.0]),
            0.0,
            0.5,
        )
    }


def test_learns_style_and_marker_words_from_bounded_sample(spark, table):
    rng, rows, labels = random.Random(1), [], []
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 40,
    ]
    for doc_id in range(900):
        is_good, is_rude, text = (
            doc_id % 4 > 0,
            rng.random() < 0.2,
            random_text(rng, rng.randint(30, 200)),
        )
        insult = rng.choice([" Nitwit!", " clod", " dunce,"]) * is_rude
        rows.append(
            (doc_id, (text if is_good else rng.choice(corruptions)(text)) + insult)
        )
        labels.append((doc_id, int(is_good), is_rude))
    docs = make_corpus(spark, rows)
    classifiers = train_classifiers(
        docs, table(labels[:600], LABELS), ["good", "rude"], max_examples=400
    )
    assert {"nitwit", "clod", "dunce"} <= set(classifiers["rude"].markers.to_pylist())
    held_out = score_quality(docs.filter("doc_id >= 600"), classifiers, {}).collect()
    assert (
        sum(
            (row.doc_id, row.good_score > 0.5, row.rude_score > 0.5) in labels
            for row in held_out
        )
        >= 294
    )


def test_neutral_text_follows_site_prior_weighted_by_site_size(
    table, by_one_word, any_size
):
    good_rates = {
        f"{host}{i}.example/{path}/": rate
        for host, rate in HOSTS
        for i in range(12)
        for path in "abcd"
    }
    for host in ("mixed", "mixed1", "mixed2", "mixed3"):
        good_rates |= {f"{host}.example/blog/": 0.9, f"{host}.example/ads/": 0.1}
    pages = [
        (0, "good" if i < 30 * rate else "bad", site)
        for site, rate in good_rates.items()
        for i in range(30)
    ]
    pages += [(0, "bad", "tiny.example/a/"), (9, "good", "spam1.example/a/")]
    probes = [
        "fine0/a",
        "spam0/a",
        "mixed/blog",
        "mixed/ads",
        "tiny/a",
        "new/a",
        "spam0/new",
    ]
    pages += [
        (i, "neutral", f"WWW.{probe.replace('/', '.example/')}/page")
        for i, probe in enumerate(probes, 1)
    ]
    docs = table(
        [(doc_id, text, f"https://{site}") for doc_id, text, site in pages], PAGES
    )
    scored = sorted(
        score_quality(docs, by_one_word, parse_url_levels("url"))
        .filter("doc_id > 0")
        .collect()
    )
    fine, spam, blog, ads, tiny, new_host, new_path, confident = (
        row.good_score for row in scored
    )
    assert min(fine, blog) > 0.65 and max(spam, ads, new_path) < 0.35
    assert spam < 0.3 < tiny < new_host == pytest.approx(0.5, abs=0.01)
    assert confident > 0.99


def test_posteriors_match_full_covariance_solution(table, by_one_word, monkeypatch):
    strengths = iter([3.0, 7.0])
    monkeypatch.setattr(quality, "_strength", lambda *_: next(strengths))
    rng = random.Random(2)
    sites = [(rng.choice("aaab"), rng.choice("xxy")) for _ in range(30)] + [("c", "x")]
    rows = [
        (i, rng.choice(["good", "bad", "so-so"]), "http://%s/%s/" % site)
        for i, site in enumerate(sites)
    ]
    scored = sorted(
        score_quality(
            table(rows, PAGES), by_one_word, parse_url_levels("url")
        ).collect()
    )

    probs = np.array([row.good_text for row in scored])
    host_cov = np.array(
        [[(left[0] == right[0]) / 7 for right in sites] for left in sites]
    )
    path_cov = host_cov + [[(left == right) / 3 for right in sites] for left in sites]
    precision = np.linalg.inv(path_cov + np.eye(len(sites)))
    global_mean = precision.sum(axis=0) @ probs / precision.sum()
    weighted_residuals = precision @ (probs - global_mean)
    prior = probs - weighted_residuals / precision.diagonal()
    assert [row.good_host for row in scored] == pytest.approx(
        global_mean + host_cov @ weighted_residuals
    )
    assert [row.good_path for row in scored] == pytest.approx(
        global_mean + path_cov @ weighted_residuals
    )
    assert [row.good_score for row in scored] == pytest.approx(
        probs * prior / (probs * prior + (1 - probs) * (1 - prior))
    )


def test_estimates_prior_strength_from_data(table):
    rng = random.Random(3)
    rates = [rng.betavariate(6, 4) for _ in range(1_500)]
    rows = [
        ([str(site_id)], float(rng.random() < rate))
        for site_id, rate in enumerate(rates)
        for _ in range(20)
    ]
    posteriors = quality.compute_site_posteriors(
        table(rows, "site array<string>, chance double"), 1
    )
    assert posteriors.first().weight - 20 == pytest.approx(6 + 4, rel=0.15)


def test_pools_sites_that_differ_only_by_sampling_noise(table, by_one_word):
    rows = [(0, text, site) for site in "abc" for text in ("good", "bad") * 5]
    priors = collect_values(
        score_quality(table(rows, PAGES), by_one_word, {"host": "url"}), "good_host"
    )
    assert priors == pytest.approx([0.5] * 30)


def test_parse_url_levels(table):
    urls = [
        "HTTP://www.A.example:80/x/y/z?q=/",
        "https://b.example/page",
        "no url",
        None,
    ]
    levels_df = table(zip(urls), "url string").select(*named(parse_url_levels("url")))
    assert_rows(
        levels_df, [("a.example", "x"), ("b.example", ""), (None, None), (None, None)]
    )


def test_handles_edge_case_rows_labels_and_empty_tables(table):
    rows = [
        (i // 2 or None, text, None if i % 3 else "http://a.example/")
        for i, text in enumerate(edge_case_texts() * 2)
    ]
    docs = with_conflicting_columns(table(rows, PAGES))
    label_rows = [
        (2, 1, None),
        (2, 0, None),
        (3, 0, None),
        (None, 1, True),
        (99, 1, True),
    ]
    labels = with_conflicting_columns(table(label_rows, LABELS))
    for train_labels in (labels, labels.limit(0)):
        classifiers = train_classifiers(docs, train_labels, ["good", "rude"])
        assert [classifier.base_rate for classifier in classifiers.values()] == [
            0.5,
            0.5,
        ]
    scores = collect_values(
        score_quality(docs, classifiers, parse_url_levels("url")), "rude_score"
    )
    assert scores == pytest.approx([0] * 10 + [0.5] * 12)
    assert score_quality(docs.limit(0), classifiers, parse_url_levels("url")).isEmpty()
