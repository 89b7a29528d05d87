"""Tests for the CRF and quality metrics against reference implementations and held-out labels."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from panelkit.llm.crf import LinearChainCRF, fit_crf
from panelkit.llm.quality import COUNT_COLUMNS, fit_line_model, evaluate_quality
from panelkit.llm.queries import read_corpus_table
from panelkit.llm.words import lengths_to_bounds
from panelkit.session import create_local_dataframe
from tests.llm.corpus import collect_and_check_rows, make_docs_df, make_edge_case_docs


def test_crf_decoding_and_expectations_match_brute_force():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=(3, 2)), 2 * rng.normal(size=(2, 2)))
    bounds = lengths_to_bounds([5, 0, 1, 7, 2])
    features = rng.normal(size=(bounds[-1], 3))
    scores = features @ model.emissions
    best_labels = []
    marginals = np.zeros((bounds[-1], 2))
    transitions = np.zeros((2, 2))
    for start, end in pairwise(bounds):
        weights = {
            path: np.exp(
                sum(scores[start + i, label] for i, label in enumerate(path))
                + sum(model.transitions[label_pair] for label_pair in pairwise(path))
            )
            for path in product([0, 1], repeat=end - start)
        }
        best_labels += max(weights, key=weights.get)
        for path, weight in weights.items():
            marginals[range(start, end), list(path)] += weight / sum(weights.values())
            for label_pair in pairwise(path):
                transitions[label_pair] += weight / sum(weights.values())
    assert model.decode(features, bounds).tolist() == best_labels
    for actual, expected in zip(
        model.expectations(features, bounds), (marginals, transitions)
    ):
        np.testing.assert_allclose(actual, expected)


def test_fitted_crf_outperforms_per_line_baseline():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(8000) < 0.05) % 2
    bounds = lengths_to_bounds([20] * 200)
    features = np.column_stack([np.ones(8000), labels + rng.normal(0, 0.8, 8000)])
    model = fit_crf(features[:4000], labels[:4000], bounds)
    crf_accuracy = (model.decode(features[4000:], bounds) == labels[4000:]).mean()
    assert crf_accuracy > ((features[4000:, 1] > 0.5) == labels[4000:]).mean() + 0.1


def compute_expected_counts(text):
    def tokenize(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = tokenize(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in text.split("\n") if tokenize(line)]
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    train_labels_df = read_corpus_table(spark, sample_dir, "labels").filter(
        "doc_id % 2 = 0"
    )
    return fit_line_model(read_corpus_table(spark, sample_dir), train_labels_df)


def test_quality_metrics_match_python_reference(spark, sample_dir, model):
    docs = [
        tuple(row[:2]) for row in read_corpus_table(spark, sample_dir).collect()
    ] + make_edge_case_docs()
    docs += [(-1, "a a a a"), (-2, "a b\n\na b\n \na b \na b")]
    for row in collect_and_check_rows(
        evaluate_quality(make_docs_df(spark, docs), model), docs, ["kept"]
    ):
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_expected_counts(
            row.text or ""
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.content_share >= 0.5)


def test_held_out_predictions_match_labels(spark, sample_dir, model):
    held_out_df = read_corpus_table(spark, sample_dir, "labels").filter(
        "doc_id % 2 = 1"
    )
    predictions_df = evaluate_quality(read_corpus_table(spark, sample_dir), model).join(
        held_out_df, "doc_id"
    )
    rows = predictions_df.filter("NOT base_failed").collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) >= 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) <= 0.05


def test_classifies_all_lines_as_content_without_valid_labels(spark):
    labels_df = create_local_dataframe(
        spark, [(9004, None), (None, 0)], "doc_id long, quality int"
    )
    untrained_model = fit_line_model(
        make_docs_df(spark, make_edge_case_docs()), labels_df
    )
    rows = evaluate_quality(
        make_docs_df(spark, make_edge_case_docs()), untrained_model
    ).collect()
    assert all(all(row.is_content) and row.kept != row.base_failed for row in rows)
    assert evaluate_quality(make_docs_df(spark, []), untrained_model).isEmpty()
