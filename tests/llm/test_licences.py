"""Tests for the licence classifier on held-out examples, unseen wording and the sample corpus."""

import random

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm.fitting import sigmoid
from panelkit.llm.licence_model import CLASSES, make_examples
from panelkit.llm.licences import fit_licence_model, scan_licences
from panelkit.llm.queries import read_corpus_table
from tests.llm.corpus import (
    collect_and_check_rows,
    make_docs_df,
    make_edge_case_docs,
    random_prose,
)

# Synthetic notices and sentences that do not appear in the training data.
UNSEEN_LICENCE_CASES = {
    "This project is provided under the MIT license, see the file for details.": [
        "mit"
    ],
    "Our photos are shared under CC BY-SA 3.0.": ["cc-by-sa"],
    "You may copy it under the GNU Lesser General\nPublic License, version 2.1.": [
        "lgpl"
    ],
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "All rights reserved. Code offered under the “Apache License”, v2.": [
        "apache",
        "proprietary",
    ],
    "Licensed under the Frobnitz Community License.": ["unknown"],
    "He lost his driving license under odd circumstances.": ["none"],
    "The public has a general right to see this work.": ["none"],
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_licence_model(read_corpus_table(spark, sample_dir))


def test_held_out_probabilities_are_accurate_and_calibrated(model):
    rng = random.Random(10)
    examples = make_examples([random_prose(rng, 1) for _ in range(200)], 3000, seed=1)
    features = model.features(pa.array([text for text, _ in examples]))
    probabilities = sigmoid(model.log_odds(len(examples), *features))
    labels = np.array(
        [[name in classes for name in CLASSES] for _, classes in examples]
    )
    assert ((probabilities >= 0.5) == labels).all(axis=1).mean() > 0.95
    np.testing.assert_allclose(
        probabilities.mean(axis=0), labels.mean(axis=0), atol=0.01
    )


def test_classifies_unseen_wording_and_edge_cases(spark, model):
    rng = random.Random(11)
    docs = [
        (i, f"{random_prose(rng, 2)}\n{text}\n\n{random_prose(rng)}")
        for i, text in enumerate(UNSEEN_LICENCE_CASES)
    ]
    expected = dict(enumerate(UNSEEN_LICENCE_CASES.values()))
    for row in collect_and_check_rows(
        scan_licences(make_docs_df(spark, docs + make_edge_case_docs()), model),
        docs + make_edge_case_docs(),
    ):
        assert (row.licence_families or [row.licence]) == expected.get(
            row.doc_id, ["none"]
        )
        assert all(finding.paragraph == 2 for finding in row.licence_findings)


def test_sample_corpus_predictions_match_substring_search(spark, sample_dir, model):
    notices = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General Public License",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    rows = scan_licences(read_corpus_table(spark, sample_dir), model).collect()
    for row in rows:
        expected = [family for family, notice in notices.items() if notice in row.text]
        assert row.licence_families == expected and row.licence in (
            expected or ["none"]
        )
    assert any(row.licence_families for row in rows)


def test_empty_corpus_fits_usable_model_and_returns_no_rows(spark):
    model = fit_licence_model(make_docs_df(spark, []), max_examples=1500)
    assert scan_licences(make_docs_df(spark, []), model).isEmpty()
    [row] = scan_licences(
        make_docs_df(spark, [(1, "License: MIT License")]), model
    ).collect()
    assert row.licence == "mit"
