"""Tests that the shuffle join fallback gives the same results for findings too large to broadcast."""

import random

import pytest

from panelkit.llm import frames
from panelkit.llm.decontamination import mark_contaminated
from panelkit.llm.line_dedup import remove_similar_lines
from panelkit.llm.near_dedup import mark_near_duplicates
from panelkit.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    collect_and_check_rows,
    replace_random_words,
    make_docs_df,
    random_prose,
)


def quoting_the_first(docs):
    return mark_contaminated(
        docs, docs.filter("doc_id = 0").selectExpr("doc_id AS item_id", "text")
    )


@pytest.mark.parametrize(
    "operator, finding, expected",
    [
        (remove_similar_lines, "n_removed_lines", {20, 21, 22}),
        (remove_repeats, "n_removed_chars", {20, 21, 22}),
        (mark_near_duplicates, "is_duplicate", {20, 21, 22}),
        (quoting_the_first, "contaminated", {0, 20, 21}),
    ],
)
def test_detects_duplicates_with_broadcast_disabled(
    spark, setting, monkeypatch, operator, finding, expected
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    rng = random.Random(21)
    texts = [random_prose(rng, 8) for _ in range(20)]
    docs = list(
        enumerate(
            [
                *texts,
                texts[0],
                replace_random_words(rng, texts[0], 1),
                replace_random_words(rng, texts[5], 2),
            ]
        )
    )
    rows = collect_and_check_rows(operator(make_docs_df(spark, docs)), docs, [finding])
    assert {row.doc_id for row in rows if row[finding]} == expected
