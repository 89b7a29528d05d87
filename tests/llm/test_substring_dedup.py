"""Tests for deduplicating lines, paragraphs and passages."""

import random
import re

import pytest

from panelkit.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    collect_and_check_rows,
    make_docs_df,
    make_edge_case_docs,
    random_prose,
    random_words,
)


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


@pytest.mark.parametrize("unit, separator", [("line", "\n"), ("paragraph", "\n\n")])
def test_keeps_only_first_occurrence_of_each_line_or_paragraph(spark, unit, separator):
    rng = random.Random(3)
    pool = [
        random_prose(rng, 1 if unit == "line" else 2, rng.randint(1, 9))
        for _ in range(60)
    ]
    formatters = [str, str.upper, lambda text: text.replace(" ", ",  ").rstrip(".")]
    docs = [
        (
            doc_id,
            separator.join(rng.choice(formatters)(rng.choice(pool)) for _ in range(4)),
        )
        for doc_id in range(40)
    ]
    seen, expected = set(), {}
    for doc_id, text in docs:
        unique_parts = []
        for part in text.split(separator):
            dedup_key = tuple(re.findall(r"\w+", part.lower()))
            unique_parts += [part] * (dedup_key not in seen)
            seen.add(dedup_key)
        expected[doc_id] = separator.join(unique_parts)
    rows = remove_repeats(
        make_docs_df(spark, docs[::-1]), unit, min_words=1, passage_words=None
    ).collect()
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(
        remove_spans(docs[row.doc_id][1], row.removed_spans) == row.text for row in rows
    )


def test_removes_duplicate_inline_passage_from_all_but_first_document(spark):
    rng = random.Random(4)
    passages = [random_words(rng, n) for n in [50] * 20 + [51, 80, 300, 35]]
    docs = {
        3 * passage_index
        + copy_index: " ".join(
            random_words(rng, rng.randint(1, 70)) + passage + random_words(rng, 9)
        )
        for passage_index, passage in enumerate(passages)
        for copy_index in range(3)
    }
    all_docs = [*docs.items(), *make_edge_case_docs()]
    rows = collect_and_check_rows(
        remove_repeats(make_docs_df(spark, all_docs)), all_docs
    )
    for row in rows:
        passage = passages[row.doc_id // 3] if row.doc_id in docs else []
        if len(passage) < 50 or row.doc_id % 3 == 0:
            assert (row.doc_id, row.text) in all_docs and row.n_removed_chars == 0
        else:
            [(start, end)] = row.removed_spans
            removed_text = docs[row.doc_id][start:end]
            assert removed_text.strip() in " ".join(passage)
            assert len(removed_text.split()) >= max(36, len(passage) - 28)
            assert row.text == remove_spans(docs[row.doc_id], row.removed_spans)
            assert row.n_removed_chars == len(removed_text)


def test_duplicate_docs_with_short_lines_are_emptied_and_null_ids_rank_last(spark):
    text = random_prose(random.Random(5), 8, 5)
    rows = remove_repeats(
        make_docs_df(spark, [(None, text), (7, text), (3, text)])
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {3: text, 7: "", None: ""}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_docs_df(spark, [])).isEmpty()
