"""Tests for detecting verbatim and templated benchmark contamination, using synthetic questions."""

import random

from panelkit.llm.decontamination import mark_contaminated
from panelkit.session import create_local_dataframe
from tests.llm.corpus import (
    collect_and_check_rows,
    make_docs_df,
    make_edge_case_docs,
    random_prose,
    random_words,
)

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to meet {b} at the market, and then {c} and {d} ride {y} {unit} together."
    " How far has {a} gone when {who} gets home?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    a="Ann", b="Bob", c="Ann", d="Bob", x=3, y=12, unit="miles", who="she"
)
ESSAY = " ".join(random_words(random.Random(8), 60))
SHORT = "Which river runs through old towns?"
BENCHMARK = [
    (1, BENCHMARK_QUESTION),
    (1, BENCHMARK_QUESTION),
    (2, ESSAY),
    (None, SHORT),
    (4, None),
    (5, ""),
    (6, "the market"),
]


def make_question_variant(a, b, c, d):
    return QUESTION_TEMPLATE.format(
        a=a, b=b, c=c, d=d, x="1,250.5", y="seven", unit="km", who="he"
    )


def items(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def test_flags_only_verbatim_copies_and_consistent_template_variants(spark):
    rng = random.Random(9)
    essay_words = ESSAY.split()
    two_variants = make_question_variant(
        "Tom", "Eve", "Tom", "Eve"
    ) + make_question_variant("Eve", "Max", "Eve", "Max")
    cases = {
        BENCHMARK_QUESTION: (1, 1, "verbatim"),
        BENCHMARK_QUESTION.upper().replace(" ", " “\n"): (1, 1, "verbatim"),
        make_question_variant("Jean Émile", "Zoë", "Jean Émile", "Zoë"): (
            1,
            1,
            "template",
        ),
        two_variants: (1, 1, "template"),
        make_question_variant("Tom", "Eve", "Max", "Eve"): (0, None, None),
        make_question_variant("Tom", "Tom", "Tom", "Tom"): (0, None, None),
        " ".join(essay_words[20:33]): (1, 2, "verbatim"),
        " ".join(essay_words[20:32]): (0, None, None),
        " ".join([*essay_words[:30], "extra", *essay_words[31:]]): (1, 2, "verbatim"),
        f"{ESSAY} {BENCHMARK_QUESTION}": (2, 2, "verbatim"),
        SHORT: (1, None, "verbatim"),
        "Ann walks 3 miles to the market.": (0, None, None),
    }
    docs = [
        (i, f"{random_prose(rng)} so {text} and {random_prose(rng)}")
        for i, text in enumerate(cases)
    ]
    expected = dict(enumerate(cases.values()))
    docs += [docs[0], *make_edge_case_docs()]
    result_df = mark_contaminated(make_docs_df(spark, docs), items(spark, BENCHMARK))
    for row in collect_and_check_rows(result_df, docs, ["contaminated"]):
        assert (row.n_items, row.item_id, row.match) == expected.get(
            row.doc_id, (0, None, None)
        )
        assert row.contaminated == (row.n_items > 0)
        assert row.coverage == 1 or row.doc_id not in (0, 1, 2)


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    [row] = mark_contaminated(
        make_docs_df(spark, [(1, BENCHMARK_QUESTION)]), items(spark, [])
    ).collect()
    assert not row.contaminated
    assert mark_contaminated(make_docs_df(spark, []), items(spark, BENCHMARK)).isEmpty()
