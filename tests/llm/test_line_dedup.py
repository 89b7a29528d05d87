"""Tests for the line deduplication set-similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pytest

from panelkit.llm import frames, line_dedup
from panelkit.llm.line_dedup import remove_similar_lines
from tests.llm.corpus import (
    collect_and_check_rows,
    replace_random_words,
    make_docs_df,
    make_edge_case_docs,
    random_prose,
    rank,
    random_words,
)


def find_duplicate_lines(docs, threshold):
    seen, removed = set(), {}
    for doc in sorted(set(docs), key=rank):
        removed[doc] = []
        for line_no, line in enumerate((doc[1] or "").split("\n")):
            tokens = frozenset(re.findall("[^ \t\r]+", line))
            if tokens and any(
                len(tokens & other) >= threshold * len(tokens | other) for other in seen
            ):
                removed[doc].append(line_no)
            seen.add(tokens)
    return removed


def assert_matches_brute_force(spark, docs, threshold):
    result_df = remove_similar_lines(make_docs_df(spark, docs), float(threshold))
    rows = collect_and_check_rows(result_df, docs, ["n_removed_lines"])
    expected = set()
    for (doc_id, text), removed_lines in find_duplicate_lines(docs, threshold).items():
        deduplicated_text = text and "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed_lines
        )
        expected.add(
            (doc_id, deduplicated_text, tuple(removed_lines), len(removed_lines))
        )
    assert {
        (r.doc_id, r.text, tuple(r.removed_lines), r.n_removed_lines) for r in rows
    } == expected
    return sum(row.n_removed_lines for row in rows)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_removed_lines_match_brute_force(spark, threshold):
    rng = random.Random(1)
    common_words = random_words(rng, 12)
    originals = [
        " ".join(random_words(rng, n)) for n in (1, 4, 5, 9, 18, 45, 90, 270, 900)
    ]
    lines = [
        replace_random_words(rng, line, rng.randint(0, 1 + line.count(" ") // 7))
        for line in originals * 25
    ]
    lines += [
        " ".join(rng.choices(common_words, k=rng.randint(0, 14))) for _ in range(250)
    ]
    lines += [f"{common_words[0]} " * 3000, "a\tb\rc  d", "d c b a e"]
    rng.shuffle(lines)
    docs = [
        (start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ] + make_edge_case_docs()
    assert 100 < assert_matches_brute_force(spark, docs, threshold) < len(lines)


def test_keeps_only_first_line_of_large_near_duplicate_cluster(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(2)
    line = " ".join(random_words(rng, 40))
    docs = [(doc_id, replace_random_words(rng, line, 1)) for doc_id in range(5000)]
    unchanged_df = remove_similar_lines(make_docs_df(spark, docs)).filter(
        "n_removed_lines = 0"
    )
    assert [row.doc_id for row in unchanged_df.collect()] == [0]


def test_deduplicates_lines_across_docs_with_same_id_without_python_udfs(spark, capsys):
    result_df = remove_similar_lines(
        make_docs_df(spark, [(1, "a b c\nfirst"), (1, "a b c\nsecond")])
    )
    assert sorted(row.n_removed_lines for row in result_df.collect()) == [0, 1]
    result_df.explain()
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(make_docs_df(spark, [])).isEmpty()


def test_line_matches_superset_with_rarer_tokens_in_either_order(spark):
    rng = random.Random(6)
    lines = []
    for size in (4, 8, 20, 60, 100, 400) * 2:
        shared_words = random_words(rng, size)
        pair = [
            " ".join(shared_words),
            " ".join(shared_words + random_words(rng, size // 4)),
        ]
        # Raise the frequency of the shared words so the rarer ones fill the longer line's prefix.
        lines += [
            *rng.sample(pair, 2),
            " ".join(shared_words * 30 + random_words(rng, size)),
        ]
    assert (
        assert_matches_brute_force(spark, list(enumerate(lines)), Fraction(4, 5)) >= 6
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similarity_threshold_boundary_at_every_line_length(spark, threshold):
    rng = random.Random(7)
    lines = []
    for size in range(1, 161):
        for length in (size // threshold, size // threshold + 1):
            tokens = [f"{len(lines)}-{i}" for i in range(length)]
            lines += rng.sample(
                [" ".join(tokens[:size]), " ".join(reversed(tokens))], 2
            )
    assert assert_matches_brute_force(spark, list(enumerate(lines)), threshold) == 160


def test_candidate_join_uses_size_bands_bounded_partitions_and_one_shuffle(
    spark, monkeypatch
):
    plans = []
    original_briefly_measured = frames.briefly_measured

    def capture_plan(df, options):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        plans.append(plan.split("== Initial Plan ==")[0])
        return original_briefly_measured(df, options)

    monkeypatch.setattr(frames, "briefly_measured", capture_plan)
    monkeypatch.setattr(line_dedup, "TASK_ENTRIES", 50, raising=False)
    rng = random.Random(8)
    remove_similar_lines(
        make_docs_df(
            spark, [(doc_id, random_prose(rng, 4, 27)) for doc_id in range(25)]
        )
    )

    [join_plan] = [plan for plan in plans if "slack" in plan]
    assert re.search(r"ShuffledHashJoin \[key#\d+, band#\d+\]", join_plan)
    # 100 lines with 6 prefix entries each, at 50 entries per task, give 12 partitions.
    assert re.findall(r"- Exchange hashpartitioning\(.*, (\d+)\), ", join_plan) == [
        "12"
    ]
    assert not any("AS masks" in plan for plan in plans if "AS tokens" in plan)


def test_counts_and_signatures_share_one_scan_and_leave_nothing_persisted(spark):
    rng, sc = random.Random(9), spark.sparkContext
    line = " ".join(random_words(rng, 30))
    docs = list(
        enumerate(
            [
                line,
                replace_random_words(rng, line, 1),
                *(random_prose(rng, 3) for _ in range(8)),
            ]
        )
    )
    n_rows_read = sc.accumulator(0)

    def count_read(doc):
        n_rows_read.add(1)
        return doc

    persisted_before = set(sc._jsc.getPersistentRDDs())
    source_df = sc.parallelize(docs, 2).map(count_read).toDF("doc_id long, text string")
    duplicates_df = line_dedup.find_near_duplicate_lines(source_df)
    assert [(row.doc_rank, row.line_no) for row in duplicates_df.collect()] == [(1, 0)]
    # The second scan fetches the full token sets for the few candidate lines.
    assert n_rows_read.value == 2 * len(docs)
    assert set(sc._jsc.getPersistentRDDs()) <= persisted_before


def test_adding_a_token_flips_one_parity_bit_at_every_length(spark):
    lengths_df = spark.range(2 * line_dedup.UNROLLED, numPartitions=1)
    tokens_df = lengths_df.selectExpr(
        "slice(sequence(1L, 1000L), 1, int(id)) AS tokens"
    )
    bitmaps = [
        row[0] % 2**64
        for row in tokens_df.selectExpr(line_dedup._parity_bitmap("tokens")).collect()
    ]
    assert bitmaps[0] == 0
    assert {(a ^ b).bit_count() for a, b in zip(bitmaps, bitmaps[1:])} == {1}
