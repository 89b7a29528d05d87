"""Tests for BagMinHash against exact weighted Jaccard, and for clustering against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from panelkit.llm.bag_minhash import Bags, compute_signatures
from panelkit.llm.near_dedup import (
    BLOCK_LOAD,
    drop_near_duplicates,
    mark_near_duplicates,
)
from panelkit.llm.words import lengths_to_bounds, mix64
from tests.llm.corpus import (
    collect_and_check_rows,
    replace_random_words,
    make_docs_df,
    make_edge_case_docs,
    random_prose,
    rank,
    random_words,
)


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [10]),
        ([9], [10]),
        ([3, 20], [30, 7]),
        ([1, 5, 1000], [4, 6, 700]),
        ([1] * 50, [2] * 50),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(first, second):
    n_trials, n_components = 300, 64
    elements = mix64(np.arange(1, n_trials * len(first) + 1, dtype=np.uint64))
    bounds = lengths_to_bounds([len(first)] * n_trials)
    signatures_a, signatures_b = (
        compute_signatures(
            Bags(elements, np.tile(weights, n_trials), bounds), n_components
        )
        for weights in (first, second)
    )
    jaccard = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    estimates = (signatures_a == signatures_b).mean(axis=1)
    variance = jaccard * (1 - jaccard) / n_components
    assert abs(estimates.mean() - jaccard) < 4 * np.sqrt(variance / n_trials)
    assert 0.7 < estimates.var() / variance < 1.3


def test_signature_is_independent_of_other_bags_in_batch():
    elements = mix64(np.arange(1, 30_001, dtype=np.uint64))
    weights = np.arange(30_000) % 7 + 1
    single = compute_signatures(
        Bags(elements[:9], weights[:9], lengths_to_bounds([9])), 192
    )
    batched = compute_signatures(
        Bags(elements, weights, lengths_to_bounds([9, 0, 29_991])), 192
    )
    assert (single[0] == batched[0]).all() and np.isinf(batched[1]).all()


def cluster_by_brute_force(docs):
    def count_shingles(text):
        tokens = (text or "").lower().encode().split()
        return Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        )

    bags = {doc: count_shingles(doc[1]) for doc in docs}
    clusters = {doc: {doc} for doc in docs}
    for a, b in combinations(bags, 2):
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if 9 * overlap >= 4 * (bags[a].total() + bags[b].total()):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    representatives = {doc: min(cluster, key=rank) for doc, cluster in clusters.items()}
    return {
        (*doc, representative[0], doc != representative)
        for doc, representative in representatives.items()
    }


@pytest.mark.parametrize("block_load", [BLOCK_LOAD, 1500])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, block_load):
    rng = random.Random(6)
    base_text = " ".join(random_words(rng, 150))
    passage = " ".join(random_words(rng, 90))
    edit_chain = [random_prose(rng)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(120)
    ] + edit_chain
    texts += [
        " ".join([passage, *random_words(rng, rng.randint(6, 40))]) for _ in range(50)
    ]
    texts += ["a b c d e " * n for n in (2, 10, 11, 30)] + [
        "one two",
        "One  two",
        "two one",
    ]
    rng.shuffle(texts)
    docs = [*enumerate(texts), *make_edge_case_docs()]
    result_df = mark_near_duplicates(make_docs_df(spark, docs), block_load=block_load)
    rows = collect_and_check_rows(result_df, docs, ["is_duplicate"])
    actual = {(row.doc_id, row.text, row.class_id, row.is_duplicate) for row in rows}
    assert actual == cluster_by_brute_force(docs)


def test_deduplicates_large_cluster_and_identical_rows(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(7)
    base_text = " ".join(random_words(rng, 120))
    duplicate_text = random_prose(rng)
    docs = [(i, replace_random_words(rng, base_text, i % 2)) for i in range(3000)] + [
        (5000, duplicate_text)
    ] * 3
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, docs))
    assert deduplicated_df.columns == make_docs_df(spark, []).columns
    collect_and_check_rows(deduplicated_df, [(0, base_text), (5000, duplicate_text)])


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(make_docs_df(spark, [])).isEmpty()
