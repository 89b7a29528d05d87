"""Tests that top-k results stay exact despite pruning before aggregation. All data is synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from panelkit.operators import contenders
from panelkit.operators.groups import total_by
from panelkit.plans import diversity
from panelkit.session import create_local_dataframe
from tests.compare import collect_row_multiset

SCHEMA = "level string, zone string, year int, sex string, name string, births bigint"


def make_edge_case_counts():
    """Build groups with varied duplicates, ties, null keys, invalid counts or very few names."""
    rng = random.Random(1)
    zipf_counts = [(f"N{rank}", 3000 // rank) for rank in range(1, 120)]
    groups = {
        ("DEP", "01", 1950, "F"): [
            *zipf_counts,
            *[("DRIP", 5)] * 900,
            *[("SHORT", 5)] * 9,
        ],
        ("DEP", "02", 1950, "F"): [
            *zipf_counts,
            ("N1", 1),
            ("N11", 29),
            *[("A", 100)] * 3,
        ],
        ("DEP", "03", 1950, "F"): [(name, 5) for name, _ in zipf_counts],
        ("DEP", "04", 1950, "F"): [
            *zipf_counts,
            *((name, -n) for name, n in zipf_counts[:30]),
            ("NIL", 0),
        ],
        ("DEP", "05", 1950, "F"): zipf_counts[:3] * 2,
        (None, None, None, None): [*zipf_counts, *[(None, 90)] * 4, ("N2", None)],
    }
    for year in range(1900, 2000):
        groups["REG", "11", year, "M"] = [
            (f"N{rng.randrange(70)}", int(5 * rng.paretovariate(2))) for _ in range(90)
        ]
    rows = [
        (*group_key, *name_count)
        for group_key, counts in groups.items()
        for name_count in counts
    ]
    return rng.sample(rows, len(rows))


def rank_by_brute_force(rows, k):
    groups = defaultdict(Counter)
    for *group_key, name, births in rows:
        groups[tuple(group_key)][name] += births or 0
    return Counter(
        (*group_key, rank, name, totals[name], totals[name] / totals.total())
        for group_key, totals in groups.items()
        for rank, name in enumerate(
            sorted(totals, key=lambda n: (-totals[n], n or ""))[:k], 1
        )
    )


@pytest.mark.parametrize("k", [0, 1, 10])
@pytest.mark.parametrize("rows", [[], make_edge_case_counts()])
def test_top_names_match_brute_force(spark, rows, k):
    assert collect_row_multiset(
        diversity.top_names(create_local_dataframe(spark, rows, SCHEMA), k)
    ) == rank_by_brute_force(rows, k)


@pytest.mark.parametrize(
    "limit, column", [("MAX_GROUPS", "_floor"), ("MAX_REPEATED", "_stretch")]
)
def test_lookup_too_large_to_broadcast_is_skipped(
    spark, monkeypatch, capsys, limit, column
):
    monkeypatch.setattr(contenders, limit, 3)
    top_df = diversity.top_names(
        create_local_dataframe(spark, make_edge_case_counts(), SCHEMA)
    )
    top_df.explain()
    plan_lines = [
        line for line in capsys.readouterr().out.splitlines() if "Scan" not in line
    ]
    assert not any(column in line for line in plan_lines)
    assert collect_row_multiset(top_df) == rank_by_brute_force(
        make_edge_case_counts(), 10
    )


@pytest.mark.parametrize("n_names", [2000, 50_000])
def test_aggregation_input_is_bounded_regardless_of_cardinality_and_duplicates(
    spark, monkeypatch, n_names
):
    ranks_df = spark.range(1, n_names).union(spark.range(1, n_names, 10))
    group_exprs = ["'FRANCE' AS level", "'F' AS zone", "1950 AS year", "'F' AS sex"]
    counts_df = ranks_df.selectExpr(
        *group_exprs, "'N' || id AS name", "500000 DIV id AS births"
    )
    input_row_counts = []

    def total_by_spy(df, keys, value):
        input_row_counts.append(df.count())
        return total_by(df, keys, value)

    monkeypatch.setattr(diversity, "total_by", total_by_spy)
    monkeypatch.setattr(contenders, "MAX_REPEATED", 10)
    assert diversity.top_names(counts_df).count() == 10
    assert 10 <= sum(input_row_counts) <= 40
