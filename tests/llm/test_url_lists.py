"""Tests for the temporal join against each list replayed up to fetch time, using synthetic URLs."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from panelkit.llm.url_lists import mark_blocked_captures, validity_intervals
from panelkit.session import create_local_dataframe

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_at timestamp_ntz,"
    " expires_at timestamp_ntz"
)
ACTIONS = ["remove", "allow", "block"]


def timestamp_at_hour(hour):
    return datetime(2026, 3, 7) + timedelta(hours=hour)


def evaluate_captures(spark, captures, entries_df):
    captures_df = create_local_dataframe(
        spark, captures, "url string, fetched_at timestamp_ntz"
    )
    captures_df = captures_df.withColumns(
        {name: F.lit("own") for name in ("found", "visit", "day", "blocked")}
    )
    rows = mark_blocked_captures(captures_df, validity_intervals(entries_df)).collect()
    assert Counter((row.url, row.fetched_at) for row in rows) == Counter(captures)
    assert all(row.found == row.visit == row.day == "own" for row in rows)
    return rows


def compute_expected_match(url, fetched_at, entries):
    def matches_url(pattern):
        (domain, _, path_prefix), (host, _, path) = pattern.partition("/"), url[
            8:
        ].partition("/")
        path_matches = not path_prefix or f"{path}/".startswith(f"{path_prefix}/")
        return path_matches and f".{host}".endswith(f".{domain}")

    def sort_key(entry):
        return entry[3], ACTIONS.index(entry[2]), entry[4] or datetime.max

    latest = {
        e[:2]: e
        for e in sorted(entries, key=sort_key)
        if e[3] <= fetched_at and matches_url(e[1])
    }
    active = [
        e
        for e in latest.values()
        if e[2] != "remove" and fetched_at < (e[4] or datetime.max)
    ]
    active.sort(key=lambda e: (e[1].count("."), e[1].count("/"), e[2], e[0] or ""))
    return len(active), active[-1][:3] if active else None


def test_captures_match_entries_active_at_fetch_time(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(15)
    hosts = ["example.org", "a.example.org", "b.a.example.org", "myexample.org"]
    urls = [host + path for host in hosts for path in ("", "/x", "/x/y", "/xy")]
    entries = [
        (
            rng.choice(["abuse", "legal", None]),
            rng.choice(urls),
            rng.choice(ACTIONS),
            timestamp_at_hour(5 * rng.randrange(20)),
            rng.choice([None, timestamp_at_hour(rng.randrange(120))]),
        )
        for _ in range(300)
    ]
    captures = [
        (f"https://{rng.choice(urls)}", timestamp_at_hour(rng.randrange(-5, 125)))
        for _ in range(900)
    ]
    rows = evaluate_captures(
        spark,
        captures,
        create_local_dataframe(spark, entries + entries[:9], ENTRIES_SCHEMA),
    )
    for row in rows:
        entry = row.action and (row.list_name, row.pattern, row.action)
        assert (row.n_active, entry) == compute_expected_match(
            row.url, row.fetched_at, entries
        )
        assert row.blocked == (row.action == "block")
    assert {row.action for row in rows} == {"block", "allow", None}


def test_normalises_urls_and_handles_invalid_rows(spark):
    entries = [
        ("l", "*.Bad.Example/a b", "BLOCK", timestamp_at_hour(0)),
        ("l", None, "block", timestamp_at_hour(0)),
        ("l", "", "block", timestamp_at_hour(0)),
        ("l", "good.example", "block", None),
        ("l", "good.example", None, timestamp_at_hour(0)),
    ]
    expected = {
        (
            "HTTP://me:pw@WWW.BAD.example.:8080//a%20b/c?q=/#top",
            timestamp_at_hour(0),
        ): True,
        ("bad.example/a b", timestamp_at_hour(1)): True,
        (
            "//" + "x." * 50_000 + "bad.example/a%20b" + "/y" * 50_000,
            timestamp_at_hour(1),
        ): True,
        ("http://bad.example@good.example/a b", timestamp_at_hour(1)): False,
        ("http://good.example/?next=bad.example/a b", timestamp_at_hour(1)): False,
        ("http://[::1]/%", timestamp_at_hour(1)): False,
        ("bad.example/a b", None): False,
        ("", timestamp_at_hour(1)): False,
        (None, timestamp_at_hour(1)): False,
    }
    entries_df = create_local_dataframe(
        spark, entries, ENTRIES_SCHEMA.rpartition(",")[0]
    )
    assert {
        (r.url, r.fetched_at): r.blocked
        for r in evaluate_captures(spark, [*expected], entries_df)
    } == expected


def test_empty_entries_block_nothing_and_empty_captures_return_no_rows(spark):
    empty_entries_df = create_local_dataframe(spark, [], ENTRIES_SCHEMA)
    assert [
        row.blocked
        for row in evaluate_captures(
            spark, [("a.example", timestamp_at_hour(0))], empty_entries_df
        )
    ] == [False]
    assert evaluate_captures(spark, [], empty_entries_df) == []
