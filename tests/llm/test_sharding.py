"""Tests for shard assignment against a cumulative sum computed in plain Python."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from panelkit.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    collect_and_check_rows,
    make_docs_df,
    make_edge_case_docs,
    rank,
)


def size(text):
    return len((text or "").encode()) + 1


@pytest.mark.parametrize("n_shards", [1, 16])
def test_shards_are_contiguous_and_balanced_by_size(spark, setting, n_shards):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(12)
    docs = [
        (i // 2, "é" * rng.randint(0, 4000)) for i in range(900)
    ] + make_edge_case_docs()
    docs += [(300, "same " * 400)] * 450
    rows = collect_and_check_rows(
        assign_shards(make_docs_df(spark, docs), n_shards), docs
    )
    rows.sort(key=lambda row: (row.shard, row.slot))
    assert [rank(row) for row in rows] == sorted(map(rank, docs))
    total_bytes = sum(size(text) for _, text in docs)
    byte_offset = 0
    rows_per_shard = Counter()
    for row in rows:
        assert row.shard == (2 * byte_offset + size(row.text)) * n_shards // (
            2 * total_bytes
        )
        assert row.slot == rows_per_shard[row.shard]
        byte_offset += size(row.text)
        rows_per_shard[row.shard] += 1


def test_written_shards_read_back_in_order(spark, tmp_path):
    docs = [(doc_id, "x" * 9) for doc_id in range(400)]
    write_shards(
        assign_shards(make_docs_df(spark, docs[::-1]), 4), str(tmp_path / "shards")
    )
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        ids = [
            i
            for file in files
            for i in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert ids == list(range(100 * shard, 100 * shard + 100))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_docs_df(spark, []), 16).isEmpty()
