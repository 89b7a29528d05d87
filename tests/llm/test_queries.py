"""Tests for the corpus queries on the sample tables against SQL or Python reference results."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelkit.llm import queries
from tests.compare import fetch_sql_rows

SQL_BY_QUERY = {
    queries.deduplicated_lines: queries.DEDUPLICATED_LINES_SQL,
    queries.near_duplicate_classes: queries.NEAR_DUPLICATE_CLASSES_SQL,
}


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    actual = sorted(map(tuple, query(spark, sample_dir).collect()))
    assert actual == sorted(fetch_sql_rows(SQL_BY_QUERY[query], sample_dir))


def test_contamination_flags_match_substring_search(spark, sample_dir, texts):
    benchmark_items = [
        text for [text] in fetch_sql_rows("SELECT text FROM benchmark", sample_dir)
    ]
    expected = {
        doc_id: any(item in text for item in benchmark_items)
        for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(result_df.collect()) == expected and any(expected.values())


def test_shards_are_balanced_and_account_for_every_byte(spark, sample_dir, texts):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    target_shard_size = sum(row.size for row in rows) / 16
    max_doc_size = max(row.size for row in rows)
    for shard in range(16):
        assert (
            abs(sum(row.size for row in rows if row.shard == shard) - target_shard_size)
            <= max_doc_size
        )


def test_packed_segment_checksums_match_token_ids(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    segments_by_doc = defaultdict(list)
    for row in sorted(queries.packed_sequences(spark, sample_dir).collect()):
        segments_by_doc[row.doc_id].append(row)
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        offset = 0
        for segment in segments_by_doc[doc_id]:
            assert (segment.start, segment.doc_tokens) == (offset, len(token_ids))
            assert segment.ids_crc32 == crc32(
                token_ids[offset : offset + segment.length]
            )
            offset += segment.length
        assert offset == len(token_ids)
