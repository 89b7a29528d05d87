"""Tests for WARC reading and corruption detection, using synthetic archives and corruption."""

import gzip
import hashlib
import io
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from panelkit.llm.fixity import (
    ROOT_LEVEL,
    audit_replicas,
    compare_trees,
    build_merkle_tree,
)
from panelkit.llm.warc import read_records, scan_records


def make_record(record_id, size, compressed):
    block = random.Random(record_id).randbytes(size) + b"\r\n\r\nWARC/1.1\r\n" * (
        record_id == 3
    )
    header = (
        f"WARC/1.1\r\nWARC-Target-URI: http://example.org/{record_id}\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    record = header.encode() + block + b"\r\n\r\n"
    return gzip.compress(record, mtime=0) if compressed else record


def flip_byte(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset:][1:]


def write(directory, files):
    for name, records in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(b"".join(records))
    return str(directory)


@pytest.mark.parametrize("compressed", [True, False])
@pytest.mark.parametrize("at", [0, 2, 400, -1])
def test_corruption_at_any_offset_is_isolated_to_one_record(compressed, at):
    raw_records = [
        make_record(i, size, compressed)
        for i, size in enumerate([0, 900, 5_000_000, 50, 7])
    ]
    raw_records[1] = flip_byte(raw_records[1], at)
    scanned = list(scan_records(io.BytesIO(b"".join(raw_records)), compressed))
    assert [r.digest for r in scanned] == [
        hashlib.sha256(record).digest() for record in raw_records
    ]
    assert [r.offset + r.length for r in scanned] == list(
        accumulate(map(len, raw_records))
    )
    assert [r.intact for r in scanned] == [True, False, True, True, True]
    assert scanned[4].target_uri == "http://example.org/4"


def test_audit_locates_altered_missing_moved_and_extra_records(spark, tmp_path):
    gzip_records = [make_record(i, 40_000, True) for i in range(10, 40)]
    plain_records = [make_record(i, 100 * i, False) for i in range(50, 54)]
    left = {
        "a.warc.gz": gzip_records,
        "b é/b%.warc": plain_records,
        "same.warc": plain_records * 2,
        "lost.warc": plain_records[:1],
    }
    right = {
        "a.warc.gz": [
            *gzip_records[:17],
            flip_byte(gzip_records[17], 9000),
            *gzip_records[18:29],
            gzip_records[29][:500],
        ],
        "b é/b%.warc": [*plain_records[:2], plain_records[3]],
        "same.warc": plain_records * 2,
        "new.warc": [b"no record"],
        "empty.warc": [],
    }
    findings_df = audit_replicas(
        spark, write(tmp_path / "l 1", left), write(tmp_path / "r+", right)
    )
    assert {
        (r.file, r.offset, r.finding, r.damaged_replica) for r in findings_df.collect()
    } == {
        ("a.warc.gz", sum(map(len, gzip_records[:17])), "altered", "right"),
        ("a.warc.gz", sum(map(len, gzip_records[:29])), "altered", "right"),
        ("b é/b%.warc", sum(map(len, plain_records[:2])), "missing", None),
        ("b é/b%.warc", sum(map(len, plain_records[:3])), "moved", None),
        ("lost.warc", 0, "missing", None),
        ("new.warc", 0, "extra", "right"),
    }


def test_split_reads_match_sequential_scan_with_nested_archive(spark, tmp_path):
    files = {}
    for name, compressed in (("a.warc", False), ("a.warc.gz", True)):
        raw_records = [
            make_record(i, size, compressed)
            for i, size in enumerate([0, 900, 9000, 50, 700] * 3)
        ]
        inner = b"".join(make_record(i, 300, compressed) for i in range(20, 32))
        outer = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
            len(inner),
            inner,
        )
        raw_records[4] = gzip.compress(outer, 0, mtime=0) if compressed else outer
        raw_records[7] = flip_byte(raw_records[7], 0)
        files[name] = raw_records
    expected = [
        (name, *record)
        for name, raw_records in files.items()
        for record in scan_records(
            io.BytesIO(b"".join(raw_records)), name.endswith(".gz")
        )
    ]
    assert len(expected) == 30
    for split_bytes in (len(files["a.warc"][0]), 2500):
        records_df = read_records(spark, write(tmp_path, files), split_bytes)
        assert sorted(map(tuple, records_df.collect())) == expected


def test_compare_trees_skips_descendants_when_roots_match(spark, tmp_path):
    records_df = read_records(
        spark, write(tmp_path, {"a.warc": [make_record(1, 9, False)]})
    )
    tree_df = build_merkle_tree(records_df)
    assert compare_trees(
        tree_df, build_merkle_tree(records_df.union(records_df))
    ).isEmpty()
    assert compare_trees(
        tree_df, tree_df.filter(F.col("level") == ROOT_LEVEL)
    ).isEmpty()


def test_empty_replicas_have_no_findings(spark, tmp_path):
    assert audit_replicas(spark, str(tmp_path), str(tmp_path)).isEmpty()
