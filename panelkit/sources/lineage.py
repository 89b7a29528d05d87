"""File fingerprints and lineage columns that trace each loaded row to its source file."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.vectors import runs
from panelkit.session import clone_session
from panelkit.sources.filesystem import FileSystem, escape_glob
from panelkit.sources.folders import (
    RECURSIVE_READ_OPTIONS,
    get_path_depth,
    percent_decode_sql,
)

LOADED_AT = "_loaded_at"
SOURCE_SHA256 = "_source_sha256"
LINEAGE_COLUMNS = (LOADED_AT, SOURCE_SHA256)
SOURCE_FILE = "_source_file"

FINGERPRINT_SCHEMA = f"{SOURCE_FILE} string, n_bytes long, sha256 string, n_rows long, columns array<string>"

# Every Parquet page starts with this byte, so splitting on it yields chunks no larger than a page.
PAGE_START = "\x15"

# Trailing bytes buffered to parse the footer. Parquet readers reject footers larger than 100 MB.
TAIL_BYTES = 128 * 1024**2

# The text reader would decompress files with these extensions, so they are read whole as binary.
CODEC_EXTENSIONS = ["bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd"]

ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

# At a few hundred bytes each, this many fingerprints are safe to broadcast.
MAX_BROADCAST_FILES = 100_000


def source_file() -> Column:
    """Return a column with the URI of each row's source file."""
    return F.col("_metadata.file_path").alias(SOURCE_FILE)


def uri_pattern(uri: str) -> str:
    """Convert a :func:`source_file` URI to a Spark glob pattern that matches only that file."""
    return escape_glob(unquote(uri))


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one :data:`FINGERPRINT_SCHEMA` row per Parquet file at or under ``paths``.

    Regardless of size, each file is streamed once by a single task through the session's storage
    client, and only its footer is decoded.
    """
    return _read_file_chunks(spark, paths).mapInArrow(_hash_files, FINGERPRINT_SCHEMA)


def _read_file_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files as ordered byte chunks via the text reader, as the binary reader cannot stream."""
    session = clone_session(spark, ONE_TASK_PER_FILE)
    file_columns = [source_file(), F.col("_metadata.file_size")]
    has_codec_extension = F.lower(
        F.substring_index(F.col("_metadata.file_name"), ".", -1)
    ).isin(CODEC_EXTENSIONS)
    text_df = session.read.text(
        list(paths), lineSep=PAGE_START, **RECURSIVE_READ_OPTIONS
    ).filter(~has_codec_extension)
    binary_df = session.read.load(
        list(paths), "binaryFile", **RECURSIVE_READ_OPTIONS
    ).filter(has_codec_extension)
    chunk = F.concat("value", F.lit(PAGE_START)).cast("binary").alias("piece")
    return text_df.select(*file_columns, chunk).union(
        binary_df.select(*file_columns, "content")
    )


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def concat_chunks(chunks: pa.Array) -> bytes:
        chunk_list = pa.ListArray.from_arrays([0, len(chunks)], chunks)
        return pc.binary_join(chunk_list, pa.scalar(b"", chunks.type))[0].as_py()

    slices = (batch[run] for batch in batches for run in runs(batch[SOURCE_FILE]))
    for (uri, size), file_slices in groupby(
        slices, lambda rows: (rows[0][0].as_py(), rows[1][0].as_py())
    ):
        fingerprint = _compute_fingerprint(
            uri, size, (concat_chunks(rows["piece"]) for rows in file_slices)
        )
        yield pa.RecordBatch.from_pylist(
            [{SOURCE_FILE: uri, "n_bytes": size, **fingerprint}]
        )


def _compute_fingerprint(uri: str, n_bytes: int, blocks: Iterable[bytes]) -> dict:
    digest = hashlib.sha256()
    tail = []
    remaining_bytes = n_bytes
    for block in blocks:
        tail.append(block[:remaining_bytes])
        digest.update(tail[-1])
        remaining_bytes -= len(tail[-1])
        if remaining_bytes > TAIL_BYTES:
            tail.clear()
    if remaining_bytes:
        raise OSError(f"{uri} ended {remaining_bytes} bytes short of its listed size")
    footer = pq.read_metadata(pa.BufferReader(b"".join(tail)))
    return {
        "sha256": digest.hexdigest(),
        "n_rows": footer.num_rows,
        "columns": footer.schema.names,
    }


def with_lineage(
    df: DataFrame, fingerprints: DataFrame | str, n_files: int, loaded_at: datetime
) -> DataFrame:
    """Drop ``_source_file`` and append the load timestamp and source file hash columns.

    For a single file, pass its hash as ``fingerprints`` to avoid a join.
    """
    timestamped_df = df.drop(*LINEAGE_COLUMNS).withColumn(LOADED_AT, F.lit(loaded_at))
    if isinstance(fingerprints, str):
        return timestamped_df.drop(SOURCE_FILE).withColumn(
            SOURCE_SHA256, F.lit(fingerprints)
        )
    hashes_df = fingerprints.select(SOURCE_FILE, F.col("sha256").alias(SOURCE_SHA256))
    if n_files <= MAX_BROADCAST_FILES:
        hashes_df = F.broadcast(hashes_df)
    return timestamped_df.join(hashes_df, SOURCE_FILE, "left").drop(SOURCE_FILE)


def build_file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, n_bytes, n_rows, sha256)`` for each file of a Parquet table.

    ``file_name`` is relative to the table directory, or the base name for a single-file table.
    """
    fingerprints_df = fingerprint_files(spark, [path])
    depth = get_path_depth(fingerprints_df, path) - FileSystem(spark, path).is_file(
        path
    )
    file_name_sql = f"split({percent_decode_sql(SOURCE_FILE)}, '/+', {depth + 1})[{depth}] AS file_name"
    return fingerprints_df.selectExpr(file_name_sql, "n_bytes", "n_rows", "sha256")
