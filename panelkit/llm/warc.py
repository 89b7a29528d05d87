"""Read WARC records as hashed byte ranges, tolerating corrupt data.

Files are either uncompressed or have one gzip member per record. Spark lists the files and divides
them into splits, which tasks stream through pyarrow filesystems. Records therefore need not fit in
memory, and a single file can be read by multiple tasks.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.llm.frames import intermediate_tables
from panelkit.operators.groups import repartition_for_fanout
from panelkit.sources.filesystem import FileSystem, escape_glob
from panelkit.sources.scratch import materialize_to_parquet

RECORD_SCHEMA = "file string, offset long, length long, digest binary, target_uri string, intact boolean"

# A split is keyed by its file and start offset. Each record belongs to the split it starts in.
SPLIT_KEY_COLUMNS = ["file", "split"]
SPLIT_BYTES = 1 << 27

GZIP_START = b"\x1f\x8b\x08"
PLAIN_START = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
BLOCK_BYTES = 1 << 14
HEADER_BYTES = 1 << 16
BUFFER_BYTES = 1 << 22

# Maps Hadoop URI schemes to their pyarrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class Record(NamedTuple):
    """A stored byte range and its SHA-256. ``intact`` means its framing and checksum are valid."""

    offset: int
    length: int
    digest: bytes
    target_uri: str | None
    intact: bool


def read_records(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files under a directory, one :class:`Record` per row.

    ``file`` is relative to ``input_dir``. Every byte belongs to exactly one record: an unreadable
    range extends to the start of the next record. Empty files and directories produce no rows.

    The result is independent of ``split_bytes``. Each split is scanned from the first apparent
    record start, then rescanned if that is not where the previous split's records ended, as can
    happen with nested archives.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    root = FileSystem(spark, input_dir).qualified(input_dir).rstrip("/")
    files_df = spark.read.load(
        escape_glob(root),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    offsets_df = files_df.where("length > 0").selectExpr(
        f"substr(path, {len(root) + 2}) AS file",
        "length",
        f"explode(sequence(0L, length - 1, {split_bytes}L)) AS split",
    )
    splits_df = offsets_df.selectExpr(
        *SPLIT_KEY_COLUMNS, f"least(split + {split_bytes}, length) AS stop"
    )
    initial_splits_df = splits_df.withColumn("start", F.expr("IF(split = 0, 0L, NULL)"))
    records_df = materialize_to_parquet(_scan_splits(initial_splits_df, root))
    with intermediate_tables() as materialize:
        first_pass_df = records_df
        while not (
            misaligned_df := materialize(_find_misaligned_splits(splits_df, records_df))
        ).isEmpty():
            aligned_df = records_df.join(misaligned_df, SPLIT_KEY_COLUMNS, "left_anti")
            records_df = materialize(
                aligned_df.unionByName(_scan_splits(misaligned_df, root))
            )
        result_df = records_df.select("file", *Record._fields)
        return (
            result_df
            if records_df is first_pass_df
            else materialize_to_parquet(result_df)
        )


def _scan_splits(splits_df: DataFrame, root: str) -> DataFrame:
    """Read each split's records from ``start``, searching for the first record if it is null."""
    schema = StructType.fromDDL(f"split long, {RECORD_SCHEMA}")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = resolve_filesystem(f"{root}/{split['file']}")
            with io.BufferedReader(
                filesystem.open_input_file(path), BUFFER_BYTES
            ) as stream:
                compressed, start, stop = (
                    path.endswith(".gz"),
                    split["start"],
                    split["stop"],
                )
                if stream.seek(0, io.SEEK_END) < stop:
                    raise OSError(f"{path} has shrunk since it was listed")
                if start is None:
                    start = _find_next_record_start(
                        stream, split["split"], stop, compressed
                    )
                records = scan_records(stream, compressed, start, stop)
                while rows := [
                    split | record._asdict() for record in islice(records, 1000)
                ]:
                    yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return repartition_for_fanout(splits_df, SPLIT_KEY_COLUMNS).mapInArrow(
        scan_partition, schema
    )


def _find_misaligned_splits(splits_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return splits whose records do not begin at ``start``, the end offset of preceding records.

    ``start`` is correct for a file's first misaligned split, so each rescan makes progress.
    """
    ranges_df = records_df.groupBy(*SPLIT_KEY_COLUMNS).agg(
        F.expr("min(offset) AS first"), F.expr("max(offset + length) AS reached")
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.zeroifnull(F.max("reached").over(preceding_window))
    joined_df = splits_df.join(ranges_df, SPLIT_KEY_COLUMNS, "left").withColumn(
        "start", start
    )
    expected_offset = "IF(start < stop, start, NULL)"
    misaligned_df = joined_df.where(
        f"start >= split AND NOT first <=> {expected_offset}"
    )
    return misaligned_df.select(*splits_df.columns, "start")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a scheme-qualified path to a pyarrow filesystem and the path within it."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{SCHEME_ALIASES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def scan_records(
    stream: BinaryIO, compressed: bool, start: int = 0, stop: int | None = None
) -> Iterator[Record]:
    """Yield records in file order, from the one at ``start`` to the last starting before ``stop``."""
    offset, size = start, stream.seek(0, io.SEEK_END)
    while offset < (size if stop is None else min(stop, size)):
        header, end, intact = (_read_gzip_record if compressed else _read_plain_record)(
            stream, offset, size
        )
        end = end or _find_next_record_start(stream, offset + 1, size, compressed)
        digest = _hash_byte_range(stream, offset, end, "sha256")
        yield Record(
            offset,
            end - offset,
            digest,
            _get_header_field(header, "WARC-Target-URI"),
            intact,
        )
        offset = end


def _blocks(stream: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    stream.seek(start)
    for position in range(start, end, BLOCK_BYTES):
        yield stream.read(min(BLOCK_BYTES, end - position))


def _read(stream: BinaryIO, start: int, length: int) -> bytes:
    stream.seek(start)
    return stream.read(length)


def _hash_byte_range(stream: BinaryIO, start: int, end: int, algorithm: str) -> bytes:
    hasher = hashlib.new(algorithm)
    for block in _blocks(stream, start, end):
        hasher.update(block)
    return hasher.digest()


def _get_header_field(header: bytes, name: str) -> str | None:
    match = re.search(
        rb"(?im)^%b:(.*)" % name.encode(), header.partition(BLANK_LINE)[0]
    )
    return match and match[1].strip().decode(errors="replace")


def _read_gzip_record(
    stream: BinaryIO, offset: int, size: int
) -> tuple[bytes, int | None, bool]:
    """Return a gzip member's leading content, end offset and whether it is an intact WARC record.

    The end offset is None if the member is truncated or corrupt, including a checksum mismatch.
    """
    decompressor = zlib.decompressobj(31)
    header = b""
    end = offset
    try:
        for block in _blocks(stream, offset, size):
            end += len(block)
            while block and not decompressor.eof:
                # Decompress the header in small chunks to recover it even if later data is corrupt.
                in_header = BLANK_LINE not in header and len(header) < HEADER_BYTES
                content = decompressor.decompress(
                    block, 256 if in_header else BUFFER_BYTES
                )
                header, block = (
                    header + content * in_header,
                    decompressor.unconsumed_tail,
                )
            if decompressor.eof:
                return (
                    header,
                    end - len(decompressor.unused_data),
                    header.startswith(PLAIN_START),
                )
    except zlib.error:
        pass
    return header, None, False


def _read_plain_record(
    stream: BinaryIO, offset: int, size: int
) -> tuple[bytes, int | None, bool]:
    """Return an uncompressed record's header, end offset and whether it is intact.

    The end offset is None if the framing is invalid. The block digest is verified if it is present
    and uses a supported algorithm.
    """
    header = _read(stream, offset, HEADER_BYTES).partition(BLANK_LINE)[0]
    length = _get_header_field(header, "Content-Length") or ""
    if not header.startswith(PLAIN_START) or not re.fullmatch("[0-9]{1,18}", length):
        return header, None, False
    start = offset + len(header) + len(BLANK_LINE)
    end = start + int(length)
    if end > size or _read(stream, end, len(BLANK_LINE)) != BLANK_LINE:
        return header, None, False
    algorithm, _, expected = (
        (_get_header_field(header, "WARC-Block-Digest") or "").lower().partition(":")
    )
    intact = True
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = _hash_byte_range(stream, start, end, algorithm)
        encoded_digests = actual.hex(), base64.b32encode(
            actual
        ).decode().lower().rstrip("=")
        intact = expected.rstrip("=") in encoded_digests
    return header, end + len(BLANK_LINE), intact


def _find_next_record_start(
    stream: BinaryIO, position: int, size: int, compressed: bool
) -> int:
    """Return the offset of the first record at or after ``position``, or ``size`` if not found."""
    magic_bytes = GZIP_START if compressed else PLAIN_START
    while position < size:
        index = _read(stream, position, BLOCK_BYTES + len(magic_bytes)).find(
            magic_bytes
        )
        if index < 0:
            position += BLOCK_BYTES
        elif not compressed or _is_gzip_record_start(
            _read(stream, position + index, BLOCK_BYTES)
        ):
            return position + index
        else:
            position += index + 1
    return size


def _is_gzip_record_start(member: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(31).decompress(member, len(PLAIN_START)) == PLAIN_START
        )
    except zlib.error:
        return False
