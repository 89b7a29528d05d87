"""Build training sequences that need no padding and never cross document boundaries.

Each document is split by the binary decomposition of its length: 13 tokens become pieces of 8, 4
and 1. Each piece is one sequence, and pieces of equal length form a bucket from which batches are
drawn (dataset decomposition, Pouransari et al., NeurIPS 2024).
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.frames import sanitize_text
from panelkit.llm.prefix_sums import prefix_sums, unpack_rows
from panelkit.llm.tokenizing import Encoder
from panelkit.llm.words import lengths_to_bounds, chunks

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def decompose(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split it into pieces with power-of-two lengths.

    Each piece has its document's ``doc_id`` and ``doc_tokens``, its ``start`` offset in the
    document, its ``length`` and its ``ids`` as little-endian unsigned 32-bit integers. Pieces are
    emitted longest first, starting with as many of ``max_length`` as fit. A null or empty text
    yields one piece containing only ``end_id``. A null ``doc_id`` is preserved, duplicate rows are
    split independently, and other columns are dropped.

    ``tokenizer_file`` is read on the driver, so executors do not need a copy.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so the encoder and its cache are reused too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in batches:
            for rows in chunks(batch["text"]):
                ids, bounds = tokenizer_broadcast.value["encoder"](batch["text"][rows])
                terminated_ids = np.insert(ids, bounds[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    terminated_ids,
                    np.diff(bounds) + 1,
                    max_length,
                )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    powers = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_lengths[:, None] // powers
    piece_counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts.sum(axis=1))
    piece_lengths = np.repeat(np.tile(powers, len(doc_lengths)), piece_counts.ravel())
    bounds = lengths_to_bounds(piece_lengths)
    buffers = [
        None,
        pa.py_buffer((ids.itemsize * bounds).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": bounds[:-1] - lengths_to_bounds(doc_lengths)[doc_indices],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
        }
    )


def bucket_sequences(pieces: DataFrame, batch_tokens: int = 1 << 19) -> DataFrame:
    """Treat each piece as a sequence, and group sequences of equal length into batches.

    Adds ``sequence_id``, consecutive from 0 with the shortest sequences first; ``offset``, always
    0; ``bucket``, the log2 of the length; and ``batch``, numbered within the bucket. Every batch
    except a bucket's last holds as many sequences as fit in ``batch_tokens``, and at least one.
    Sequences are shuffled deterministically within each bucket so that batches mix documents.
    """
    ranked = prefix_sums(
        pieces, ["length", F.xxhash64("doc_id", "start")], F.col("length")
    )
    # Safe to broadcast: there is only one bucket per power of two.
    bucket_offsets = F.broadcast(
        ranked.groupBy("amount").agg(F.min("rank").alias("first"))
    )
    return unpack_rows(
        ranked.join(bucket_offsets, "amount"),
        sequence_id=F.col("rank"),
        offset=F.lit(0).cast("long"),
        bucket=F.bit_count(F.col("amount") - 1),
        batch=F.expr(f"(rank - first) DIV greatest({batch_tokens} DIV amount, 1)"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``bucket`` and sorted by ``sequence_id``."""
    sort_columns = ["bucket", "sequence_id"]
    ordered = sequences.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    ordered.write.partitionBy("bucket").parquet(path)
