"""Vectorized word splitting and hashing for batches of texts within a Spark task."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.llm.frames import sanitize_text

# Approximate amount of text a task processes at a time. Longer texts are not split.
CHUNK_BYTES = 1 << 19

# Lookup tables for bytes.translate that flag which bytes count as part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(MIX_1)
    values ^= values >> 27
    values *= np.uint64(MIX_2)
    values ^= values >> 31
    return values


def lengths_to_bounds(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_bounds(values)[bounds])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range.

    ``data`` must have at least seven bytes of padding after the last range.
    """
    unaligned = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        block_bytes = unaligned[positions] << (64 - 8 * np.minimum(remaining, 8))
        return mix64(block_bytes + remaining * np.uint64(GOLDEN))

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    multi_block_ids = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[multi_block_ids] - 1) >> 3
    range_ids = np.repeat(multi_block_ids, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        range_ids,
        hash_blocks(starts[range_ids] + offsets, lengths[range_ids] - offsets),
    )
    return hashes


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN
) -> np.ndarray:
    """Compute a polynomial hash of each range of ``hashes``.

    ``base`` must be odd. Different bases give different hash functions.
    """
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    inverses = np.full(len(hashes) + 1, pow(base, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every sliding window of ``width`` elements that fits in one segment."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


class Words(NamedTuple):
    """Words stored as byte ranges of ``data``, a buffer of newline-delimited texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split texts into maximal runs of the bytes flagged in ``word_bytes``. Nulls are not allowed."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b"\n".join([b"", *encoded, b" " * 8])
        word_mask = np.frombuffer(joined.translate(word_bytes), bool)
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        text_starts = lengths_to_bounds([len(text) + 1 for text in encoded])
        return cls(
            np.frombuffer(joined, np.uint8),
            starts,
            ends,
            starts.searchsorted(text_starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return byte_hashes(self.data, self.starts, self.ends)

    def line_breaks(self) -> np.ndarray:
        """Return the offset of each newline, including those before and after every text."""
        return np.flatnonzero(self.data == ord("\n"))


class Vocabulary:
    """A small set of hashes, optimized for bulk lookups that mostly miss."""

    MASK = (1 << 18) - 1

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self._possible = np.zeros(self.MASK + 1, bool)
        self._possible[self.hashes & self.MASK] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of matching hashes and their indices in :attr:`hashes`."""
        positions = np.flatnonzero(self._possible[hashes.view(np.int64) & self.MASK])
        vocab_indices = self.hashes.searchsorted(hashes[positions], "right") - 1
        is_match = self.hashes[vocab_indices] == hashes[positions]
        return positions[is_match], vocab_indices[is_match]


def normalize_punctuation(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII characters other than letters, numbers and combining marks with commas."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", ",")


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch of texts into one or more slices of about ``size`` bytes each."""
    chunk_ids = lengths_to_bounds(pc.binary_length(texts).to_numpy() + 256)[:-1] // size
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, size: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column in chunks, producing one value per row."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks(texts, size)])

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        sanitize_text()
    )
