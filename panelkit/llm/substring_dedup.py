"""Deduplicate substrings by grouping on the digests of normalised text units.

Units are lines or paragraphs. These alone would miss a passage pasted into the middle of a line,
so selected word n-grams are also treated as units. Selection depends only on content (winnowing,
Schleimer et al., SIGMOD 2003), so every copy of a long passage yields the same n-grams.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.frames import (
    DOC_KEY_COLUMNS,
    intermediate_tables,
    select_key_and_text,
    sanitize_text,
    join_findings,
)
from panelkit.llm.words import (
    ALPHANUMERIC,
    GOLDEN,
    MIX_1,
    Words,
    byte_hashes,
    chunks,
    normalize_punctuation,
    range_hashes,
    window_starts,
)
from panelkit.sources.scratch import materialize_to_parquet

DIGEST_COLUMNS = ["digest", "second_digest"]
UNITS_SCHEMA = (
    "doc_rank long, doc_hash long, digest long, second_digest long, first int, end int"
)

# Minimum number of line breaks between two words that marks a unit boundary.
NEWLINES_BY_UNIT = {"line": 1, "paragraph": 2}

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SPAN_ARROW_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
RESULT_ARROW_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(SPAN_ARROW_TYPE))]
)
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 36,
    passage_words: int | None = 50,
) -> DataFrame:
    """Remove from ``text`` every span of duplicate units that is at least ``min_words`` long.

    ``unit`` is ``line`` or ``paragraph`` (delimited by blank lines). Matching ignores case,
    punctuation and spacing. The first occurrence of a unit is kept, ordered by document rank and
    then by position. ``min_words=1`` removes every later occurrence; the default preserves short
    common phrases.

    A duplicate passage of ``passage_words`` words is detected at any offset and removed, except
    for at most ``passage_words - min_words`` words at either end. Pass ``None`` to match whole
    units only.

    Adds ``removed_spans``, the ``start`` and exclusive ``end`` of each span in code points of the
    original text, and ``n_removed_chars``. A null text stays null, and a fully duplicated text
    becomes empty.
    """
    if unit not in NEWLINES_BY_UNIT:
        raise ValueError(f"unit must be one of {', '.join(NEWLINES_BY_UNIT)}")
    if min_words < 1 or (passage_words is not None and passage_words < min_words):
        raise ValueError("min_words must be at least 1 and at most passage_words")
    hash_units = partial(
        _hash_units,
        n_breaks=NEWLINES_BY_UNIT[unit],
        width=min_words,
        passage=passage_words,
    )
    with intermediate_tables() as materialize:
        units = materialize(
            select_key_and_text(docs)
            .withColumn("text", sanitize_text())
            .mapInArrow(hash_units, UNITS_SCHEMA)
        )
        # The first 64 bits of the digest are enough to filter out the many units that occur once.
        duplicate_digests = materialize(
            units.groupBy("digest").count().filter("count > 1").select("digest")
        )
        candidates = materialize(units.join(duplicate_digests, "digest", "left_semi"))
        position = F.struct(*DOC_KEY_COLUMNS, "first")
        first_occurrences = materialize(
            candidates.groupBy(*DIGEST_COLUMNS).agg(F.min(position).alias("earliest"))
        )
        duplicates = candidates.join(first_occurrences, DIGEST_COLUMNS).filter(
            position != F.col("earliest")
        )
        duplicates = materialize_to_parquet(
            duplicates.select(*DOC_KEY_COLUMNS, "first", "end")
        )

    duplicates_by_doc = duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        F.expr("sort_array(collect_set(array(first, end))) AS units"),
        F.expr("sum(end - first) AS n_words"),
    )

    @F.arrow_udf(f"text string, spans {SPANS_SCHEMA}")
    def remove_units(texts: pa.Array, units: pa.Array) -> pa.Array:
        results = (
            (
                _remove_word_ranges(
                    text.as_py(), _merge_word_ranges(ranges.as_py(), min_words)
                )
                if ranges.is_valid
                else (None, [])
            )
            for text, ranges in zip(texts, units)
        )
        return pa.array(results, RESULT_ARROW_TYPE, size=len(texts))

    def build_columns(finding: Column) -> dict[str, Column]:
        result = remove_units(
            F.when(finding.isNotNull(), sanitize_text()), finding.units
        )
        n_removed_chars = F.aggregate(
            result.spans, F.lit(0), lambda acc, span: acc + span.end - span.start
        )
        return {
            "text": F.when(n_removed_chars > 0, result.text).otherwise(F.col("text")),
            "removed_spans": result.spans,
            "n_removed_chars": n_removed_chars,
        }

    return join_findings(
        docs, duplicates_by_doc.filter(F.col("n_words") >= min_words), build_columns
    )


def _hash_units(
    batches: Iterator[pa.RecordBatch], n_breaks: int, width: int, passage: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield each unit's 128-bit digest and its half-open word range ``[first, end)``."""
    for batch in batches:
        for rows in chunks(batch["text"]):
            words = Words.of(pc.utf8_lower(normalize_punctuation(batch["text"][rows])))
            hashes = _hashes_without_punctuation(words)
            newline_counts = np.bincount(words.starts.searchsorted(words.line_breaks()))
            bounds = np.union1d(
                np.flatnonzero(newline_counts >= n_breaks), words.text_bounds
            )
            ngram_starts = (
                _winnow(hashes, words.text_bounds, width, passage)
                if passage
                else bounds[:0]
            )
            starts, ends = np.append(bounds[:-1], ngram_starts), np.append(
                bounds[1:], ngram_starts + width
            )
            text_indices = words.text_bounds.searchsorted(starts, "right") - 1
            columns = [batch[name][rows].take(text_indices) for name in DOC_KEY_COLUMNS]
            columns += [
                range_hashes(hashes, starts, ends, base).view("i8")
                for base in (GOLDEN, MIX_1)
            ]
            columns += [
                (offsets - words.text_bounds[text_indices]).astype(np.int32)
                for offsets in (starts, ends)
            ]
            yield pa.record_batch(
                columns, names=[*DOC_KEY_COLUMNS, *DIGEST_COLUMNS, "first", "end"]
            )


def _hashes_without_punctuation(words: Words) -> np.ndarray:
    raw = words.data.tobytes()
    punctuation = bytes(byte for byte in range(33, 127) if not ALPHANUMERIC[byte])
    is_punctuation = np.frombuffer(
        raw.translate(bytes(byte in punctuation for byte in range(256))), bool
    )
    removed_offsets = np.flatnonzero(is_punctuation)
    stripped = np.frombuffer(raw.translate(None, punctuation), np.uint8)
    starts, ends = (
        offsets - removed_offsets.searchsorted(offsets)
        for offsets in (words.starts, words.ends)
    )
    return np.where(
        ends > starts, byte_hashes(stripped, starts, ends), np.uint64(GOLDEN)
    )


def _winnow(
    hashes: np.ndarray, text_bounds: np.ndarray, width: int, passage: int
) -> np.ndarray:
    """Return the start of the minimum-hash ``width``-gram in each window of ``passage`` words."""
    passage_starts = window_starts(text_bounds, passage)
    if not len(passage_starts):
        return passage_starts
    starts = np.arange(len(hashes) - width + 1)
    hash_windows = sliding_window_view(
        range_hashes(hashes, starts, starts + width), passage - width + 1
    )
    selected_starts = passage_starts + hash_windows.argmin(axis=1)[passage_starts]
    return selected_starts[np.diff(selected_starts, prepend=-1) > 0]


def _merge_word_ranges(word_ranges: list[list[int]], min_words: int) -> list[list[int]]:
    """Merge sorted ranges that overlap or are adjacent, keeping those of at least ``min_words``."""
    merged = word_ranges[:1]
    for first, end in word_ranges[1:]:
        if first > merged[-1][1]:
            merged.append([first, end])
        else:
            merged[-1][1] = max(merged[-1][1], end)
    return [[first, end] for first, end in merged if end - first >= min_words]


def _remove_word_ranges(
    text: str, word_ranges: list[list[int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the given word ranges, and return the remaining text and removed character spans.

    Of the two separators around an interior range, the one with more line breaks is kept.
    """
    word_spans = [
        (0, 0),
        *(word.span() for word in WORD_PATTERN.finditer(text)),
        (len(text), len(text)),
    ]
    removed_spans = []
    for first, end in word_ranges:
        prev_end, start, stop, next_start = (
            word_spans[first][1],
            word_spans[first + 1][0],
            word_spans[end][1],
            word_spans[end + 1][0],
        )
        if prev_end == 0 or next_start == len(text):
            removed_spans.append((prev_end, next_start))
        elif text.count("\n", prev_end, start) < text.count("\n", stop, next_start):
            removed_spans.append((prev_end, stop))
        else:
            removed_spans.append((start, next_start))
    bounds = [0, *(offset for span in removed_spans for offset in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        removed_spans,
    )
