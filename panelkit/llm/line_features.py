"""Per-text counts and features of non-blank lines, used by the quality rules."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from panelkit.llm.words import (
    Words,
    byte_hashes,
    bounds_to_segment_ids,
    range_hashes,
    segment_sums,
    window_starts,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

FEATURES = (
    "bias",
    "log_words",
    "log_word_length",
    "symbols_per_word",
    "exclamations_per_word",
    "capital_share",
    "digit_share",
    "ends_sentence",
    "echoed_share",
    "stutter_share",
    "is_duplicate",
    "is_first",
    "is_last",
)


class TextMetrics(NamedTuple):
    """Per-text counts, per-line features and word counts, and the bounds of each text's lines."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    line_words: np.ndarray
    bounds: np.ndarray


def _flag_duplicates(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hashes that occur more than once in their text, and those seen earlier."""
    codes, _ = pd.factorize(hashes.view(np.int64) + text_ids)
    is_new = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return np.bincount(codes)[codes] > 1, ~is_new


def _coverage_mask(n_words: int, starts: np.ndarray) -> np.ndarray:
    mask = np.zeros(n_words, bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def compute_text_metrics(texts: pa.Array) -> TextMetrics:
    """Compute text and line metrics, splitting words on ASCII whitespace and lines on ``\\n``."""
    words = Words.of(texts)
    hashes = words.hashes()
    breaks = words.line_breaks()
    raw_bytes = words.data.tobytes()
    first_words = words.starts.searchsorted(breaks)
    non_blank_lines = np.flatnonzero(np.diff(first_words))
    starts = breaks[non_blank_lines] + 1
    ends = breaks[non_blank_lines + 1]
    line_bounds = np.append(first_words[non_blank_lines], len(hashes))
    bounds = line_bounds.searchsorted(words.text_bounds)

    def count_bytes(byte_values: bytes | range) -> np.ndarray:
        mask = raw_bytes.translate(bytes(byte in byte_values for byte in range(256)))
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return positions.searchsorted(ends) - positions.searchsorted(starts)

    windows = window_starts(words.text_bounds, REPEAT_WINDOW)
    window_hashes = range_hashes(hashes, windows, windows + REPEAT_WINDOW)
    is_repeated, seen_before = _flag_duplicates(
        window_hashes, bounds_to_segment_ids(words.text_bounds)[windows]
    )
    text_ids = bounds_to_segment_ids(bounds)
    _, is_duplicate = _flag_duplicates(byte_hashes(words.data, starts, ends), text_ids)
    n_words = np.diff(line_bounds)
    n_symbols = count_bytes(SYMBOLS)
    continuation_bytes = count_bytes(range(0x80, 0xC0))
    n_chars = segment_sums(words.ends - words.starts, line_bounds) - continuation_bytes
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[line_bounds[:-1]] = False

    rates = {
        "symbols_per_word": np.minimum(n_symbols / n_words, 1),
        "exclamations_per_word": np.minimum(count_bytes(b"!") / n_words, 1),
        "capital_share": count_bytes(range(ord("A"), ord("Z") + 1)) / n_chars,
        "digit_share": count_bytes(b"0123456789") / n_chars,
        "echoed_share": segment_sums(
            _coverage_mask(len(hashes), windows[seen_before]), line_bounds
        )
        / n_words,
        "stutter_share": segment_sums(repeats_previous, line_bounds) / n_words,
    }
    # Rates are more informative for long lines. Weight them so short neighbours do not dominate.
    length_weight = np.sqrt(np.minimum(n_words, 200)) / 4
    features = {name: rate * length_weight for name, rate in rates.items()} | {
        "bias": np.ones(len(text_ids)),
        "log_words": np.log1p(np.minimum(n_words, 200)) / 4,
        "log_word_length": np.log(np.minimum(n_chars / n_words, 50) / 5),
        "ends_sentence": np.isin(
            words.data[words.ends[line_bounds[1:] - 1] - 1], list(b'.?!"')
        ),
        "is_duplicate": is_duplicate,
        "is_first": np.diff(text_ids, prepend=-1) != 0,
        "is_last": np.diff(text_ids, append=-1) != 0,
    }
    counts = {
        "n_words": np.diff(words.text_bounds),
        "word_chars": segment_sums(n_chars, bounds),
        "n_symbols": segment_sums(n_symbols, bounds),
        "n_dup_lines": segment_sums(is_duplicate, bounds),
        "n_repeat_words": segment_sums(
            _coverage_mask(len(hashes), windows[is_repeated]), words.text_bounds
        ),
    }
    return TextMetrics(
        counts, np.column_stack([features[name] for name in FEATURES]), n_words, bounds
    )
