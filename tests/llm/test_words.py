"""Tests for the vectorised text helpers against Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm.words import Vocabulary, Words, chunks, range_hashes, window_starts

TEXTS_STRATEGY = st.lists(st.text("ab é\x00\n\t\x0b", max_size=60), max_size=6)
HYPOTHESIS_SETTINGS = settings(database=None, deadline=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_hashes_match_iff_ngrams_are_equal(texts):
    token_lists = [text.encode().split() for text in texts]
    words = Words.of(pa.array(texts, pa.string()))
    assert np.diff(words.text_bounds).tolist() == list(map(len, token_lists))
    for width in (1, 3):
        ngrams = [
            tuple(tokens[i : i + width])
            for tokens in token_lists
            for i in range(len(tokens) - width + 1)
        ]
        starts = window_starts(words.text_bounds, width)
        hashes = range_hashes(words.hashes(), starts, starts + width).tolist()
        pairs = set(zip(ngrams, hashes, strict=True))
        assert len(pairs) == len(set(ngrams)) == len(set(hashes))


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_chunks_cover_every_text_once(texts):
    slices = list(chunks(pa.array(texts, pa.string()), size=500))
    assert (
        slices and [text for row_slice in slices for text in texts[row_slice]] == texts
    )


def test_vocabulary_lookup_ignores_unknown_hashes():
    vocabulary = Vocabulary(np.array([7 + 2**40, 2**63 + 1, 9], np.uint64))
    positions, vocab_indices = vocabulary.find(
        np.array([7, 9, 1, 2**63 + 1, 2**64 - 1], np.uint64)
    )
    assert (positions.tolist(), vocab_indices.tolist()) == ([1, 3], [0, 2])
