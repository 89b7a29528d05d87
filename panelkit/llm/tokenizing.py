"""Token ids for the texts of a task, from a vocabulary file of the ``tokenizers`` library."""

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from panelkit.llm.words import Words, lengths_to_bounds, concat_ranges

# Together these hold a worker's memory of words at about 90 MB.
CACHED_WORDS = 1 << 22
CACHED_IDS = 1 << 23

# A character that text hardly ever holds, which marks where a word ends among many.
MARKER = "\x01"


class Encoder:
    """Encodes texts without special tokens, padding or truncation.

    Where the tokenizer drops white space, a text's ids are those of its words one after the other.
    Then only the words that are not in a cache of fixed size go through the tokenizer.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._marker = self._encode([MARKER])[0]
        probe = f" It's  a\tprobe,\n{MARKER} 12\x0b3\x0c.\r. "
        self._by_word = len(self._marker) == 1 and np.array_equal(
            self._encode([probe])[0], self._encode(probe.split())[0]
        )
        self._words = np.zeros(CACHED_WORDS, np.uint64)
        self._spans = np.zeros((CACHED_WORDS, 2), np.int32)
        self._ids = np.zeros(CACHED_IDS, "<u4")
        self._n_ids = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the bounds of each text among them."""
        if not self._by_word:
            return self._encode(texts.to_pylist())
        words = Words.of(texts)
        codes, distinct = pd.factorize(words.hashes())
        example = np.empty(len(distinct), np.int64)
        example[codes] = np.arange(len(codes))
        starts, lengths = self._look_up(words, distinct, example).take(codes, axis=0).T
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[words.text_bounds],
        )

    def _look_up(
        self, words: Words, hashes: np.ndarray, example: np.ndarray
    ) -> np.ndarray:
        """The start and length in ``_ids`` of each distinct word, encoding the unknown ones."""
        if self._n_ids >= CACHED_IDS:
            self._words[:], self._n_ids = 0, 0
        slots = hashes.view(np.int64) & (CACHED_WORDS - 1)
        spans = self._spans.take(slots, axis=0)
        new = np.flatnonzero(self._words[slots] != hashes)
        data, at = words.data.tobytes(), example[new]
        spelled = zip(words.starts[at].tolist(), words.ends[at].tolist())
        ids, bounds = self._encode_words(
            [data[start:end].decode() for start, end in spelled]
        )

        end = self._n_ids + len(ids)
        if end > len(self._ids):
            self._ids = np.pad(self._ids, (0, end - len(self._ids)))
        self._ids[self._n_ids : end] = ids
        spans[new] = np.column_stack([self._n_ids + bounds[:-1], np.diff(bounds)])
        self._n_ids = end
        self._words[slots[new]] = hashes[new]
        cached = new[self._words[slots[new]] == hashes[new]]
        self._spans[slots[cached]] = spans[cached]
        return spans

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_encode`, but many words share a call and markers part their ids."""
        groups = ([*words[at : at + 256], ""] for at in range(0, len(words), 256))
        ids, _ = self._encode([f" {MARKER} ".join(group) for group in groups])
        markers = np.flatnonzero(ids == self._marker)
        if len(markers) != len(words):
            return self._encode(words)
        return np.delete(ids, markers), np.append(0, markers - np.arange(len(markers)))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A batch of several texts would be spread over a thread per core of the machine, in every
        # task, and a worker never gets back the memory of those threads.
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), "<u4"), lengths_to_bounds(
            list(map(len, ids))
        )
