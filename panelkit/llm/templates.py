"""Tokenize texts into templates, replacing numbers, names and units with typed slots."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelkit.llm.words import (
    ALPHANUMERIC,
    Vocabulary,
    Words,
    lengths_to_bounds,
    mix64,
    normalize_punctuation,
    range_hashes,
    window_starts,
)

WORD, NAME, NUMBER, UNIT, PRONOUN = range(5)
KIND_BITS = 3

# English words whose token kind cannot be inferred from their first character. The WORD entries
# often start a sentence, where capitalisation must not classify them as names.
KNOWN_WORDS = {
    WORD: "a after all an and as at before but by each every find for from given how if in is it of"
    " on one the then there they this to what when where which who why with",
    NUMBER: "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety"
    " hundred thousand million billion dozen",
    UNIT: "mm cm m km meter meters metre metres kilometers kilometres inch inches foot feet yard"
    " yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons"
    " ml liter liters litre litres gallon gallons second seconds minute minutes hour hours day days"
    " week weeks month months year years mph cent cents dollar dollars euro euros percent degrees",
    PRONOUN: "he him his himself she her hers herself",
}


class Tokens(NamedTuple):
    """A tokenized batch of texts. Slot values store their kind in the low bits; words have 0."""

    hashes: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


class Windows(NamedTuple):
    """Start offsets and hashes of the sliding windows of ``width`` tokens in one tokenization."""

    verbatim: bool
    tokens: Tokens
    width: int
    starts: np.ndarray
    digests: np.ndarray


class TemplateTokenizer:
    """Tokenizes texts both verbatim and as templates, ignoring case and punctuation.

    A number starts with a digit or is spelled out, and a name starts with a capital letter.
    Adjacent slots of the same kind, as in "1,250.50" or "Mary Ann", are merged. Pronouns are also
    slots because they change with the names.
    """

    def __init__(self) -> None:
        known_words = Words.of(pa.array(KNOWN_WORDS.values()))
        hashes = known_words.hashes()
        self._known = Vocabulary(hashes)
        self._kinds = np.repeat(list(KNOWN_WORDS), np.diff(known_words.text_bounds))[
            hashes.argsort()
        ]

    def read(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the verbatim tokens and the template tokens."""
        texts = normalize_punctuation(texts)
        original, lowercased = (
            Words.of(variant, ALPHANUMERIC) for variant in (texts, pc.utf8_lower(texts))
        )
        hashes = lowercased.hashes()
        first_bytes = original.data[original.starts]
        is_capitalized = first_bytes != lowercased.data[lowercased.starts]
        multibyte_indices = np.flatnonzero(first_bytes >= 0xC0)
        second_bytes = (
            variant.data[variant.starts[multibyte_indices] + 1]
            for variant in (original, lowercased)
        )
        is_capitalized[multibyte_indices] |= np.not_equal(*second_bytes)
        kinds = np.where(first_bytes <= ord("9"), NUMBER, is_capitalized * NAME).astype(
            np.uint8
        )
        positions, vocab_ids = self._known.find(hashes)
        kinds[positions] = self._kinds[vocab_ids]

        is_token_start = np.append((kinds == WORD) | (kinds != np.roll(kinds, 1)), True)
        is_token_start[lowercased.text_bounds] = True
        token_bounds = np.flatnonzero(is_token_start)
        template_hashes = hashes[token_bounds[:-1]]
        kinds = kinds[token_bounds[:-1]]
        slots = np.flatnonzero(kinds)
        values = np.zeros(len(kinds), np.int64)
        value_hashes = range_hashes(
            hashes, token_bounds[slots], token_bounds[slots + 1]
        ).view(np.int64)
        values[slots] = value_hashes << KIND_BITS | kinds[slots]
        template_hashes[slots] = mix64(kinds[slots].astype(np.uint64))
        return (
            Tokens(hashes, np.zeros(len(hashes), np.int64), lowercased.text_bounds),
            Tokens(
                template_hashes,
                values,
                token_bounds.searchsorted(lowercased.text_bounds),
            ),
        )

    def windows(self, texts: pa.Array, widths: Sequence[int]) -> Iterator[Windows]:
        """Yield all windows of the given widths, for both verbatim and template tokens."""
        for verbatim, tokens in zip((True, False), self.read(texts)):
            for width in widths:
                starts = window_starts(tokens.bounds, width)
                digests = range_hashes(tokens.hashes, starts, starts + width).view(
                    np.int64
                )
                yield Windows(verbatim, tokens, width, starts, digests + verbatim)


def build_window_columns(
    windows: Windows, selection: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Build columns for the selected windows in which at least half the tokens are plain words.

    Windows that are mostly slots are dropped because they would match almost any text.
    """
    tokens = windows.tokens
    starts = windows.starts[selection]
    values = tokens.values[starts[:, None] + np.arange(windows.width)]
    is_informative = 2 * np.count_nonzero(values, axis=1) <= windows.width
    starts = starts[is_informative]
    text_indices = tokens.bounds.searchsorted(starts, "right") - 1
    bounds = lengths_to_bounds(np.full(len(starts), windows.width))
    return {
        "text": text_indices,
        "digest": windows.digests[selection][is_informative],
        "position": starts - tokens.bounds[text_indices],
        "slots": pa.ListArray.from_arrays(bounds, values[is_informative].ravel()),
        "n_tokens": np.diff(tokens.bounds)[text_indices],
        "verbatim": np.full(len(starts), windows.verbatim),
    }
