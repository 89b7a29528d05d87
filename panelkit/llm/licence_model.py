"""A paragraph classifier for licence families: logistic regression on word n-grams."""

import random
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelkit.llm import licence_texts as wording
from panelkit.llm.fitting import minimise, sigmoid
from panelkit.llm.words import (
    ALPHANUMERIC,
    Vocabulary,
    Words,
    mix64,
    normalize_punctuation,
)

UNKNOWN = "unknown"
FAMILIES = sorted({*wording.NAMES, *wording.NOTICES})
CLASSES = [*FAMILIES, UNKNOWN]
TEMPLATES = [
    (family, text)
    for family in FAMILIES
    for text in (*wording.NAMES.get(family, ()), *wording.NOTICES.get(family, ()))
]

# Unigrams often match by chance, so training scales them by this factor relative to longer n-grams.
SINGLE_WORD_SCALE = 0.15

Example = tuple[str, set[str]]


def _hash_ngrams(paragraphs: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the unigram, bigram and trigram hashes starting at each word, and paragraph bounds.

    An n-gram that would cross a paragraph boundary gets a hash of 0.
    """
    words = Words.of(pc.utf8_lower(normalize_punctuation(paragraphs)), ALPHANUMERIC)
    ngrams = [words.hashes()]
    bounds = words.text_bounds
    for shift in (1, 2):
        extended = (mix64(ngrams[-1]) + np.roll(ngrams[0], -shift)) * (ngrams[-1] != 0)
        extended[bounds[bounds >= shift] - shift] = 0
        ngrams.append(extended)
    return ngrams, bounds


class LicenceModel:
    """Calibrated one-vs-rest logistic regression over the licence families and an unknown class.

    The model is multi-label, as a paragraph may name two licences. Features are limited to
    n-grams of the reference texts, so ordinary prose has few regardless of its length.
    """

    def __init__(self) -> None:
        names = [
            name for aliases in wording.NAMES.values() for name in aliases
        ] + wording.OTHER_NAMES
        reference_texts = [text for _, text in TEMPLATES] + wording.HARD_NEGATIVES
        reference_texts += [
            name + version for name in names for version in wording.VERSION_SUFFIXES
        ]
        reference_texts += [
            part
            for template in wording.STATEMENT_TEMPLATES
            for part in template.split("{}")
        ]
        (unigrams, bigrams, trigrams), bounds = _hash_ngrams(pa.array(reference_texts))
        ngrams = np.concatenate([unigrams, bigrams, trigrams])
        self.vocabulary = Vocabulary(ngrams[ngrams != 0])
        self._scales = np.where(
            np.isin(self.vocabulary.hashes, unigrams), SINGLE_WORD_SCALE, 1
        )
        self.templates = [
            (family, np.unique(self.vocabulary.find(bigrams[start:end])[1]))
            for (family, _), start, end in zip(TEMPLATES, bounds, bounds[1:])
        ]
        self.weights = np.zeros((len(self.vocabulary.hashes), len(CLASSES)))
        self.bias = np.zeros(len(CLASSES))

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (paragraph index, feature ID) pairs as two arrays."""
        ngrams, bounds = _hash_ngrams(paragraphs)
        starts, matches = np.arange(bounds[-1]), []
        # An n-gram can be in the vocabulary only if its prefix is.
        for hashes in ngrams:
            in_vocab, feature_ids = self.vocabulary.find(hashes[starts])
            starts = starts[in_vocab]
            matches.append(
                (bounds.searchsorted(starts, "right") - 1) * len(self.weights)
                + feature_ids
            )
        flat_indices = np.sort(np.concatenate(matches))
        return np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self.weights)
        )

    def log_odds(
        self, n_paragraphs: int, rows: np.ndarray, feature_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the log-odds for each paragraph and class from the output of :meth:`features`."""
        sums = [
            np.bincount(rows, column[feature_ids], n_paragraphs)
            for column in self.weights.T
        ]
        return np.column_stack(sums) + self.bias

    def template_share(self, family: str, feature_ids: np.ndarray) -> float:
        """Return the highest fraction of any ``family`` template's bigrams found in a paragraph."""
        shares = (
            np.isin(bigrams, feature_ids).mean()
            for label, bigrams in self.templates
            if label == family
        )
        return float(max(shares, default=0))

    def fit(self, examples: Sequence[Example], l2_penalty: float = 0.02) -> None:
        """Fit the weights by maximum likelihood with L2 regularization."""
        paragraphs, targets = _examples_to_arrays(examples)
        design_matrix = np.zeros((len(examples), len(self.weights) + 1), np.float32)
        rows, feature_ids = self.features(paragraphs)
        design_matrix[rows, feature_ids], design_matrix[:, -1] = (
            self._scales[feature_ids],
            1,
        )

        def gradient(weights: np.ndarray) -> np.ndarray:
            errors = sigmoid(design_matrix @ weights.astype(np.float32)) - targets
            return design_matrix.T @ errors + l2_penalty * weights

        fitted = minimise(
            gradient, np.vstack([self.weights, self.bias - 4]), steps=150, rate=0.5
        )
        self.weights, self.bias = fitted[:-1] * self._scales[:, None], fitted[-1]

    def calibrate(self, held_out: Sequence[Example]) -> None:
        """Calibrate each class's probabilities on held-out examples using Platt scaling."""
        paragraphs, targets = _examples_to_arrays(held_out)
        scores = self.log_odds(len(held_out), *self.features(paragraphs))
        # Platt's target smoothing: the smaller the sample, the further targets are from 0 and 1.
        n_positive = targets.sum(axis=0)
        targets = np.where(
            targets, 1 - 1 / (n_positive + 2), 1 / (len(targets) - n_positive + 2)
        )

        def gradient(params: np.ndarray) -> np.ndarray:
            errors = sigmoid(scores * params[0] + params[1]) - targets
            return np.stack([(errors * scores).sum(axis=0), errors.sum(axis=0)])

        slope, intercept = minimise(
            gradient, np.outer([1, 0], np.ones(len(CLASSES))), 150, 0.05
        )
        self.weights, self.bias = self.weights * slope, self.bias * slope + intercept


def _examples_to_arrays(examples: Sequence[Example]) -> tuple[pa.Array, np.ndarray]:
    targets = [[name in labels for name in CLASSES] for _, labels in examples]
    return pa.array([text for text, _ in examples]), np.array(targets, np.float32)


def _build_hard_negatives() -> tuple[list[str], list[str]]:
    """Return the unigrams of all licence names and the bigrams of three-word names.

    Bigrams that are licence names themselves are excluded.
    """
    tokenized = [
        re.findall(r"\w+", name.lower())
        for aliases in wording.NAMES.values()
        for name in aliases
    ]
    bigrams = {
        " ".join(tokens[i : i + 2])
        for tokens in tokenized
        if len(tokens) == 3
        for i in (0, 1)
    }
    return sorted(set().union(*tokenized)), sorted(
        bigrams - set(map(" ".join, tokenized))
    )


def make_examples(
    prose: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate labelled paragraphs of up to two licence statements, some mixed with ``prose``."""
    patterns = [
        "licen[cs]",
        "copyright",
        *(re.escape(text.rstrip(".")) for _, text in TEMPLATES),
    ]
    licence_regex = re.compile("|".join(patterns).lower())
    prose = [
        text
        for text in prose
        if text.split() and not licence_regex.search(text.lower())
    ]
    prose += wording.HARD_NEGATIVES
    name_unigrams, name_bigrams = _build_hard_negatives()
    rng = random.Random(seed)

    def sample_statement(family: str) -> str:
        names = wording.NAMES.get(family, [])
        notices = wording.NOTICES.get(family, [])
        if family == UNKNOWN:
            names = [rng.choice(wording.OTHER_NAMES), "Unheard-of License"]
        text = rng.choice(names + notices)
        if text in names:
            return rng.choice(wording.STATEMENT_TEMPLATES).format(
                text + rng.choice(wording.VERSION_SUFFIXES)
            )
        return " ".join(
            word for word in text.split() if len(text) < 80 or rng.random() > 0.05
        )

    examples = []
    for _ in range(n_examples):
        n_statements = rng.choices([0, 1, 2], [4, 5, 1])[0]
        labels = [UNKNOWN] if rng.random() < 0.1 else rng.sample(FAMILIES, n_statements)
        parts = [sample_statement(family) for family in labels]
        parts += rng.choices(
            prose, k=rng.choice([0, 0, 1, 6] if labels else [0, 1, 1, 12])
        )
        if rng.random() < 0.3:
            parts.append(
                " etc. ".join(rng.sample(name_unigrams, rng.randint(2, 25))) + " etc."
            )
        if rng.random() < 0.3:
            parts.append(f"see {rng.choice(name_bigrams)} etc.")
        if not parts or rng.random() < 0.05:
            parts.append(rng.choice(wording.HARD_NEGATIVES))
        examples.append((" ".join(rng.sample(parts, len(parts))), set(labels)))
    return examples
