"""MinHash signatures for estimating the weighted Jaccard similarity of weighted sets.

Implements BagMinHash (Ertl, KDD 2018) with integer weight levels. Each level of each element has a
Poisson process of rate 1, whose points are assigned to random signature components. A component
stores the minimum arrival time across all levels up to each element's weight.

Levels are not simulated individually. They form a hierarchy of ranges (0, 1], (1, 2], (2, 4],
(4, 8] and so on, each with one process at the combined rate of its levels. A point is assigned to a
level by random bisection of the range. A process stops once its time exceeds every component's
value, so the cost is logarithmic in the weight.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from panelkit.llm.words import (
    GOLDEN,
    Words,
    lengths_to_bounds,
    mix64,
    bounds_to_segment_ids,
    range_hashes,
    concat_ranges,
)

# Points sampled per step: large enough to amortize NumPy overhead, small enough for the CPU cache.
POINTS_PER_STEP = 1 << 14


class Bags(NamedTuple):
    """Weighted sets stored as flat arrays of distinct element hashes and positive weights."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> "Bags":
        """Count each text's lowercased ``width``-word shingles. A shorter text is one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        n_words = np.diff(words.text_bounds)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        starts = concat_ranges(words.text_bounds[:-1], n_shingles)
        text_ids = bounds_to_segment_ids(lengths_to_bounds(n_shingles))
        hashes = range_hashes(
            words.hashes(), starts, starts + np.minimum(n_words, width)[text_ids]
        )
        codes, _ = pd.factorize(hashes.view(np.int64) + text_ids)
        first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        return cls(
            hashes[first_idx],
            np.bincount(codes),
            first_idx.searchsorted(lengths_to_bounds(n_shingles)),
        )

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand to sets with one member per unit of weight, preserving Jaccard similarity."""
        members = concat_ranges(self.elements.view(np.int64), self.weights)
        return members, lengths_to_bounds(self.weights)[self.bounds]


def compute_signatures(bags: Bags, n_components: int) -> np.ndarray:
    """Return a row of ``n_components`` minimum arrival times per bag, infinite for empty bags."""
    n_ranges = np.frexp(bags.weights - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(n_ranges)), n_ranges)
    depth = concat_ranges(0, n_ranges)
    range_starts = (1 << depth) >> 1
    rates = np.maximum(range_starts, 1)
    residual_weights = bags.weights[element_idx] - range_starts
    seeds = mix64(bags.elements[element_idx] + depth.view(np.uint64))
    bag_ids = bounds_to_segment_ids(bags.bounds)[element_idx]

    signatures = np.full((len(bags.bounds) - 1, n_components), np.inf)
    active = np.arange(len(seeds))
    last_times = np.zeros(len(seeds))
    n_sampled = 0
    while len(active):
        n_points = min(1 + POINTS_PER_STEP // len(active), n_components)
        counters = np.arange(n_sampled, n_sampled + n_points, dtype=np.uint64)[:, None]
        bits = mix64(seeds[active] + counters * np.uint64(GOLDEN))
        times = np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40) / -rates[active]
        times[0] += last_times
        times = times.cumsum(axis=0) if n_points > 1 else times
        last_times = times[-1].copy()

        partial_idx = np.flatnonzero(residual_weights[active] < rates[active])
        levels = mix64(bits[:, partial_idx]).view(np.int64) & (
            rates[active[partial_idx]] - 1
        )
        times[:, partial_idx] = np.where(
            levels < residual_weights[active[partial_idx]],
            times[:, partial_idx],
            np.inf,
        )
        component_idx = (bits.view(np.int64) & 0xFFFFFF) * n_components >> 24
        flat_idx = bag_ids[active] * n_components + component_idx
        np.minimum.at(signatures.ravel(), flat_idx.ravel(), times.ravel())

        can_improve = last_times < signatures.max(axis=1)[bag_ids[active]]
        active = active[can_improve]
        last_times = last_times[can_improve]
        n_sampled = n_sampled + n_points
    # Cast to float32 to mask last-digit differences in logarithms across CPUs.
    return signatures.astype(np.float32)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature's equal-sized LSH bands, returning the keys in row-major order."""
    values = mix64(signatures.view(np.uint32).ravel().astype(np.uint64))
    rows_per_band = signatures.shape[1] // n_bands
    starts = np.arange(0, len(values), rows_per_band)
    hashes = range_hashes(values, starts, starts + rows_per_band).view(np.int64)
    return hashes + np.arange(len(starts)) % n_bands
