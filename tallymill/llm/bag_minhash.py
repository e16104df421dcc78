"""BagMinHash signatures (Ertl, 2018) and exact Jaccard similarity for word-shingle multisets."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.shingles import GOLDEN_GAMMA, mix64, split_words
from tallymill.plans.kernels import WORKING_CELLS

# Arrival times are integer ticks, so that their sums do not depend on how the draws are batched.
_TICKS_PER_UNIT_TIME = 2.0**32
_MAX_ARRIVAL_TIME = np.iinfo(np.int64).max
_POINTS_PER_DRAW = 1 << 16


class ShingleBags(NamedTuple):
    """The shingle multisets of a batch of texts: one entry per text and distinct shingle."""

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray  # Each text's total weight.

    def as_sets(self) -> np.ndarray:
        """Encode each occurrence as a distinct element, so set overlap equals multiset overlap."""
        run_starts = np.repeat(np.cumsum(self.weights) - self.weights, self.weights)
        occurrence_indices = (np.arange(len(run_starts)) - run_starts).astype(np.uint64)
        return (
            np.repeat(self.shingles, self.weights) + occurrence_indices * GOLDEN_GAMMA
        ).view(np.int64)


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count each text's shingles. A text with fewer than ``width`` words is a single shingle."""
    words = split_words(texts)
    positions, hashes = words.shingles(width, short_texts=True)
    offsets = np.searchsorted(positions, words.offsets)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    sizes = np.diff(offsets)
    doc_indices = np.repeat(np.arange(len(texts)), sizes)
    return ShingleBags(
        doc_indices[run_starts[:-1]],
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        sizes,
    )


def compute_signatures(bags: ShingleBags, num_hashes: int) -> np.ndarray:
    """Return one BagMinHash signature row per text.

    Two rows match in a column with probability equal to their weighted Jaccard similarity.

    Each unit of a shingle's weight is a Poisson process of rate 1 whose points are assigned to
    random columns, and each column keeps its minimum arrival time. The units are not simulated
    individually. They are grouped into ranges (0, 1], (1, 2], (2, 4], ..., each a single process
    whose rate is the range's width and whose points are assigned to random units. A weight thus
    needs logarithmically many processes, and each stops once it can no longer lower any column.
    """
    signatures = np.full((len(bags.sizes), num_hashes), _MAX_ARRIVAL_TIME)
    doc_indices, seeds, weights, _ = bags
    low, high = 0, 1
    while len(doc_indices):
        _run_poisson_processes(
            signatures, doc_indices, seeds, weights - low, high - low
        )
        above_range = weights > high
        doc_indices = doc_indices[above_range]
        seeds = mix64(~seeds[above_range])
        weights = weights[above_range]
        low, high = high, 2 * high
    return signatures


def _run_poisson_processes(
    signatures: np.ndarray,
    doc_indices: np.ndarray,
    seeds: np.ndarray,
    residual_weights: np.ndarray,
    range_width: int,
) -> None:
    """Update the minima in ``signatures`` in place for one weight range, vectorised over shingles."""
    num_hashes = signatures.shape[1]
    flat_signatures = signatures.reshape(-1)
    last_times = np.zeros(len(doc_indices), np.int64)
    num_drawn = 0
    while len(doc_indices):
        num_steps = max(1, min(_POINTS_PER_DRAW // len(doc_indices), num_drawn))
        counters = (
            np.arange(num_drawn + 1, num_drawn + num_steps + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        random_bits = mix64(seeds + counters[:, None])
        uniform = ((random_bits >> 32).view(np.int64) + 0.5) / 2**32
        times = last_times + (
            np.log(uniform) * (-_TICKS_PER_UNIT_TIME / range_width)
        ).astype(np.int64).cumsum(axis=0)
        flat_indices = doc_indices * num_hashes + (
            (random_bits & 0xFFFFFFFF).view(np.int64) * num_hashes >> 32
        )
        if range_width > 1:
            accepted = (mix64(random_bits) & (range_width - 1)).view(
                np.int64
            ) < residual_weights
            np.minimum.at(flat_signatures, flat_indices[accepted], times[accepted])
        else:
            np.minimum.at(flat_signatures, flat_indices.ravel(), times.ravel())

        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[doc_indices])
        doc_indices = doc_indices[active]
        seeds = seeds[active]
        residual_weights = residual_weights[active]
        last_times = times[-1][active]
        num_drawn = num_drawn + num_steps


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split signatures into LSH bands and hash each band together with its index."""
    keys = np.tile(
        np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA, (len(signatures), 1)
    )
    for columns in np.split(
        signatures.view(np.uint64), signatures.shape[1] // num_bands, axis=1
    ):
        keys = mix64(keys + columns)
    return keys.view(np.int64)


def find_similar_pairs(
    sets: pa.ListArray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs with Jaccard similarity >= ``threshold`` among a few hundred sets."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    num_shared = int(is_shared.sum())
    chunk_size = max(1, WORKING_CELLS // len(sets))
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)

    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    unions = sizes[:, None] + sizes - intersections
    return np.nonzero(
        np.triu(
            intersections * min_jaccard.denominator >= unions * min_jaccard.numerator, 1
        )
    )
