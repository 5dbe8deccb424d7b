"""Weighted shingle sets and their DartMinHash signatures (Christiani, "DartMinHash", 2020).

For each shingle, hashing generates pseudorandom points ("darts" in the paper) in a weight-by-time plane, at a density
of one per unit area. A dart hits a text if it lies below the text's weight for that shingle. Each dart is assigned to
one signature coordinate, which stores the minimum time among its hits. Two texts then match in a coordinate with
probability equal to their weighted Jaccard similarity. A signature of k coordinates takes about `shingles + k log k`
steps instead of `shingles * k`.

Weights here are at least 1 and sum to at most the text's word count, so unit-size regions replace the paper's dyadic
regions.
"""

import math
from dataclasses import dataclass

import numpy as np

from haulsight.llm.text_arrays import (
    GOLDEN_RATIO,
    TextRun,
    expand_ranges,
    splitmix64,
    count_distinct_pairs,
)

# Map 16 bits of a region's hash to its dart count, using the inverse CDF of a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.int8)


@dataclass(frozen=True)
class WeightedSets:
    """One non-empty weighted set per text in a batch, stored as sorted `(owner, element, weight)` entries."""

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def totals(self) -> np.ndarray:
        return np.bincount(self.owner, self.weight, self.count)

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the `(elements, weights)` arrays of each set."""
        split_indices = np.searchsorted(self.owner, np.arange(1, self.count))
        return list(
            zip(
                np.split(self.element, split_indices),
                np.split(self.weight, split_indices),
            )
        )


def build_shingle_sets(batch: TextRun, shingle_size: int) -> WeightedSets:
    """Hash the shingles of `shingle_size` words in each text and weight each by `1 + log(count)`.

    A shorter text becomes a single shingle. A text with no words is hashed by character, so it only matches identical
    text.
    """
    text_indices, word_hashes = batch.words()
    word_counts = np.bincount(text_indices, minlength=batch.count)
    shingle_text_indices, offsets = expand_ranges(
        np.maximum(word_counts - shingle_size + 1, 1)
    )
    shingle_starts = (np.cumsum(word_counts) - word_counts)[
        shingle_text_indices
    ] + offsets
    available_words = word_counts[shingle_text_indices]
    word_hashes = np.concatenate([word_hashes, np.zeros(shingle_size, np.uint64)])
    shingle_hashes = np.zeros(len(shingle_starts), np.uint64)
    for step in range(shingle_size):
        shingle_hashes = shingle_hashes * np.uint64(GOLDEN_RATIO) + word_hashes.take(
            shingle_starts + step
        ) * (step < available_words)
    for index in np.flatnonzero(available_words == 0):
        start, end = np.searchsorted(
            batch.owner,
            np.array([0, 1], np.uint16) + np.uint16(shingle_text_indices[index]),
        )
        shingle_hashes[index] = splitmix64(
            np.arange(end - start, dtype=np.uint64) << np.uint64(16)
            | batch.units[start:end]
        ).sum()
    text_indices, elements, counts = count_distinct_pairs(
        shingle_text_indices, splitmix64(shingle_hashes)
    )
    return WeightedSets(batch.count, text_indices, elements, 1 + np.log(counts))


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the weighted Jaccard similarity, `sum(min) / sum(max)`, of two sets from `WeightedSets.split`."""
    (left_elements, left_weights), (right_elements, right_weights) = left, right
    right_indices = np.minimum(
        np.searchsorted(right_elements, left_elements), len(right_elements) - 1
    )
    intersection = np.minimum(left_weights, right_weights[right_indices])[
        right_elements[right_indices] == left_elements
    ].sum()
    return intersection / (left_weights.sum() + right_weights.sum() - intersection)


def weighted_set_difference(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return the sorted elements that are in the left set but not the right, and their weights."""
    (left_elements, left_weights), (right_elements, _) = left, right
    is_left_only = (
        right_elements.take(np.searchsorted(right_elements, left_elements), mode="clip")
        != left_elements
    )
    return left_elements[is_left_only], left_weights[is_left_only]


def compute_parity_sketch(elements: np.ndarray, num_words: int) -> np.ndarray:
    """Return a sketch of `num_words` 64-bit words in which each element flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    counts = np.bincount(
        elements.view(np.int64) % (64 * num_words), minlength=64 * num_words
    )
    return np.packbits(counts & 1).view(np.int64)


def compute_minhash_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return `size` coordinates per set. Each holds the minimum time of its darts, which also identifies that dart."""
    signatures = np.full((sets.count, size), np.inf)
    # This limit fills every coordinate for about 7 in 8 sets. The remaining sets are retried with double the limit.
    time_limits = size * (math.log(size) + 2) / sets.totals()
    pending_entries = np.arange(len(sets.owner))
    while len(pending_entries):
        set_indices = sets.owner[pending_entries]
        entry_indices, dart_hashes, times = _generate_darts(
            sets.element[pending_entries],
            sets.weight[pending_entries],
            time_limits[set_indices],
        )
        np.minimum.at(
            signatures.ravel(),
            set_indices[entry_indices] * size
            + (dart_hashes % np.uint64(size)).astype(np.intp),
            times,
        )
        pending_entries = pending_entries[np.isinf(signatures).any(axis=1)[set_indices]]
        time_limits *= 2
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit hash per LSH band of each signature. Bands share no darts, so they share no keys."""
    hashes = splitmix64(signatures.view(np.uint64))
    return hashes.reshape(len(hashes), num_bands, -1).sum(axis=2).view(np.int64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the entry index, hash and time of every dart below its entry's weight and within its time limit."""
    column_counts = np.ceil(weights).astype(np.intp)
    entry_indices, region_indices = expand_ranges(
        column_counts * np.ceil(time_limits).astype(np.intp)
    )
    rows, columns = np.divmod(region_indices, column_counts.take(entry_indices))
    region_hashes = splitmix64(
        elements.take(entry_indices)
        + (rows << 8 | columns).view(np.uint64) * np.uint64(GOLDEN_RATIO)
    )
    region_indices, dart_offsets = expand_ranges(
        _DART_COUNT_LOOKUP.take((region_hashes >> np.uint64(48)).view(np.intp)).astype(
            np.intp
        )
    )
    dart_hashes = splitmix64(
        region_hashes.take(region_indices) + dart_offsets.view(np.uint64)
    )
    entry_indices = entry_indices.take(region_indices)
    times = rows.take(region_indices) + _hash_to_unit_interval(dart_hashes)
    within_limit = np.flatnonzero(times <= time_limits.take(entry_indices))
    entry_indices = entry_indices.take(within_limit)
    times = times.take(within_limit)
    dart_hashes = splitmix64(dart_hashes.take(within_limit))
    is_hit = columns.take(region_indices.take(within_limit)) + _hash_to_unit_interval(
        dart_hashes
    ) < weights.take(entry_indices)
    return entry_indices[is_hit], dart_hashes[is_hit], times[is_hit]


def _hash_to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
