"""Vectorized BagMinHash signatures of word shingles (Ertl, "BagMinHash", 2018).

Each text is represented as a multiset of shingles. Two signatures match in a slot with probability
equal to the weighted Jaccard similarity: the sum of minimum counts over the sum of maximum counts.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ludomart.llm.tasks import concat_ranges

# The increment and the multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_HASH_WINDOW = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a pseudorandom bijection on 64-bit integers."""
    mixed = values + np.uint64(_GAMMA)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(_FIRST_MIX)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_SECOND_MIX)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


@lru_cache(maxsize=1)
def _position_multipliers() -> np.ndarray:
    return mix64(np.arange(_HASH_WINDOW, dtype=np.uint64))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, computed directly on the UTF-8 buffer, and each text's word count.

    A word's hash is the sum of its bytes, each weighted by a pseudorandom per-position multiplier.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    after_boundary = np.append(True, ~in_word)
    after_boundary[bounds] = True
    starts = np.flatnonzero(in_word & after_boundary[:-1])
    sums = np.zeros(len(starts), np.uint64)
    for low in range(starts[0] if len(starts) else len(data), len(data), _HASH_WINDOW):
        high = min(low + _HASH_WINDOW, len(data))
        word_slice = slice(
            np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, high)
        )
        clipped_starts = np.maximum(starts[word_slice], low)
        positions = concat_ranges(
            clipped_starts - starts[word_slice], np.diff(clipped_starts, append=high)
        )
        is_cached = positions.max() < _HASH_WINDOW
        terms = (
            _position_multipliers().take(positions)
            if is_cached
            else mix64(positions.view(np.uint64))
        )
        terms *= (data[low:high] + np.uint16(1)) * in_word[low:high]
        sums[word_slice] += np.add.reduceat(terms, clipped_starts - low)
    return mix64(sums), np.diff(np.searchsorted(starts, bounds))


class ShingleBags(NamedTuple):
    """Distinct `shingles` and their `counts` for a batch of texts; text i has `sizes[i]` entries."""

    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-shingle values for each text."""
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes)

    def digests(self) -> np.ndarray:
        """Return two 64-bit hashes per text. Equal multisets have equal hashes."""
        terms = mix64(self.shingles + self.counts.view(np.uint64))
        return np.column_stack(
            [self.totals(terms), self.totals(mix64(terms ^ self.shingles))]
        )

    def as_sets(self) -> list[np.ndarray]:
        """Expand each multiset to a set with one element per occurrence, preserving overlaps."""
        occurrence = concat_ranges(np.zeros_like(self.counts), self.counts).view(
            np.uint64
        )
        elements = np.repeat(self.shingles, self.counts) + occurrence
        return np.split(elements, np.cumsum(self.totals(self.counts))[:-1])


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Hash and count shingles of `width` words. A shorter or empty text yields one shingle."""
    word_hashes, n_words = _hash_words(texts)
    padded_lengths = np.maximum(n_words, width)
    offsets = np.cumsum(padded_lengths) - padded_lengths
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(offsets, n_words)] = word_hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        window_hashes *= np.uint64(_GAMMA)
        window_hashes += padded[position : position + len(window_hashes)]
    lengths = padded_lengths - width + 1
    shingles = window_hashes.take(concat_ranges(offsets, lengths))
    starts = np.cumsum(lengths) - lengths
    for start, length in zip(starts.tolist(), lengths.tolist()):
        shingles[start : start + length].sort()
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_first[starts] = True
    distinct_idx = np.flatnonzero(is_first)
    return ShingleBags(
        mix64(shingles.take(distinct_idx)),
        np.diff(distinct_idx, append=len(shingles)),
        np.diff(np.searchsorted(distinct_idx, starts), append=len(distinct_idx)),
    )


class _Processes(NamedTuple):
    """A batch of Poisson processes, one per text, shingle and weight interval (`low`, `high`].

    The rate is `high - low`. `point` is the next point, generated from the random bits in `draw`.
    """

    text: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    point: np.ndarray
    draw: np.ndarray

    def where(self, condition: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(condition)
        return _Processes(*(column.take(indices) for column in self))

    def advanced(self) -> "_Processes":
        draw = mix64(self.draw)
        interarrival = -np.log(_bits_to_uniform(draw)) / (self.high - self.low)
        return self._replace(point=self.point + interarrival, draw=draw)

    def reseeded(self) -> "_Processes":
        """Reseed from the shingle and interval, independently of the text, and advance once."""
        interval = (self.low << 32 | self.high).view(np.uint64)
        return self._replace(draw=self.shingle ^ mix64(interval)).advanced()

    def split(self) -> "_Processes":
        """Bisect each interval. One half keeps the current point; the other advances from it."""
        midpoint = (self.low + self.high) // 2
        draw = mix64(self.draw)
        in_upper = draw >> np.uint64(63) == 1

        def select_half(is_upper: np.ndarray) -> _Processes:
            low = np.where(is_upper, midpoint, self.low)
            high = np.where(is_upper, self.high, midpoint)
            return self._replace(low=low, high=high, draw=draw)

        return _Processes(
            *map(np.append, select_half(in_upper), select_half(~in_upper).reseeded())
        )


def _expand_unit_weights(
    text_ids: np.ndarray, bags: ShingleBags, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the text ID, first point and draw of each unit weight with a point within the horizon.

    The top-level intervals are (0, 1], (1, 2], (2, 4] and so on, so a shingle that occurs once is
    never split. An interval is split only if it has a point within the horizon and starts below
    the weight, so the cost scales with the signature length rather than the weights.
    """
    leaves = [(text_ids, -np.log(_bits_to_uniform(bags.shingles)), bags.shingles)]
    repeated = np.flatnonzero(bags.counts > 1)
    levels = np.frexp(bags.counts[repeated] - 1)[1]
    rows = np.repeat(repeated, levels)
    low = 1 << concat_ranges(np.zeros_like(levels), levels)
    shingles = bags.shingles[rows]
    start = np.zeros(len(rows))
    active = _Processes(
        text_ids[rows], shingles, bags.counts[rows], low, 2 * low, start, shingles
    )
    active = active.reseeded()
    while len(active.text):
        active = active.where(
            (active.point <= horizons[active.text]) & (active.low < active.weight)
        )
        is_leaf = active.high - active.low == 1
        leaves.append(
            (active.text[is_leaf], active.point[is_leaf], active.draw[is_leaf])
        )
        active = active.where(~is_leaf).split()
    return [np.concatenate(column) for column in zip(*leaves)]


def _generate_poisson_points(
    text_ids: np.ndarray, points: np.ndarray, seeds: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run unit-rate processes to their horizons, yielding each point's text ID, time and bits.

    A process's n-th draw depends only on its seed and n. The many points needed by a text with few
    shingles can therefore be generated in growing batches, with the same result as one at a time.
    """
    n_generated = 0
    while len(active := np.flatnonzero(points <= horizons.take(text_ids))):
        text_ids = text_ids.take(active)
        points = points.take(active)
        seeds = seeds.take(active)
        steps = np.arange(
            n_generated, n_generated + 1 + n_generated // 3, dtype=np.uint64
        )
        bits = mix64(seeds + steps[:, None] * np.uint64(_GAMMA))
        times = np.vstack([points, -np.log(_bits_to_uniform(bits))])
        for step in range(len(steps)):
            times[step + 1] += times[step]
        yield text_ids, times[:-1], bits
        points = times[-1]
        n_generated = n_generated + len(steps)


def compute_signatures(bags: ShingleBags, length: int) -> np.ndarray:
    """Return each text's signature: a 16-bit hash of the earliest point in each of `length` slots.

    Each point is assigned to a random slot. Points are generated up to a horizon that is likely to
    fill every slot. Texts with unfilled slots are retried with a larger horizon, which regenerates
    the same points before adding new ones.
    """
    min_times = np.full((len(bags.sizes), length), np.inf)
    horizons = length * (np.log(length) + 2) / bags.totals(bags.counts)
    text_ids = np.repeat(np.arange(len(bags.sizes)), bags.sizes)
    while len(text_ids):
        for text_id, times, bits in _generate_poisson_points(
            *_expand_unit_weights(text_ids, bags, horizons), horizons
        ):
            slots = (bits.view(np.int64) & 0xFFFFFFFF) * length >> 32
            np.minimum.at(
                min_times.reshape(-1), (text_id * length + slots).ravel(), times.ravel()
            )
        retry_idx = np.flatnonzero((min_times.max(axis=1) > horizons).take(text_ids))
        bags = bags._replace(
            shingles=bags.shingles[retry_idx], counts=bags.counts[retry_idx]
        )
        text_ids = text_ids[retry_idx]
        horizons = horizons * 1.5
    return mix64(min_times.view(np.uint64)).astype("<u2")
