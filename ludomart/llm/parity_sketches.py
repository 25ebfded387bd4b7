"""Lossless pruning for set similarity joins (Sandes, Teodoro and Melo, "Bitmap filter", 2020).

Each element flips one bit of a set's sketch. Shared elements cancel under XOR, so the Hamming
distance between two sketches is a lower bound on the size of the sets' symmetric difference. The
filter has no false negatives and, unlike a MinHash signature, is tight enough to distinguish a
similarity of 0.78 from 0.8.
"""

import numpy as np

_BITS_PER_ELEMENT = 4
# Sets that exceed the size cap get a looser bound, so more of their pairs need verification.
_FEWEST_BITS, _MOST_BITS = 1 << 8, 1 << 17


def sketch(elements: np.ndarray) -> bytes:
    """Build the parity bitmap of a set of 64-bit hashes. Its length in bits is a power of two."""
    num_bits = 1 << (_BITS_PER_ELEMENT * len(elements)).bit_length()
    num_bits = min(max(num_bits, _FEWEST_BITS), _MOST_BITS)
    flip_counts = np.bincount(
        elements.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def filter_candidate_pairs(
    sketches: list[bytes], sizes: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the candidate pairs whose Jaccard upper bound meets the threshold.

    `candidates` is a square boolean matrix. When two sketches differ in width, the wider one is
    XOR-folded to the width of the narrower one.
    """
    bitmaps = [np.frombuffer(sketch_bytes, np.uint64) for sketch_bytes in sketches]
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    keep_mask = np.zeros_like(candidates)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths >= width)
        folded = np.array(
            [np.bitwise_xor.reduce(bitmaps[row].reshape(-1, width)) for row in rows]
        )
        is_narrow = widths[rows] == width
        pair_mask = candidates[np.ix_(rows, rows)] & (is_narrow[:, None] | is_narrow)
        for left in np.flatnonzero(pair_mask.any(axis=1)):
            right = np.flatnonzero(pair_mask[left])
            hamming = np.bitwise_count(folded[right] ^ folded[left]).sum(
                axis=1, dtype=np.int64
            )
            size_sum = sizes[rows[left]] + sizes[rows[right]]
            keep_mask[rows[left], rows[right]] = (size_sum - hamming) / (
                size_sum + hamming
            ) >= threshold
    return keep_mask
