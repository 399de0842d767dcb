"""Vectorised SuperMinHash signatures (Ertl 2017) for a batch of sets.

Each element draws its own random permutation of the signature's slots. Its candidate value for the
slot at rank ``j`` is ``j`` plus a random fraction, and each slot keeps its minimum candidate. One
element is thus unlikely to supply the minimum of several slots, which halves the variance of plain
MinHash for sets about as large as the signature. Once all slots of a set are below ``j``, the
remaining ranks cannot change them and are skipped.
"""

import numpy as np

from netledger.llm.words import GOLDEN_RATIO_64, Shingles, mix64

_FRACTION_BITS = 32
_ELEMENTS_AT_ONCE = 1 << 18


def _update_slots(slots: np.ndarray, elements: np.ndarray, owners: np.ndarray) -> None:
    """Update the minima in ``slots`` in place, drawing each element's permutation by Fisher-Yates shuffle.

    ``owners`` holds the index of the set that each element belongs to.
    """
    size = slots.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
    )
    offsets = np.arange(len(elements)) * size
    is_active = np.ones(len(slots), bool)
    active_sets = np.arange(owners[0], owners[-1] + 1)
    for rank in range(size):
        draws = mix64(elements + (rank + 1) * GOLDEN_RATIO_64 % 2**64)
        swap_indexes = (
            offsets
            + rank
            + ((draws >> _FRACTION_BITS) * (size - rank) >> _FRACTION_BITS).view(
                np.int64
            )
        )
        candidates = (draws & 2**_FRACTION_BITS - 1) + (rank << _FRACTION_BITS)
        np.minimum.at(
            slots.reshape(-1), owners * size + permutations[swap_indexes], candidates
        )
        is_active[active_sets] = slots[active_sets].max(axis=1) >> _FRACTION_BITS > rank
        active_sets = active_sets[is_active[active_sets]]
        active_indexes = np.flatnonzero(is_active[owners])
        if not len(active_indexes):
            break
        elements = elements[active_indexes]
        owners = owners[active_indexes]
        offsets = offsets[active_indexes]
        permutations[swap_indexes[active_indexes]] = permutations[offsets + rank]


def compute_signatures(sets: Shingles, size: int) -> np.ndarray:
    """Return one signature of ``size`` slots per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.
    """
    signatures = np.full((len(sets.counts), size), 2**64 - 1, np.uint64)
    owners = sets.rows()
    for start in range(0, len(owners), _ELEMENTS_AT_ONCE):
        chunk = slice(start, start + _ELEMENTS_AT_ONCE)
        _update_slots(signatures, sets.hashes[chunk], owners[chunk])
    return signatures


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key. Keys of different bands collide only by chance."""
    keys = mix64(np.arange(signatures.shape[1] // rows_per_band, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys ^ signatures[:, row::rows_per_band])
    return keys.view(np.int64)
