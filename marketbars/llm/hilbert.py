"""N-dimensional Hilbert curve indexing using Skilling's transform (2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row, given `bits` bits per axis and at most 63 in total.

    Consecutive indices correspond to adjacent grid cells.
    """
    axes = coords.T.astype(np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        for axis in axes:
            is_set = axis & bit_mask > 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (bit_mask - 1))
            axis ^= swap_bits
            axes[0] ^= np.where(is_set, bit_mask - 1, swap_bits)

    axes = np.bitwise_xor.accumulate(axes)
    flip_bits = np.zeros(len(coords), np.int64)
    for bit_mask in bit_masks:
        flip_bits ^= np.where(axes[-1] & bit_mask, bit_mask - 1, 0)
    axes ^= flip_bits

    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys
