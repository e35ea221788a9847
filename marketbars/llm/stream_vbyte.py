"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode 32-bit integers in one to four bytes each.

Lengths are stored separately from the data as 2-bit codes, with one *control byte* per four
integers. A control byte determines which of its integers' 16 bytes are stored, so a single table
lookup positions all data bytes without branching.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_STORED_BYTE_MASKS = (
    (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None] >= np.arange(4)
).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >> bits > 0).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return (
        control.tobytes(),
        padded.view(np.uint8)[_STORED_BYTE_MASKS.take(control, 0).ravel()].tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the control and data bytes and return the first `count` integers."""
    padded = np.zeros(16 * len(control), np.uint8)
    is_stored = _STORED_BYTE_MASKS.take(np.frombuffer(control, np.uint8), 0).ravel()
    padded[is_stored] = np.frombuffer(data, np.uint8)
    return padded.view("<u4")[:count]
