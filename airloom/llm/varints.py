"""Variable-length encoding of non-negative integers: seven bits per byte, with the high bit as the continuation flag.

Sequences are processed in batches, as one flat array plus `offsets` marking each start and the end of the last one.
"""

from itertools import pairwise

import numpy as np
from numpy.typing import ArrayLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def pack(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Encode each sequence of 32-bit integers as varint bytes."""
    shifted = values[:, None] >> np.arange(
        0, max(1, int(values.max(initial=0)).bit_length()), 7, dtype=np.int32
    )
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    shifted = shifted[byte_mask]
    data = ((shifted & 127) + 128 * (shifted > 127)).astype(np.uint8).tobytes()
    return [
        data[start:end]
        for start, end in pairwise(
            np.append(0, np.flatnonzero(shifted <= 127) + 1)[offsets]
        )
    ]


def unpack(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` back into values and offsets."""
    data = np.frombuffer(b"".join(buffers), np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int32)
    pending = np.flatnonzero(data[ends - 1] > 127)
    lookback = 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - lookback] & 127
        lookback += 1
        pending = pending[data[ends[pending] - lookback] > 127]
    return values, np.searchsorted(
        ends, lengths_to_offsets([len(buffer) for buffer in buffers])
    )
