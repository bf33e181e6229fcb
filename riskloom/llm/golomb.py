"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

Gaps between sorted uniform hashes are geometrically distributed, so they compress to within a few percent of their
entropy. Remainders and unary quotients are stored in separate sections so encoding and decoding can be vectorised.
"""

import math
import struct

import numpy as np

# Header fields: value count and remainder bit width.
_HEADER = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Compress non-negative integers sorted in ascending order. Duplicates are allowed."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    mean_gap = int(gaps.sum()) / max(len(gaps), 1)
    width = round(math.log2(max(mean_gap * math.log(2), 1)))
    remainders = ((gaps[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    lengths = (gaps >> width) + 1
    quotients = np.zeros(lengths.sum(), np.uint8)
    quotients[np.cumsum(lengths) - 1] = 1
    body = np.packbits(np.concatenate([remainders.ravel(), quotients]))
    return struct.pack(_HEADER, len(gaps), width) + body.tobytes()


def decode(payload: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER, payload)
    bits = np.unpackbits(
        np.frombuffer(payload, np.uint8, offset=struct.calcsize(_HEADER))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) | remainders)
