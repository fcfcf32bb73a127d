"""Standard XXH64, vectorised over many spans of one buffer to avoid the overhead of a call per span."""

import numpy as np

# The five XXH64 prime constants.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5

_STRIPE_BYTES = 32


def xxh64(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of the bytes `content[start:end]` for each start and end."""
    uint64_view = np.ndarray(
        len(content) + 1, "<u8", np.append(content, np.zeros(8, np.uint8)), strides=(1,)
    )
    remaining = ends - starts
    hashes = np.full(len(starts), seed + _P5, np.uint64)
    long_spans = np.flatnonzero(remaining >= _STRIPE_BYTES)
    hashes[long_spans] = _process_stripes(
        uint64_view, starts[long_spans], remaining[long_spans] // _STRIPE_BYTES, seed
    )
    hashes += remaining.astype(np.uint64)
    remaining &= _STRIPE_BYTES - 1

    for width in (8, 4, 1):
        spans = np.flatnonzero(remaining >= width)
        while spans.size:
            tail_lengths = remaining[spans]
            hashes[spans] = _mix_bytes(
                hashes[spans], uint64_view[ends[spans] - tail_lengths], width
            )
            remaining[spans] = tail_lengths - width
            spans = spans[tail_lengths >= 2 * width]

    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32


def _process_stripes(
    uint64_view: np.ndarray, starts: np.ndarray, stripe_counts: np.ndarray, seed: int
) -> np.ndarray:
    initial_lanes = np.array(
        [(seed + offset) % 2**64 for offset in (_P1 + _P2, _P2, 0, -_P1)], np.uint64
    )
    lanes = np.tile(initial_lanes, (len(starts), 1))
    spans = np.arange(len(starts))
    for stripe in range(stripe_counts.max(initial=0)):
        spans = spans[stripe_counts[spans] > stripe]
        values = uint64_view[
            starts[spans, None] + stripe * _STRIPE_BYTES + [0, 8, 16, 24]
        ]
        lanes[spans] = _rotate_left(lanes[spans] + values * _P2, 31) * _P1
    merged = _rotate_left(lanes, np.array([1, 7, 12, 18], np.uint64)).sum(axis=1)
    for lane in lanes.T:
        merged = (merged ^ _rotate_left(lane * _P2, 31) * _P1) * _P1 + _P4
    return merged


def _mix_bytes(hashes: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    """Mix the first `width` bytes of each value into its hash."""
    if width == 8:
        return (
            _rotate_left(hashes ^ _rotate_left(values * _P2, 31) * _P1, 27) * _P1 + _P4
        )
    if width == 4:
        return _rotate_left(hashes ^ (values & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    return _rotate_left(hashes ^ (values & 0xFF) * _P5, 11) * _P1


def _rotate_left(values: np.ndarray, bits: int | np.ndarray) -> np.ndarray:
    return values << bits | values >> 64 - bits
