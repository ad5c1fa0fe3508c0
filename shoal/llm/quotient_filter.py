"""Counting quotient filters: exact counters of whole numbers in little space.

A key of so many bits is permuted, which spreads keys evenly and can be undone.
Its upper bits, the quotient, say where it is kept, so that only the lower
bits, the remainder, are stored.  The remainder is kept in full: two keys never
share a counter.  Filters are sorted by quotient and remainder, so those of many
shards merge range by range.
"""

from __future__ import annotations

import struct

import numpy as np

MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
HEADER = struct.Struct("<QBBBB")


def permute(x: np.ndarray, bits: int) -> np.ndarray:
    """Map the numbers below 2**bits one to one onto themselves."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64(bits - bits // 2)
    for m in MULTIPLIERS:
        x = x * np.uint64(m) & mask
        x = x ^ (x >> half)
    return x


def restore(x: np.ndarray, bits: int) -> np.ndarray:
    """Undo ``permute``."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64(bits - bits // 2)
    for m in reversed(MULTIPLIERS):
        x = x ^ (x >> half)
        x = x * np.uint64(pow(m, -1, 1 << bits)) & mask
    return x


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys once, ascending, with the sum of their counts (one each by default)."""
    if not len(keys):
        return keys, np.empty(0, np.int64)
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first)


def _planes(x: np.ndarray) -> tuple[int, bytes]:
    """Numbers as planes of equal bytes, without the planes that are all zero."""
    width = (int(x.max()).bit_length() + 7) // 8 if len(x) else 0
    return width, np.ascontiguousarray(x.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(data: bytes, at: int, n: int, width: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n).T
    return out.view("<u8").ravel()


def pack(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter over ascending permuted keys of so many bits, about one slot a key."""
    q = min(bits, len(keys).bit_length())
    shift = np.uint64(bits - q)
    slots = np.bincount((keys >> shift if q else np.zeros_like(keys)).astype(np.int64), minlength=1 << q)
    parts = [_planes(slots), _planes(keys & np.uint64((1 << (bits - q)) - 1)), _planes(counts)]
    return HEADER.pack(len(keys), q, *(w for w, _ in parts)) + b"".join(p for _, p in parts)


def unpack(data: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts that ``pack`` got."""
    n, q, slot_width, rest_width, count_width = HEADER.unpack_from(data)
    at = HEADER.size
    slots = _numbers(data, at, 1 << q, slot_width)
    at += slot_width << q
    rest = _numbers(data, at, n, rest_width)
    counts = _numbers(data, at + n * rest_width, n, count_width)
    quotient = np.repeat(np.arange(1 << q, dtype=np.uint64), slots.astype(np.int64))
    return (quotient << np.uint64(bits - q) if q else quotient) | rest, counts.astype(np.int64)
