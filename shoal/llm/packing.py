"""Sorted 64-bit keys with values, packed into one binary cell.

A shuffle of packed cells costs a fraction of one row per key: keys are stored
as differences and all numbers as planes of equal bytes, which Spark's shuffle
compression shrinks.
"""

from __future__ import annotations

import numpy as np


def pack_values(*values: np.ndarray) -> bytes:
    """Integer columns of one length."""
    return b"".join(np.ascontiguousarray(v.astype(np.uint64)).view(np.uint8).reshape(-1, 8).T.tobytes() for v in values)


def unpack_values(data: bytes, columns: int = 1) -> list[np.ndarray]:
    planes = np.frombuffer(data, np.uint8).reshape(columns, 8, -1)
    return [np.ascontiguousarray(p.T).view(np.uint64).ravel() for p in planes]


def pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """``keys`` (uint64, ascending) and integer columns of the same length."""
    return pack_values(np.diff(keys, prepend=np.uint64(0)), *values)


def unpack(data: bytes, columns: int) -> list[np.ndarray]:
    """Keys and values of a cell with so many columns, keys included."""
    out = unpack_values(data, columns)
    return [np.cumsum(out[0], dtype=np.uint64), *out[1:]]


def cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where ascending keys, dealt evenly over ``parts`` ranges, change the range."""
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
