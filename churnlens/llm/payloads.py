"""Number arrays packed into single values, so that a shuffle moves few, small rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard


def pack(*arrays: np.ndarray) -> bytes:
    """Integer arrays as one compressed value, cut by byte: high bytes repeat and cost next to nothing."""
    parts = [np.array([len(arrays)], "<i8").tobytes()]
    for a in arrays:
        parts.append(np.array([len(a), a.dtype.itemsize], "<i8").tobytes() + a.dtype.kind.encode())
        parts.append(a.view("u1").reshape(len(a), a.dtype.itemsize).T.tobytes())
    return zstandard.compress(b"".join(parts), 1)


def unpack(payload: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(payload)
    arrays, at = [], 8
    for _ in range(int.from_bytes(data[:8], "little")):
        n, width = np.frombuffer(data, "<i8", 2, at).tolist()
        kind, at = chr(data[at + 16]), at + 17
        planes = np.frombuffer(data, "u1", n * width, at).reshape(width, n)
        arrays.append(np.ascontiguousarray(planes.T).reshape(-1).view(f"{kind}{width}"))
        at += n * width
    return arrays


def gaps(ascending: np.ndarray) -> np.ndarray:
    """Ascending numbers as differences, which pack smaller."""
    return np.diff(ascending, prepend=ascending.dtype.type(0))


def slices(ascending: np.ndarray, parts: int, bits: int) -> list[slice]:
    """Where each of ``parts`` equal ranges of ``bits``-bit numbers lies in a sorted array."""
    edges = np.array([(p << bits) // parts for p in range(1, parts)], ascending.dtype)
    at = [0, *np.searchsorted(ascending, edges).tolist(), len(ascending)]
    return [slice(a, b) for a, b in zip(at, at[1:])]


def payloads_of(table: pa.Table, name: str = "payload") -> list[list[np.ndarray]]:
    return [unpack(p.as_py()) for p in table[name]]
