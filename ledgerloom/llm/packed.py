"""Many small numbers in one binary value, so that a shuffle moves few, compact rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(*columns: np.ndarray) -> bytes:
    """Equally long arrays as one value. Bytes of equal weight lie together, where zeros compress well."""
    return b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(-1, c.itemsize).T).tobytes()
                    for c in map(np.ascontiguousarray, columns))


def unpack(values: pa.Array | pa.ChunkedArray, *kinds: type) -> list[np.ndarray]:
    """The arrays of all packed values, one after the other."""
    width = sum(np.dtype(k).itemsize for k in kinds)
    parts: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
    for value in values:
        raw = np.frombuffer(value.as_buffer(), dtype=np.uint8)
        n, at = len(raw) // width, 0
        for part, kind in zip(parts, kinds, strict=True):
            size = np.dtype(kind).itemsize
            part.append(np.ascontiguousarray(raw[at:at + n * size].reshape(size, n).T).view(kind).ravel())
            at += n * size
    return [np.concatenate(p) for p in parts]


def pack_by(key: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """One packed value for each distinct key."""
    if not len(key):
        return key, []
    order = np.argsort(key, kind="stable")
    key, columns = key[order], tuple(c[order] for c in columns)
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    cuts = [*first, len(key)]
    return key[first], [pack(*(c[a:b] for c in columns)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


# A missing id counts as the largest.
LAST_ID = np.iinfo(np.int64).max
PACKS = "part long, kind int, pack binary"


def id_numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(LAST_ID).to_numpy()


def pack_rows(parts: list[tuple[int, np.ndarray, list[bytes]]]) -> pa.Table:
    """Packed values as rows: the part that they are for, their kind, the value."""
    return pa.table({
        "part": pa.array(np.concatenate([np.zeros(0, np.int64), *(k.astype(np.int64) for _, k, _ in parts)])),
        "kind": pa.array(np.concatenate([np.zeros(0, np.int32), *(np.full(len(k), kind, np.int32) for kind, k, _ in parts)])),
        "pack": pa.array([v for _, _, values in parts for v in values], pa.binary()),
    })


def packs_of(table: pa.Table, kind: int) -> pa.ChunkedArray:
    return table["pack"].filter(pa.array(table["kind"].to_numpy() == kind))


def places_of(wanted: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (entry of ``wanted``, entry of ``ids``) that hold the same id."""
    order = np.argsort(ids, kind="stable")
    low, high = (np.searchsorted(ids[order], wanted, side=s) for s in ("left", "right"))
    entry = np.repeat(np.arange(len(wanted)), high - low)
    nth = np.arange(len(entry)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    return entry, order[low[entry] + nth]
