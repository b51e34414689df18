"""Sorted arrays of hashes that take five to six bytes an entry, memory-mapped by tasks.

Keys are evenly spread 64-bit hashes, in order.  Their first bits are not stored
but say where an entry lies: ``starts`` has the first entry for each value of
them.  Of the rest, 32 bits are kept, so a key that isn't in the table is taken
for one that is with a chance of about 2**-28.  Few combinations of values are
frequent, so an entry has one byte for its combination, and the few entries with
a rarer one are listed apart.  Numbers that differ from entry to entry can be
kept beside them as they are.
"""

from __future__ import annotations

import uuid

import numpy as np

from loadaudit.llm.words import mix

RARE = 255
_PARTS = ["starts", "rest", "codes", "rare_at", "rare_codes", "values", "numbers"]


def _narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> np.uint64(64 - bits)).astype(np.int64), (keys >> np.uint64(32 - bits)).astype(np.uint32)


def write_packed(folder: str, keys: np.ndarray, values: list[np.ndarray], numbers: np.ndarray | None = None) -> str:
    """Write entries with ``keys`` in order; returns their files' common path."""
    bits = min(31, max(1, len(keys).bit_length() - 4))
    slots, rest = _split(keys, bits)
    combined = np.zeros(len(keys), np.uint64)
    for v in values:
        combined = mix(combined * np.uint64(3) + v.astype(np.uint64))
    _, first, code, n = np.unique(combined, return_index=True, return_inverse=True, return_counts=True)
    by_count = np.argsort(-n, kind="stable")
    rank = np.empty(len(n), np.int64)
    rank[by_count] = np.arange(len(n))
    code = rank[code]
    rare = np.flatnonzero(code >= RARE)
    rows = np.stack([v[first[by_count]] for v in values], axis=1)
    parts = [np.searchsorted(slots, np.arange((1 << bits) + 1)).astype(np.uint32),
             np.append(rest, np.uint32(0)),  # so that the place behind the last entry can be read
             np.minimum(code, RARE).astype(np.uint8), rare.astype(np.uint32), code[rare].astype(np.uint32),
             _narrow(rows), _narrow(numbers if numbers is not None else np.empty(0, np.int64))]
    path = f"{folder}/{uuid.uuid4().hex}"
    for name, part in zip(_PARTS, parts):
        np.save(f"{path}-{name}.npy", part)
    return path


class PackedTable:
    """The files of all buckets, opened when first used in a process.

    ``n_values`` counts an entry's number too, if it has one; it is the last.
    """

    def __init__(self, paths: dict[int, str], n_buckets: int, n_values: int):
        self.paths, self.n_buckets, self.n_values, self.open = paths, n_buckets, n_values, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def _look_up(self, bucket: int, keys: np.ndarray) -> np.ndarray:
        """Values by key, all 0 for keys that aren't there."""
        out = np.zeros((len(keys), self.n_values), np.int64)
        if bucket not in self.paths:
            return out
        if bucket not in self.open:
            self.open[bucket] = [np.load(f"{self.paths[bucket]}-{name}.npy", mmap_mode="r").view(np.ndarray)
                                 for name in _PARTS]
        starts, rest, codes, rare_at, rare_codes, values, numbers = self.open[bucket]
        slot, wanted = _split(keys, (len(starts) - 1).bit_length() - 1)
        low, end = starts[slot].astype(np.int64), starts[slot + 1].astype(np.int64)
        high = end
        while (low < high).any():  # one halving for all keys at once
            middle = (low + high) >> 1
            right = (rest[middle] < wanted) & (low < high)
            low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
        hit = np.flatnonzero(low < end)
        hit = hit[rest[low[hit]] == wanted[hit]]
        at = low[hit]
        code = codes[at].astype(np.int64)
        rare = np.flatnonzero(code == RARE)
        code[rare] = rare_codes[np.searchsorted(rare_at, at[rare])]
        out[hit, :values.shape[1]] = values[code]
        if len(numbers):
            out[hit, -1] = numbers[at]
        return out

    def find(self, keys: np.ndarray, bucket: np.ndarray | None = None) -> list[np.ndarray]:
        """Each key's values; ``bucket`` says where keys lie, by default at their remainders."""
        bucket = keys % np.uint64(self.n_buckets) if bucket is None else bucket
        bucket = bucket.astype(np.min_scalar_type(self.n_buckets))  # short numbers are sorted faster
        order = np.argsort(keys)  # neighbours in the files are looked up together
        order = order[np.argsort(bucket[order], kind="stable")]
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        out = np.zeros((len(keys), self.n_values), np.int64)
        for part in np.split(order, cuts):
            if len(part):
                out[part] = self._look_up(int(bucket[part[0]]), keys[part])
        return list(np.ascontiguousarray(out.T))
