"""A cuckoo filter over 64-bit keys: a set that answers "maybe" or "no",
takes about two bytes a key, and allows keys to be removed again."""

from __future__ import annotations

import numpy as np

from billcycle.llm.words import mixed

_SLOTS = 4
_ROUNDS = 500
_LEAST_BUCKETS = 64
_FULL = 0.85


class CuckooFilter:
    """Each key leaves a 16-bit mark in one of two buckets. Keys given to
    `add` must not be in the filter yet, those given to `remove` must be."""

    def __init__(self, data: bytes) -> None:
        self.table = np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy()

    @classmethod
    def for_keys(cls, count: int) -> CuckooFilter:
        """An empty filter with room for `count` keys."""
        buckets = _LEAST_BUCKETS
        while count > _FULL * _SLOTS * buckets:
            buckets *= 2
        return cls(bytes(2 * _SLOTS * buckets))

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        room = len(keys)
        while not (made := cls.for_keys(room)).add(keys):
            room = 2 * room + 1
        return made

    @property
    def data(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = mixed(keys.astype(np.uint64))
        return h & np.uint64(len(self.table) - 1), ((h >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(mark.astype(np.uint64)) & np.uint64(len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        bucket, mark = self._places(keys)
        return np.any(
            [(self.table[b] == mark[:, None]).any(axis=1) for b in (bucket, self._other(bucket, mark))], axis=0
        )

    def _replace(self, bucket: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
        """In each bucket, put `new` where `old` is, a slot for each; tells which had none left."""
        order = np.lexsort((old, bucket))
        b, o = bucket[order], old[order]
        same = np.concatenate([[False], (b[1:] == b[:-1]) & (o[1:] == o[:-1])])
        at = np.arange(len(b))
        nth = at - np.maximum.accumulate(np.where(same, 0, at))
        fits = self.table[b] == o[:, None]
        fits &= fits.cumsum(axis=1) == nth[:, None] + 1
        done = fits.any(axis=1)
        self.table[b[done], fits.argmax(axis=1)[done]] = new[order][done]
        left = np.ones(len(b), bool)
        left[order[done]] = False
        return left

    def add(self, keys: np.ndarray) -> bool:
        """False if there was no room for all; the filter is then to be built anew, larger."""
        if np.count_nonzero(self.table) + len(keys) > 0.95 * self.table.size:
            return False
        bucket, mark = self._places(keys)
        rng = np.random.default_rng(0)
        for turn in range(_ROUNDS):
            left = self._replace(bucket, np.zeros_like(mark), mark)
            bucket, mark = bucket[left], mark[left]
            if not len(mark):
                return True
            if turn:  # one mark of each full bucket makes room and moves on
                _, one = np.unique(bucket, return_index=True)
                slot = rng.integers(0, _SLOTS, len(one))
                out = self.table[bucket[one], slot]
                self.table[bucket[one], slot] = mark[one]
                mark[one] = out
            bucket = self._other(bucket, mark)
        return False

    def remove(self, keys: np.ndarray) -> None:
        bucket, mark = self._places(keys)
        left = self._replace(bucket, mark, np.zeros_like(mark))
        self._replace(self._other(bucket, mark)[left], mark[left], np.zeros_like(mark[left]))
