"""A static binary fuse filter over 64-bit keys, built and probed with numpy.

Three-wise binary fuse filters (Graf and Lemire, 2022) answer "may this key be
in the set?" with no false negatives, about 0.4 % false positives and some
nine bits a key.  The set is fixed when the filter is built.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.astype(np.uint64) + np.uint64(seed)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class BinaryFuse:
    """``cells`` holds one byte per cell; a key's three cells XOR to its fingerprint."""

    seed: int
    segment: int
    segments: int
    cells: np.ndarray

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's three cells (neighbouring segments) and its fingerprint."""
        h = _mixed(keys, self.seed)
        mask = np.uint64(self.segment - 1)
        first = ((h >> np.uint64(32)) * np.uint64(self.segments * self.segment)) >> np.uint64(32)
        second = (first + np.uint64(self.segment)) ^ ((h >> np.uint64(18)) & mask)
        third = (first + np.uint64(2 * self.segment)) ^ (h & mask)
        fingerprint = ((h ^ (h >> np.uint64(32))) & np.uint64(255)).astype(np.uint8)
        return np.stack([first, second, third]).astype(np.int64), fingerprint

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """For each key, False if it is surely not in the set."""
        if not len(self.cells):
            return np.zeros(len(keys), bool)
        (a, b, c), fingerprint = self._places(keys)
        return (self.cells[a] ^ self.cells[b] ^ self.cells[c]) == fingerprint


def build(keys: np.ndarray) -> BinaryFuse:
    """The filter of a set of 64-bit keys (repeated keys count once)."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return BinaryFuse(0, 4, 0, np.zeros(0, np.uint8))
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(n * factor / segment) - 2)
    for seed in range(1, 1000):
        fuse = BinaryFuse(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint8))
        cells, fingerprint = fuse._places(keys)
        rounds = _peel(cells, len(fuse.cells))
        if sum(len(chosen) for chosen, _ in rounds) == n:
            for chosen, free in reversed(rounds):  # a key's free cell is written after its other two
                a, b, c = cells[:, chosen]
                fuse.cells[free] = fingerprint[chosen] ^ fuse.cells[a] ^ fuse.cells[b] ^ fuse.cells[c]
            return fuse
    raise RuntimeError(f"no seed gave a filter of {n} keys")


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rounds of (keys, the cell that only this key still uses), until no cell has a single user."""
    n = cells.shape[1]
    users = np.bincount(cells.ravel(), minlength=size)
    total = np.bincount(cells.ravel(), weights=np.tile(np.arange(n, dtype=float), 3), minlength=size).astype(np.int64)
    rounds, single = [], np.flatnonzero(users == 1)
    while len(single):
        chosen, at = np.unique(total[single], return_index=True)
        rounds.append((chosen, single[at]))
        touched = cells[:, chosen].ravel()
        np.subtract.at(users, touched, 1)
        np.subtract.at(total, touched, np.tile(chosen, 3))
        single = np.unique(touched[users[touched] == 1])
    return rounds
