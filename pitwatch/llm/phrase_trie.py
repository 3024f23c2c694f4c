"""Counts of word phrases in hash containers under a shallow trie of word ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bits of a word's id in a phrase's key; a key has three ids, 0 where the phrase has ended.
ID_BITS = 21
#: Phrases of a container before it bursts, and of all containers before some are spilled.
BURST = 1 << 16
HELD_PHRASES = 1_500_000


def phrase_keys(ids: np.ndarray, counted: int = 0) -> np.ndarray:
    """Keys of all phrases of two and three words in a row of ids; a negative id is in no phrase.

    Phrases within the first ``counted`` words are left out.
    """
    known, ids = ids >= 0, ids + 1
    pairs = ids[:-1] << 2 * ID_BITS | ids[1:] << ID_BITS
    whole = known[:-1] & known[1:]
    triples, longer = pairs[:-1] | ids[2:], whole[:-1] & known[2:]
    return np.concatenate([part[good][:] for part, good in (
        (pairs[max(0, counted - 1):], whole[max(0, counted - 1):]), (triples[max(0, counted - 2):], longer[max(0, counted - 2):]))])


def sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts; sorted runs are merged."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts[order], starts)


class PhraseTrie:
    """Phrases by their first words, with a hash container at every leaf.

    A leaf starts as one container for all phrases.  A container that grows too large bursts: its
    phrases part by their first word, or by the second or third where they agree in those before.
    Neighbouring words with few phrases share a container.  ``starts`` holds the least key of each
    leaf, in order.
    """

    def __init__(self) -> None:
        self.starts: list[int] = [0]
        self.containers: list[dict[int, int]] = [{}]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, keys: np.ndarray) -> None:
        """Count phrases, given by their keys in any order."""
        keys, counts = np.unique(keys, return_counts=True)
        edges = [*np.searchsorted(keys, self.starts).tolist(), len(keys)]
        full = []
        for leaf, (i, j) in enumerate(zip(edges, edges[1:])):
            container = self.containers[leaf]
            seen = container.get
            for key, count in zip(keys[i:j].tolist(), counts[i:j].tolist()):
                container[key] = seen(key, 0) + count
            if len(container) > BURST:
                full.append(leaf)
        for leaf in reversed(full):
            self._burst(leaf)

    def _burst(self, leaf: int) -> None:
        keys = np.sort(np.fromiter(self.containers[leaf], np.int64, len(self.containers[leaf])))
        cuts = []
        for k in range(BURST // 2, len(keys), BURST // 2):
            # The border before the word of the middle phrase, at the first level that parts them.
            least = cuts[-1] if cuts else int(keys[0])
            for level in (2 * ID_BITS, ID_BITS, 0):
                border = int(keys[k]) >> level << level
                if border > least:
                    cuts.append(border)
                    break
        parts: list[dict[int, int]] = [{} for _ in range(len(cuts) + 1)]
        place = dict(zip(keys.tolist(), np.searchsorted(cuts, keys, side="right").tolist()))
        for key, count in self.containers[leaf].items():
            parts[place[key]][key] = count
        self.containers[leaf:leaf + 1] = parts
        self.starts[leaf + 1:leaf + 1] = cuts

    def spill(self, keep: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take whole leaves out, the fullest first, until ``keep`` phrases are left; each is a sorted run."""
        held = len(self)
        for leaf in sorted(range(len(self.containers)), key=lambda k: -len(self.containers[k])):
            container = self.containers[leaf]
            if held <= keep or not container:
                break
            held -= len(container)
            self.containers[leaf] = {}
            keys = np.fromiter(container, np.int64, len(container))
            order = np.argsort(keys)
            yield keys[order], np.fromiter(container.values(), np.int64, len(container))[order]


def pack(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compress well when most numbers are small."""
    return np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel()
