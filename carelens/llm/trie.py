"""Double-array tries over runs of word ids, walked for many text positions at once with numpy.

A word id is split into two digits, so a node has at most about the square root of the number of
words as children and nodes pack closely. Node 0 is dead and node 1 is the root.
"""

from __future__ import annotations

import numpy as np

OWN_SPACE = 32  # nodes with more children get a stretch of the arrays to themselves


class DoubleArrayTrie:
    """A trie of equally long runs: child ``d`` of node ``s`` is ``base[s] + d`` if its ``check`` is ``s``."""

    def __init__(self, runs: np.ndarray, n_words: int):
        """``runs`` holds one run of word ids below ``n_words`` per row."""
        self.length = runs.shape[1]
        self.radix = max(2, int(np.ceil(np.sqrt(n_words))))
        self.base = np.zeros(self.radix + 2, np.int32)
        self.check = np.full(self.radix + 2, -1, np.int32)
        digits = np.stack([runs // self.radix, runs % self.radix], axis=2).reshape(len(runs), -1)
        order = np.lexsort(digits.T[::-1])
        digits, node = digits[order], np.ones(len(runs), np.int64)
        begins = np.zeros(len(runs), bool)
        begins[:1] = True
        for depth in range(digits.shape[1]):
            parents = np.flatnonzero(begins)
            begins[1:] |= digits[1:, depth] != digits[:-1, depth]
            children = np.flatnonzero(begins)
            slots = self._place(node[parents], np.searchsorted(children, parents), digits[children, depth])
            node = slots[np.cumsum(begins) - 1]
        self.ends = np.empty(len(runs), np.int64)  # the last node of each run, in the order given
        self.ends[order] = node

    def _grow(self, size: int) -> None:
        more = max(0, size - len(self.base))
        self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
        self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])

    def _place(self, parents: np.ndarray, first: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Find room for all children of ``parents``, those from ``first`` on; return their nodes."""
        counts = np.diff(np.append(first, len(digits)))
        owner = np.repeat(np.arange(len(parents)), counts)
        bases = np.zeros(len(parents), np.int64)
        large = np.flatnonzero(counts > OWN_SPACE)
        bases[large] = len(self.base) + self.radix * np.arange(len(large))
        self._grow(len(self.base) + self.radix * len(large))
        placed = counts > OWN_SPACE
        slots = bases[owner] + digits
        self.check[slots[placed[owner]]] = parents[owner[placed[owner]]]
        rng = np.random.default_rng(len(self.base))
        for least in (OWN_SPACE // 2, OWN_SPACE // 8, 1, 0):  # the larger, the harder to place
            size = max(len(self.base), 3 * len(digits) + self.radix + 2)
            while (wait := ~placed & (counts > least)).any():
                waiting = np.flatnonzero(wait)
                self._grow(size)
                bases[waiting] = rng.integers(2, size - self.radix + 1, len(waiting))
                mine = np.flatnonzero(wait[owner])
                wanted = bases[owner[mine]] + digits[mine]
                fits = self.check[wanted] == -1
                winners = np.zeros(len(mine), bool)
                winners[np.unique(wanted, return_index=True)[1]] = True
                lost = np.bincount(owner[mine[~(fits & winners)]], minlength=len(parents)) > 0
                won = mine[~lost[owner[mine]]]
                slots[won] = bases[owner[won]] + digits[won]
                self.check[slots[won]] = parents[owner[won]]
                settled = waiting[~lost[waiting]]
                placed[settled] = True
                if 4 * len(settled) < len(waiting):
                    size += size // 4 + self.radix
        self.base[parents] = bases
        return slots

    def walk(self, ids: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of ``start`` where a run of the trie begins in ``ids``, and the nodes where they end."""
        at = start[start + self.length <= len(ids)]
        node = np.ones(len(at), np.int32)
        for k in range(self.length):
            for of in (np.floor_divide, np.remainder):
                after = self.base[node] + of(ids[at + k], np.int32(self.radix))
                alive = self.check[after] == node
                at, node = at[alive], after[alive]
        return at, node
