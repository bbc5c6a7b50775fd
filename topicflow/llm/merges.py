"""Byte-pair merging of many short sequences side by side, in numpy."""
from __future__ import annotations

import numpy as np

NEVER = np.iinfo(np.int64).max


class Merges:
    """Pairs of neighbouring ids that merge to another id.

    ``left``, ``right``: the pairs; ``rank``: the place of each in the order of
    merging; ``made``: the id that a rank makes. With ``one_by_one`` each
    sequence merges one pair at a time, which is needed where a merge can make a
    pair that comes before it in the order.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, made: np.ndarray, one_by_one: bool = False):
        pairs = left << 32 | right
        order = np.argsort(pairs)
        self.pairs, self.rank, self.made, self.one_by_one = pairs[order], rank[order], made, one_by_one

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NEVER`` where it doesn't merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], NEVER)

    def merge(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges until no pair is left.

        Sequence i is ``ids[first[i]:first[i + 1]]``, none is empty. Returns both
        arrays after merging.
        """
        sequences = len(first) - 1
        of = np.repeat(np.arange(sequences), np.diff(first))
        done_ids, done_of = [ids[:0]], [of[:0]]
        ranks = np.append(self._ranks(ids[:-1], ids[1:]), NEVER)[:len(ids)]
        ranks[first[1:] - 1] = NEVER
        while len(ids):
            begins = np.flatnonzero(np.diff(of, prepend=-1))
            best = np.minimum.reduceat(ranks, begins)
            best = np.repeat(best, np.diff(np.append(begins, len(ids))))
            active = best < NEVER
            done_ids.append(ids[~active])
            done_of.append(of[~active])
            ids, of, ranks, best = ids[active], of[active], ranks[active], best[active]
            if not len(ids):
                break
            at = np.flatnonzero(ranks == best)
            if self.one_by_one:
                at = at[np.flatnonzero(np.diff(of[at], prepend=-1))]
            else:  # in a run of one repeated id, every other pair merges
                starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                at = at[(np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))) % 2 == 0]
            ids[at] = self.made[ranks[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            ids, of, ranks = ids[keep], of[keep], ranks[keep]
            for changed in (at, at[at > 0] - 1):
                after = np.minimum(changed + 1, len(ids) - 1)
                inside = (of[after] == of[changed]) & (after > changed)
                ranks[changed] = np.where(inside, self._ranks(ids[changed], ids[after]), NEVER)
        ids, of = np.concatenate(done_ids), np.concatenate(done_of)
        order = np.argsort(of, kind="stable")
        return ids[order], np.searchsorted(of[order], np.arange(sequences + 1))
