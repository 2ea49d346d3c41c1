"""Byte-pair merging of many short symbol sequences at once, held as one ragged numpy array.

All sequences lie end to end in one array. Every round finds each sequence's lowest-ranked
neighbouring pair and merges it in all sequences at the same time, so the number of numpy calls
follows the longest merge history and not the number of sequences.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Rank of a pair that never merges.
NEVER = np.int32(2**31 - 1)


class PairTable:
    """Ranks and results of mergeable pairs, in an open-addressed hash table read by whole arrays."""

    def __init__(self, left, right, rank, merged):
        left, right = np.asarray(left, np.int64), np.asarray(right, np.int64)
        self.bits = max(4, int(4 * len(left)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.rank = np.full(1 << self.bits, NEVER, np.int32)
        self.merged = np.zeros(1 << self.bits, np.int32)
        pair = (left << 32) | right
        waiting, slot = np.arange(len(pair)), self._slot(pair)
        while len(waiting):
            free = self.keys[slot] == -1
            first = np.zeros(len(waiting), bool)
            first[np.unique(slot, return_index=True)[1]] = True
            placed = free & first
            at, who = slot[placed], waiting[placed]
            self.keys[at] = pair[who]
            self.rank[at] = np.asarray(rank)[who]
            self.merged[at] = np.asarray(merged)[who]
            waiting, slot = waiting[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, pair):
        mixed = pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left, right):
        """Rank and merged symbol of each pair; NEVER where the pair does not merge."""
        pair = (left.astype(np.int64) << 32) | right
        slot = self._slot(pair)
        seen = self.keys[slot]
        lost = np.flatnonzero((seen != pair) & (seen != -1))
        while len(lost):
            slot[lost] = (slot[lost] + 1) & (len(self.keys) - 1)
            seen = self.keys[slot[lost]]
            lost = lost[(seen != pair[lost]) & (seen != -1)]
        hit = self.keys[slot] == pair
        return np.where(hit, self.rank[slot], NEVER), self.merged[slot]


def merge_all(symbols, lengths, table: PairTable, every_match: bool):
    """Merge every sequence to its end; returns the surviving symbols and their number per sequence.

    ``every_match`` merges all occurrences of a sequence's lowest-ranked pair in one round, which
    equals merging them one by one when a merged symbol only takes part in later-ranked pairs.
    Otherwise only the leftmost occurrence merges per round. ``lengths`` must all be positive.
    """
    symbols, lengths = np.asarray(symbols, np.int32), np.asarray(lengths, np.int64)
    counts = np.zeros(len(lengths), np.int64)
    done_symbols, done_owner = [], []
    owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    rank = np.full(len(symbols), NEVER, np.int32)
    merged = np.zeros(len(symbols), np.int32)
    inner = np.flatnonzero(owner[:-1] == owner[1:])
    rank[inner], merged[inner] = table.find(symbols[inner], symbols[inner + 1])
    while len(symbols):
        new = np.empty(len(owner), bool)
        new[0] = True
        np.not_equal(owner[1:], owner[:-1], out=new[1:])
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(symbols))
        low = np.minimum.reduceat(rank, starts)
        over = low == NEVER
        if over.any():
            ended = np.repeat(over, sizes)
            done_symbols.append(symbols[ended])
            done_owner.append(owner[ended])
            counts[owner[starts[over]]] = sizes[over]
            going = ~ended
            symbols, owner, rank, merged = symbols[going], owner[going], rank[going], merged[going]
            low, sizes = low[~over], sizes[~over]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == np.repeat(low, sizes))
        if every_match:
            # Of overlapping matches, as in "aaa", every second one counts from the left.
            order = np.arange(len(at))
            head = np.ones(len(at), bool)
            head[1:] = at[1:] != at[:-1] + 1
            at = at[(order - np.maximum.accumulate(np.where(head, order, 0))) % 2 == 0]
        else:
            first = np.ones(len(at), bool)
            first[1:] = owner[at[1:]] != owner[at[:-1]]
            at = at[first]
        symbols[at] = merged[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))
        symbols, owner, rank, merged = symbols[keep], owner[keep], rank[keep], merged[keep]
        near = np.zeros(len(symbols), bool)
        near[at] = True
        near[at[at > 0] - 1] = True
        changed = np.flatnonzero(near)
        rank[changed] = NEVER
        changed = changed[changed + 1 < len(symbols)]
        changed = changed[owner[changed] == owner[changed + 1]]
        rank[changed], merged[changed] = table.find(symbols[changed], symbols[changed + 1])
    if not done_symbols:
        return np.zeros(0, np.int32), counts
    owners = np.concatenate(done_owner)
    return np.concatenate(done_symbols)[np.argsort(owners, kind="stable")], counts


def merge_one(symbols: list[int], pairs: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge one long sequence by a heap, leftmost lowest-ranked pair first, in n log n steps."""
    count = len(symbols)
    symbols, after, before = list(symbols), list(range(1, count + 1)), list(range(-1, count - 1))
    heap = [(pairs[p][0], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in pairs]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= count or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j] = pairs[pair][1], -1
        after[i] = after[j]
        if after[i] < count:
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < count:
                pair = (symbols[left], symbols[after[left]])
                if pair in pairs:
                    heapq.heappush(heap, (pairs[pair][0], left, pair))
    return [s for s in symbols if s >= 0]
