"""A suffix automaton over several sequences: the longest run that a stream shares with any of them."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A stated window that ends at a place of the stream."""

    begin: int
    end: int
    owners: frozenset


class SuffixAutomaton:
    """Finds every window of the given sequences in streams of symbols, in one pass over each stream.

    ``sequences`` holds pairs (owner, symbols). A window is ``window`` neighbouring symbols; a shorter
    sequence, unless empty, is one window. A state stands for all runs that end at the same places of
    the sequences: ``size`` is the longest of them, and ``link`` leads to the state of the longest
    shorter run that also ends elsewhere.
    """

    def __init__(self, sequences: Iterable[tuple[Hashable, Sequence]], window: int):
        self.window = window
        self.next: list[dict] = [{}]
        self.link, self.size = [-1], [0]
        sequences = [(owner, symbols) for owner, symbols in sequences if len(symbols)]
        for _, symbols in sequences:
            state = 0
            for symbol in symbols:
                state = self._extended(state, symbol)
        owners: list[set] = [set() for _ in self.next]
        short: list[dict[int, set]] = [{} for _ in self.next]
        for owner, symbols in sequences:
            state = 0
            for place, symbol in enumerate(symbols):
                state = self.next[state][symbol]
                if place + 1 >= window:
                    owners[self._holding(state, window)].add(owner)
            if len(symbols) < window:
                short[self._holding(state, len(symbols))].setdefault(len(symbols), set()).add(owner)
        #: Per state the owners of the window that its runs of full length end with, and shorter sequences they end with.
        self.owners: list[frozenset] = [frozenset()] * len(self.next)
        self.short: list[tuple[tuple[int, frozenset], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.size.__getitem__):
            above = self.link[state]
            self.owners[state] = self.owners[above] if self.size[above] >= window else frozenset(owners[state])
            own = tuple((n, frozenset(found)) for n, found in sorted(short[state].items(), reverse=True))
            self.short[state] = own + self.short[above]

    def _new(self, size: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, symbol: Hashable) -> int:
        """The state reached from ``state`` by ``symbol`` for runs no longer than this way; parted from longer ones."""
        found = self.next[state][symbol]
        if self.size[found] == self.size[state] + 1:
            return found
        shorter = self._new(self.size[state] + 1, self.link[found], dict(self.next[found]))
        self.link[found] = shorter
        while state >= 0 and self.next[state].get(symbol) == found:
            self.next[state][symbol] = shorter
            state = self.link[state]
        return shorter

    def _extended(self, last: int, symbol: Hashable) -> int:
        """State of the sequence that ends in ``last`` and goes on with ``symbol``."""
        if symbol in self.next[last]:
            return self._split(last, symbol)
        longer, state = self._new(self.size[last] + 1, 0, {}), last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = longer
            state = self.link[state]
        if state >= 0:
            self.link[longer] = self._split(state, symbol)
        return longer

    def _holding(self, state: int, size: int) -> int:
        """State of the last ``size`` symbols of a run that ends in ``state``."""
        while self.size[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, symbols: Iterable[Hashable]) -> Iterator[Match]:
        """Windows in a stream, by their last symbol; neighbouring windows of one run come one after another."""
        following, link, sizes, owners, short, window = self.next, self.link, self.size, self.owners, self.short, self.window
        state = length = 0
        for place, symbol in enumerate(symbols):
            to = following[state].get(symbol)
            while to is None and state:
                state = link[state]
                length = sizes[state]
                to = following[state].get(symbol)
            if to is None:
                continue
            state = to
            length += 1
            if length >= window:
                yield Match(place + 1 - length, place + 1, owners[state])
            if short[state]:
                for size, found in short[state]:
                    if size <= length:
                        yield Match(place + 1 - size, place + 1, found)
