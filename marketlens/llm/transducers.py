"""Weighted acyclic automata: sorted phrases with counts, stored with their common beginnings and endings shared.

A state knows how many phrases come before those that go on with each of its words. Along a phrase these numbers add up to its
rank, and its count lies at that rank, so states that continue alike are one state whatever their phrases' counts.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import accumulate, groupby
from operator import itemgetter

#: A sequence of words in UTF-8.
Phrase = tuple[bytes, ...]


class CountTransducer:
    """Maps phrases to counts. ``states[s]`` is ``(final, words, targets, ranks)``, and the last state is the start.

    ``ranks`` has one number more than there are words: how many phrases can be finished from the state.
    """

    def __init__(self, states: list[tuple], counts: list[int]):
        self.states, self.counts = states, counts

    @classmethod
    def build(cls, entries: Iterable[tuple[Phrase, int]]) -> CountTransducer:
        """Build from entries in ascending order of their phrases, each state as soon as nothing can be added to it."""
        states: list[tuple] = []
        known: dict[tuple, int] = {}
        counts: list[int] = []
        # The states along the last phrase: whether a phrase ends there, and the words that lead on with their targets.
        path: list[list] = [[False, [], []]]
        last: Phrase = ()

        def finished(state: list) -> tuple:
            final, words, targets = state
            ranks = accumulate((states[target][3][-1] for target in targets), initial=int(final))
            return final, tuple(words), tuple(targets), tuple(ranks)

        def close(length: int) -> None:
            while len(path) > length + 1:
                state = finished(path.pop())
                if state not in known:
                    known[state] = len(states)
                    states.append(state)
                path[-1][2].append(known[state])

        for phrase, count in entries:
            shared = 0
            while shared < min(len(last), len(phrase)) and last[shared] == phrase[shared]:
                shared += 1
            close(shared)
            for word in phrase[shared:]:
                path[-1][1].append(word)
                path.append([False, [], []])
            path[-1][0] = True
            counts.append(count)
            last = phrase
        close(0)
        states.append(finished(path[0]))
        return cls(states, counts)

    def count(self, phrase: Phrase) -> int:
        """The count of a phrase; 0 if it is not held."""
        state, rank = self.states[-1], 0
        for word in phrase:
            _, words, targets, ranks = state
            at = bisect_left(words, word)
            if words[at : at + 1] != (word,):
                return 0
            rank += ranks[at]
            state = self.states[targets[at]]
        return self.counts[rank] if state[0] else 0

    def __iter__(self) -> Iterator[tuple[Phrase, int]]:
        """All entries in ascending order."""
        return zip(self._phrases(self.states[-1]), self.counts)

    def _phrases(self, state: tuple) -> Iterator[Phrase]:
        final, words, targets, _ = state
        if final:
            yield ()
        for word, target in zip(words, targets):
            for rest in self._phrases(self.states[target]):
                yield word, *rest

    def dumps(self) -> bytes:
        return pickle.dumps((self.states, self.counts), protocol=5)

    @classmethod
    def loads(cls, data: bytes) -> CountTransducer:
        return cls(*pickle.loads(data))


def union(transducers: Iterable[CountTransducer], least: int = 0) -> CountTransducer:
    """One transducer of all phrases with the sums of their counts, without those below ``least``."""
    entries = groupby(merge(*transducers, key=itemgetter(0)), key=itemgetter(0))
    summed = ((phrase, sum(count for _, count in own)) for phrase, own in entries)
    return CountTransducer.build((phrase, count) for phrase, count in summed if count >= least)
