"""Byte-pair merges of many words at once, in rounds over flat symbol arrays.

A round finds the best-ranked pair of every word (a segmented minimum), merges it at all its places in all words
simultaneously, and compacts the arrays.  Words without a mergeable pair leave; the rounds end when none is left.
Each word so sees the same merges, in the same order, as when its pairs were taken one by one from a queue.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

NONE = np.int64(2**31 - 1)


class MergeTable:
    """Which neighbouring symbols merge, how early (lower ranks first), and into which symbol."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        self.keys = np.append(left.astype(np.int64) << 32 | right.astype(np.int64), -1)
        self.rank = np.append(rank.astype(np.int64), NONE)
        self.merged = np.append(merged.astype(np.int32), 0)
        # An open hash table of places in these arrays; empty slots name the last place, which is no pair.
        self.slots = np.full(2**21, len(left), np.int32)
        waiting = np.arange(len(left))
        slot = self._slot(self.keys[:-1])
        while len(waiting):
            free = waiting[self.slots[slot[waiting]] == len(left)]
            self.slots[slot[free]] = free
            waiting = waiting[self.slots[slot[waiting]] != waiting]
            slot[waiting] = (slot[waiting] + 1) % len(self.slots)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).view(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NONE`` where the pair doesn't merge) and merged symbol of each pair."""
        wanted = left.astype(np.int64) << 32 | right
        slot = self._slot(wanted)
        place = self.slots[slot]
        none = len(self.keys) - 1
        other = np.flatnonzero((self.keys[place] != wanted) & (place != none))
        while len(other):
            slot[other] = (slot[other] + 1) % len(self.slots)
            place[other] = self.slots[slot[other]]
            other = other[(self.keys[place[other]] != wanted[other]) & (place[other] != none)]
        return self.rank[place], self.merged[place]


def _in_one_round(places: np.ndarray, word: np.ndarray, ends: np.ndarray, symbols: np.ndarray, merged: np.ndarray,
                  rank: np.ndarray, table: MergeTable) -> np.ndarray:
    """Which of a word's equally ranked ``places`` merge together, as if they were taken one by one from the left.

    A place that shares a symbol with the merge before it is gone.  Where a merge opens a pair that goes before the places
    behind it, these wait.
    """
    number = np.arange(len(places))
    run = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, number, 0))
    kept = (number - run) % 2 == 0
    places, word = places[kept], word[kept]
    new, rank, stop = merged[places], rank[word], ends[word]
    first = np.diff(word, prepend=-1) > 0
    left = np.where(np.diff(places, prepend=-3) == 2, np.roll(new, 1), symbols[places - 1])
    opens = np.zeros(len(places), bool)
    begins = np.concatenate(([0], ends))[word]
    for one, other, inside in ((left, new, places > begins),
                               (new, symbols[np.minimum(places + 2, len(symbols) - 1)], places + 2 < stop)):
        opens[inside] |= table.look_up(one[inside], other[inside])[0] <= rank[inside]
    opened = np.cumsum(opens) - opens
    waits = opened > np.maximum.accumulate(np.where(first, opened, 0))
    kept[np.flatnonzero(kept)[waits]] = False
    return kept


def merge_words(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges; returns the remaining symbols of all words in order, and how many each word has.

    ``symbols`` holds the words one after the other, ``lengths`` their numbers of symbols (at least 1 each).
    """
    left = np.asarray(lengths, np.int64)
    words = np.arange(len(left))
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []      # words, their lengths, their symbols
    ranks, merged = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int32)
    if len(symbols) > 1:
        ranks[:-1], merged[:-1] = table.look_up(symbols[:-1], symbols[1:])
        ranks[np.cumsum(left) - 1] = NONE
    while len(words):
        best = np.minimum.reduceat(ranks, np.cumsum(left) - left)
        active = best != NONE
        if not active.all():
            stays = np.repeat(active, left)
            done.append((words[~active], left[~active], symbols[~stays]))
            words, left, symbols, ranks, merged, best = (words[active], left[active], symbols[stays], ranks[stays],
                                                         merged[stays], best[active])
            if not len(words):
                break
        places, word, taken = np.flatnonzero(ranks == np.repeat(best, left)), slice(None), 1
        if len(places) > len(words):
            ends = np.cumsum(left)
            word = np.searchsorted(ends, places, "right")
            kept = _in_one_round(places, word, ends, symbols, merged, best, table)
            places, word = places[kept], word[kept]
            taken = np.bincount(word, minlength=len(words))
        symbols[places] = merged[places]
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        symbols, ranks, merged = symbols[keep], ranks[keep], merged[keep]
        places = places - np.arange(len(places))
        left = left - taken
        ends = np.cumsum(left)
        is_last = places == ends[word] - 1
        ranks[places[is_last]] = NONE
        for at in (places[~is_last], places[places > (ends - left)[word]] - 1):
            ranks[at], merged[at] = table.look_up(symbols[at], symbols[at + 1])
    order = np.concatenate([w for w, _, _ in done]) if done else np.empty(0, np.int64)
    counts = np.concatenate([n for _, n, _ in done]) if done else np.empty(0, np.int64)
    flat = np.concatenate([s for _, _, s in done]) if done else symbols
    by_word = np.argsort(order)
    first = (np.cumsum(counts) - counts)[by_word]
    counts = counts[by_word]
    out = np.cumsum(counts) - counts
    return flat[np.repeat(first - out, counts) + np.arange(len(flat))], counts


def cut_words(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The ids of each word as little-endian 32-bit numbers."""
    data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


class WordMemory:
    """Encodes texts given as lists of words, and each distinct word once as long as it is remembered."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], limit: int = 700_000):
        self.encode_words, self.limit = encode_words, limit
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """Joined ids of each text's words, as little-endian 32-bit numbers."""
        words = set().union(*texts)
        missing = [word for word in words if word not in self.known]
        if len(self.known) + len(missing) > self.limit:
            self.known.clear()
            missing = list(words)
        if missing:
            self.known.update(zip(missing, self.encode_words(missing)))
        return [b"".join(map(self.known.__getitem__, text)) for text in texts]
