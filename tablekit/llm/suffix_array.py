"""Suffix arrays by two-stage sorting, on whole arrays of suffixes at a time.

A suffix is either smaller or larger than the suffix that starts one byte later.
Only the smaller ones are sorted directly. The order of the others follows from
a scan over the buckets of first bytes: a suffix's place is known once its
successor has one.
"""

from __future__ import annotations

import numpy as np


def _words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number (zeros past the end)."""
    out = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    for span in (1, 2, 4):
        out = out[:-span] << np.uint64(8 * span) | out[span:]
    return out


def _sort_directly(starts: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` by their suffixes' first ``depth`` bytes, eight at a time.

    Only suffixes tied so far are looked at again, and of those only groups
    whose next bytes differ are sorted.
    """
    if not len(starts):
        return starts
    padded = np.concatenate([words, np.zeros(depth + 8, np.uint64)])
    order = starts[np.argsort(words[starts])]
    key = words[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])  # where a group of ties begins
    tied = np.arange(len(order))
    for d in range(8, depth, 8):
        begins = new[tied]
        tied = tied[~(begins & np.append(begins[1:], True))]
        if not len(tied):
            break
        group, key = np.cumsum(new[tied]), padded[order[tied] + d]
        differs = np.zeros(group[-1] + 1, bool)
        differs[group[1:][(key[1:] != key[:-1]) & ~new[tied[1:]]]] = True
        mixed = np.flatnonzero(differs[group])
        if len(mixed):
            places, group, key = tied[mixed], group[mixed], key[mixed]
            by = np.lexsort((key, group))
            order[places], key = order[places][by], key[by]
            new[places[1:]] |= key[1:] != key[:-1]
    return order


def suffix_array(text: np.ndarray, depth: int, words: np.ndarray | None = None) -> np.ndarray:
    """All positions of ``text`` (uint8), ordered by at least the first ``depth`` bytes of their suffixes.

    ``words`` may pass on the result of ``_words_at``.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    change = np.append(np.sign(np.diff(text.astype(np.int16))), -1)  # a suffix is larger than the empty one after the end
    decided = np.where(change != 0, np.arange(n), n)
    following = np.minimum.accumulate(decided[::-1])[::-1]
    smaller = change[following] > 0
    words = _words_at(text) if words is None else words
    direct = _sort_directly(np.flatnonzero(smaller), words, depth + 8)
    ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for c in range(256):
        larger = waiting[c]
        newest = np.concatenate(larger) if larger else np.zeros(0, np.int64)
        placed = [newest]
        while len(newest):  # runs of the same byte
            newest = newest[newest > 0] - 1
            newest = newest[text[newest] == c]
            placed.append(newest)
        bucket = np.concatenate([*placed, direct[ends[c] : ends[c + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > c]
        firsts = text[before]
        by = np.argsort(firsts, kind="stable")
        cuts = np.searchsorted(firsts[by], np.arange(c + 1, 257))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:]), c + 1):
            if b > a:
                waiting[k].append(before[by[a:b]])
    return np.concatenate(out)


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` (a mask over positions) begin ``length`` bytes that begin at another of them too.

    Neighbours in suffix order are compared; the common prefix of two suffixes
    is the least of those between them, so no pair is missed.
    """
    words = _words_at(text)
    order = suffix_array(text, length, words)
    order = order[starts[order]]
    alive = np.arange(max(0, len(order) - 1))
    offsets = [*range(0, length - 7, 8), length - 8]
    for d in offsets:
        alive = alive[words[order[alive] + d] == words[order[alive + 1] + d]]
    out = np.zeros(len(text), bool)
    out[order[alive]] = out[order[alive + 1]] = True
    return out
