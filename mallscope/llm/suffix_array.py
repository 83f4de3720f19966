"""Suffix arrays and common prefixes of many short byte blocks at once, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of all blocks, and each suffix's place in that order.

    ``blocks`` is a matrix of bytes with one block per row; suffixes end with
    their block and are numbered through the matrix.  They are sorted by their
    first seven bytes; then the groups of suffixes that are still equal are
    refined by the ranks of the suffixes that follow, which doubles the sorted
    length each time (Larsson and Sadakane).  Equal suffixes keep their order.
    """
    count, width = blocks.shape
    # Seven bytes as one number; an end of a block is smaller than any byte.
    digits = np.zeros((count, width + 6), np.int64)
    digits[:, :width] = blocks.astype(np.int64) + 1
    words = digits[:, :width].copy()
    for k in range(1, 7):
        words = words * 257 + digits[:, k : k + width]
    words = words.ravel()
    order = np.argsort(words, kind="stable")
    ranked = words[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    rank = np.empty(len(order), np.int64)
    # A group's rank is the place of its first member, so refined groups never disturb others.
    firsts = np.flatnonzero(new)
    sizes = np.diff(np.r_[firsts, len(order)])
    rank[order] = np.repeat(firsts, sizes)
    open_places = np.flatnonzero(np.repeat(sizes > 1, sizes))
    sorted_length = 7
    while sorted_length < width and len(open_places):
        suffixes = order[open_places]
        ends = suffixes % width + sorted_length >= width
        follow = np.where(ends, 0, rank[np.minimum(suffixes + sorted_length, len(rank) - 1)] + 1)
        keys = rank[suffixes] * (len(rank) + 1) + follow
        inner = np.argsort(keys, kind="stable")
        keys, suffixes = keys[inner], suffixes[inner]
        order[open_places] = suffixes
        firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[firsts, len(keys)])
        rank[suffixes] = np.repeat(open_places[firsts], sizes)
        open_places = open_places[np.repeat(sizes > 1, sizes)]
        sorted_length *= 2
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return order, place


def common_prefixes(blocks: np.ndarray, order: np.ndarray, place: np.ndarray, most: int) -> np.ndarray:
    """Length, up to ``most``, of the prefix that each sorted suffix shares with the one before it.

    Kasai's rule: dropping a suffix's first byte shortens its common prefix by
    one at most.  All blocks advance through their suffixes side by side.
    """
    count, width = blocks.shape
    flat = blocks.ravel()
    result = np.zeros(len(order), np.int64)
    length = np.zeros(count, np.int64)
    starts = np.arange(count) * width
    for at in range(width - most + 1):  # later suffixes are shorter than ``most``
        own = starts + at
        before = place[own] - 1
        other = order[before]
        length = np.where(before < 0, 0, np.maximum(length - 1, 0))
        limit = np.where(before < 0, 0, np.minimum(most, width - np.maximum(at, other % width)))
        live = np.flatnonzero(length < limit)
        while len(live):
            live = live[flat[own[live] + length[live]] == flat[other[live] + length[live]]]
            length[live] += 1
            live = live[length[live] < limit[live]]
        result[place[own]] = length
    return result
