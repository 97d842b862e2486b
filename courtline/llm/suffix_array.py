"""Suffix arrays by induced sorting, in whole-array steps."""

from __future__ import annotations

import numpy as np


def next_true(mask: np.ndarray) -> np.ndarray:
    """For each place, the first true place from there on, or the length."""
    places = np.where(mask, np.arange(len(mask)), len(mask))
    return np.minimum.accumulate(places[::-1])[::-1]


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Place all suffixes, given leftmost-smaller ones in order.

    Buckets hold the suffixes of one first letter. Larger suffixes are placed by
    a pass over the buckets from the left, smaller ones by a pass from the right.
    All suffixes that a bucket's known part leads to are placed in one step.
    """
    counts = np.bincount(text)
    starts = np.cumsum(counts) - counts
    order = np.zeros(len(text), np.int32)
    present = np.flatnonzero(counts)
    by_letter = np.split(seeds, np.searchsorted(text[seeds], np.arange(1, len(counts))))

    def place(known: np.ndarray, want_smaller: bool, edge: np.ndarray) -> None:
        before = known[known > 0] - 1
        before = before[smaller[before] == want_smaller]
        if not len(before):
            return
        letters = text[before]
        by = np.argsort(letters, kind="stable")
        letters, before = letters[by], before[by]
        new = np.bincount(letters, minlength=len(counts))
        rank = np.arange(len(letters)) - (np.cumsum(new) - new)[letters]
        if want_smaller:
            order[edge[letters] - 1 - rank] = before
            edge -= new
        else:
            order[edge[letters] + rank] = before
            edge += new

    heads = starts.copy()
    for letter in present:
        done = starts[letter]
        while done < heads[letter]:
            part, done = order[done:heads[letter]].copy(), heads[letter]
            place(part, False, heads)
        place(by_letter[letter], False, heads)
    tails = starts + counts
    # The text's end is the smallest suffix; no other suffix leads to it.
    order[0] = len(text) - 1
    for letter in present[::-1]:
        done = starts[letter] + counts[letter]
        while done > tails[letter]:
            part, done = order[tails[letter]:done][::-1].copy(), tails[letter]
            place(part, True, tails)
        place(order[starts[letter]:heads[letter]][::-1].copy(), True, tails)
        if letter == 0:
            break
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` letters at least.

    ``text`` holds small non-negative integers and ends in its only 0.
    """
    step = np.diff(text.astype(np.int64))
    change = np.append(step != 0, True)
    smaller = np.append(step, 1)[next_true(change)] > 0  # smaller than the suffix that follows
    leftmost = smaller & ~np.append(True, smaller[:-1])
    seeds = np.flatnonzero(leftmost)
    sorted_seeds = induce(text, smaller, seeds[np.argsort(text[seeds], kind="stable")])
    sorted_seeds = sorted_seeds[leftmost[sorted_seeds]]

    # Equal substrings between leftmost-smaller places get the same name.
    length = np.zeros(len(text), np.int64)
    length[seeds] = np.diff(np.append(seeds, len(text)))
    a, b = sorted_seeds[:-1], sorted_seeds[1:]
    same = np.flatnonzero(length[a] == length[b])
    for k in range(int(length.max(initial=0)) + 1):
        at = same[k <= length[a[same]]]
        differ = text[np.minimum(a[at] + k, len(text) - 1)] != text[
            np.minimum(b[at] + k, len(text) - 1)]
        if not len(at):
            break
        same = np.setdiff1d(same, at[differ], assume_unique=True) if differ.any() else same
    new = np.ones(len(sorted_seeds), np.int64)
    new[same + 1] = 0
    names = np.zeros(len(text), np.int64)
    names[sorted_seeds] = np.cumsum(new)
    names = names[seeds]

    # The string of names is sorted in turn, by twice as many names each time.
    reach = 1
    while names.max(initial=0) < len(names) and reach < depth:
        follow = np.append(names[reach:], np.zeros(min(reach, len(names)), np.int64))
        keys = names * (len(names) + 1) + follow
        by = np.argsort(keys, kind="stable")
        names = np.zeros(len(keys), np.int64)
        names[by] = np.cumsum(np.append(True, np.diff(keys[by]) > 0))
        reach *= 2
    return induce(text, smaller, seeds[np.argsort(names, kind="stable")])


def repeats_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of ``order`` shares its first ``length`` letters with the one before.

    The common prefixes are compared in text order, eight letters at a time.
    """
    words = np.zeros(len(text), np.uint64)
    for k in range(8):
        words[:len(text) - k] |= text[k:].astype(np.uint64) << np.uint64(8 * k)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    places = np.flatnonzero(before >= 0)
    for k in [*range(0, length - 8, 8), length - 8]:
        places = places[words[places + k] == words[before[places] + k]]
    shared = np.zeros(len(text), bool)
    shared[places] = True
    return shared[order]
