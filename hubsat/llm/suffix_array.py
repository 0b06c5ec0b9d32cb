"""Suffix arrays in two stages, and the repeats that neighbours in them share."""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place of ``data``, as one number each."""
    return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places in ``text`` in the order of what follows them, exact for the first ``depth`` bytes.

    Only the suffixes that are smaller than their successors are compared. The
    others start with a byte that is at least the next one, so their order
    follows from their successors': a scan over the buckets of first bytes, from
    the smallest, puts each suffix in its place when its successor has one.
    """
    size = len(text)
    if not size:
        return np.empty(0, np.int64)
    differs = np.append(np.flatnonzero(text[:-1] != text[1:]), size - 1)
    decided = differs[np.searchsorted(differs, np.arange(size))]
    smaller = np.append(text[:-1] < text[1:], False)[decided]

    direct = np.flatnonzero(smaller)
    padded = np.append(text, np.zeros(depth, np.uint8))
    heads = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(heads).view(f"S{depth}").ravel(), kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([size - 1]))  # the empty suffix after it is the smallest
    order = []
    for byte in range(256):
        bucket = list(induced[byte])
        run = np.concatenate(bucket) if bucket else direct[:0]
        while run.size:  # the same byte again, before a suffix that has just got its place
            run = run[run > 0] - 1
            run = run[text[run] == byte]
            bucket.append(run)
        bucket = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]])
        if bucket.size:
            order.append(bucket)
            before = bucket[bucket > 0] - 1
            first = text[before]
            before, first = before[first > byte], first[first > byte]
            by_first = np.argsort(first, kind="stable")
            before, first = before[by_first], first[by_first]
            for part in np.split(before, np.flatnonzero(first[1:] != first[:-1]) + 1):
                if part.size:
                    induced[text[part[0]]].append(part)
    return np.concatenate(order)


def equal_neighbours(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``order``, whether it shares its next ``length`` bytes with the place before it in the order."""
    words = words_at(np.append(text, np.zeros(length + 8, np.uint8)))
    left = np.arange(1, len(order))
    for offset in [*range(0, length - 7, 8), length - 8]:
        left = left[words[order[left] + offset] == words[order[left - 1] + offset]]
    same = np.zeros(len(order), bool)
    same[left] = True
    return same
