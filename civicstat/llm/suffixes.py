"""Suffix arrays of byte strings by induced sorting, with their common prefixes.

The text's suffixes are classified as smaller (S) or larger (L) than their
right neighbour. Only the leftmost smaller ones are sorted by comparison; the
rest of the order follows from theirs in two linear scans. A scan takes the
suffixes of one first byte together instead of one by one: each batch places
its left neighbours behind those already in their buckets, and neighbours
that fall into the bucket itself form the next batch.
"""

from __future__ import annotations

import numpy as np

from civicstat.llm.bytetext import RangeHasher


def _smaller(text: np.ndarray) -> np.ndarray:
    """Marks the suffixes that are smaller than the one a byte to the right."""
    n = len(text)
    change = np.full(n, n - 1)
    differ = np.flatnonzero(text[:-1] != text[1:])
    change[differ] = differ
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = text[change] < text[np.minimum(change + 1, n - 1)]
    smaller[-1] = True
    return smaller


def _scan(order: np.ndarray, text: np.ndarray, fits: np.ndarray, places: np.ndarray, seeds: list[np.ndarray], step: int) -> None:
    """Fill ``order`` with the suffixes that ``fits`` marks, from those already known.

    ``places`` has each bucket's next free place and moves by ``step``;
    ``seeds`` has each bucket's known suffixes of the other class.
    """
    buckets = range(len(seeds)) if step > 0 else range(len(seeds) - 1, -1, -1)
    done = places.copy()
    for c in buckets:
        waiting = seeds[c]
        while True:
            if done[c] != places[c]:
                batch = order[done[c] : places[c]] if step > 0 else order[places[c] + 1 : done[c] + 1][::-1]
                done[c] = places[c]
            elif waiting is not None:
                batch, waiting = waiting, None
            else:
                break
            left = batch[batch > 0] - 1
            left = left[fits[left]]
            if not len(left):
                continue
            first = text[left]
            by_bucket = np.argsort(first, kind="stable")
            left, first = left[by_bucket], first[by_bucket]
            heads = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
            sizes = np.diff(np.append(heads, len(first)))
            nth = np.arange(len(first)) - np.repeat(heads, sizes)
            order[places[first] + step * nth] = left
            places[first[heads]] += step * sizes


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the leftmost smaller ones."""
    letters = int(text.max()) + 1
    ends = np.cumsum(np.bincount(text, minlength=letters))
    begins = ends - np.bincount(text, minlength=letters)
    order = np.full(len(text), -1)
    bounds = np.searchsorted(text[leftmost], np.arange(letters + 1))
    heads = begins.copy()
    _scan(order, text, ~smaller, heads, [leftmost[a:b] for a, b in zip(bounds, bounds[1:])], 1)
    larger = [order[a:b][::-1].copy() for a, b in zip(begins, heads)]
    _scan(order, text, smaller, ends - 1, larger, -1)
    order[0] = len(text) - 1
    return order


def _rank(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names, by renaming ever longer runs of them."""
    width = 1
    while True:
        following = np.zeros(len(names), np.int64)
        following[:-width] = names[width:] + 1 if width < len(names) else 0
        keys = names * (len(names) + 2) + following
        order = np.argsort(keys, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(keys[order][1:] != keys[order][:-1])])
        if fresh[-1] == len(names) - 1 or width >= len(names):
            return order
        names = np.empty_like(names)
        names[order] = fresh
        width *= 2


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in sorted order."""
    if not len(data):
        return np.zeros(0, np.int64)
    text = np.append(data.astype(np.uint16) + 1, np.uint16(0))  # 0 ends the text
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    by_byte = leftmost[np.argsort(text[leftmost], kind="stable")]
    order = _induce(text, smaller, by_byte)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    rough = order[is_leftmost[order]]
    # Equal substrings between leftmost smaller positions get equal names.
    ends = np.append(leftmost[1:] + 1, len(text))
    hasher = RangeHasher()
    hasher.load_values(text.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    prints = hasher.of(leftmost, ends)
    which = np.searchsorted(leftmost, rough)
    names = np.empty(len(leftmost), np.int64)
    names[which] = np.concatenate([[0], np.cumsum(prints[which][1:] != prints[which][:-1])])
    return _induce(text, smaller, leftmost[_rank(names)])[1:]


def permuted_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """By text position: bytes each suffix shares with the one before it in sorted order.

    One position further right the shared prefix is one byte shorter, unless
    the two suffixes also differ on their left; only those are compared.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    compared = (before <= 0) | (data[np.arange(n) - 1] != data[np.maximum(before, 1) - 1])
    compared[0] = True
    at = np.flatnonzero(compared)
    shared = np.zeros(n, np.int64)
    live = at[before[at] >= 0]
    depth = 0
    while len(live):
        live = live[np.maximum(live, before[live]) + depth < n]
        live = live[data[live + depth] == data[before[live] + depth]]
        depth += 1
        shared[live] = depth
    last = np.zeros(n, np.int64)
    last[at] = at
    last = np.maximum.accumulate(last)
    return np.maximum(shared[last] - (np.arange(n) - last), 0)
