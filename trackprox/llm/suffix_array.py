"""Suffix arrays of byte arrays, sorted as deep as needed."""

from __future__ import annotations

import numpy as np

_BYTE_STEPS = np.array([1 << 8 * k for k in range(8)], np.uint64)


def words_at(data: np.ndarray) -> np.ndarray:
    """For each position, its next eight bytes as a number that sorts like them; zeros follow the
    end."""
    out = np.append(data, np.zeros(7, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        out = (out[:-step] << np.uint64(8 * step)) | out[step:]
    return out


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the order of the ``depth`` bytes from there on (or a few more), and the
    rank of each position: equal where these bytes are equal.

    Larsson and Sadakane's refinement: suffixes that agree in their first h bytes are sorted by
    the rank of the suffix h bytes on, which settles 2h bytes. Settled suffixes are left alone.
    """
    n, key = len(data), words_at(data)
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])[:n]
    group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int64)
    rank[order] = group + 1
    h = 8
    while h < depth:
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(open_):
            break
        at = order[open_]
        pair = (rank[at] << 32) | rank[np.minimum(at + h, n)]
        by = np.argsort(pair, kind="stable")
        order[open_], pair = at[by], pair[by]
        new[open_] = np.concatenate([[True], pair[1:] != pair[:-1]])
        group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order[open_]] = group[open_] + 1
        h *= 2
    return order, rank[:n]


def occurrences(data: np.ndarray, order: np.ndarray, patterns: list[bytes]
                ) -> tuple[np.ndarray, np.ndarray]:
    """For each pattern, the range of ``order`` whose suffixes begin with it, by binary search.
    ``order`` has to be as deep as the longest pattern."""
    parts = -(-max(map(len, patterns)) // 8)
    table = lambda xs: np.frombuffer(b"".join(xs), ">u8").astype(np.uint64).reshape(-1, parts)
    want = table([p.ljust(8 * parts, b"\0") for p in patterns])
    mask = table([(b"\xff" * len(p)).ljust(8 * parts, b"\0") for p in patterns])
    key = np.append(words_at(data), np.zeros(8 * parts, np.uint64))
    ends = []
    for past in (False, True):
        low, high = np.zeros(len(want), np.int64), np.full(len(want), len(order))
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            at, before, same = order[middle], np.zeros(len(busy), bool), np.ones(len(busy), bool)
            for k in range(parts):
                have = key[at + 8 * k] & mask[busy, k]
                before |= same & (have < want[busy, k])
                same &= have == want[busy, k]
            go = before | (same & past)
            low[busy[go]] = middle[go] + 1
            high[busy[~go]] = middle[~go]
        ends.append(low)
    return ends[0], ends[1]


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in ``order``, how many bytes its suffix shares with the one before, up to
    ``most``.

    Kasai's rule: going one byte on in the text loses at most one shared byte, so no comparison
    starts anew. Stretches of the text go side by side, one byte at a time. Where
    ``order`` leaves equal suffixes in another order, the count begins at zero again.
    """
    n = len(data)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    before = np.where(rank > 0, order[rank - 1], n)
    padded = np.append(data, np.zeros(8 + most, np.uint8))
    key = words_at(padded)
    stretch = max(256, most)
    begin = np.arange(0, n, stretch)
    shared, out = np.zeros(len(begin), np.int64), np.zeros(n, np.int64)
    for step in range(min(stretch, n)):
        at = begin + step
        if at[-1] >= n:
            at, shared = at[:-1], shared[:-1]
            begin = begin[:-1]
        other = before[at]
        if step:
            came = np.minimum(before[at - 1] + 1, n - 1)
            shared = np.where((other < n) & (rank[came] < rank[at]), np.maximum(shared - 1, 0), 0)
        busy = np.flatnonzero(other < n)
        while busy.size:
            a, b = at[busy] + shared[busy], other[busy] + shared[busy]
            differ = key[np.minimum(a, n)] ^ key[np.minimum(b, n)]
            more = 8 - np.searchsorted(_BYTE_STEPS, differ, "right")
            room = np.minimum(most - shared[busy], n - np.maximum(a, b))
            shared[busy] += np.minimum(more, room)
            busy = busy[(more == 8) & (room > 8)]
        out[rank[at]] = shared
    return out
