"""Suffix array by induced sorting and permuted common prefixes, as whole-array operations.

Positions enter the buckets of their first character in batches: everything a bucket induces in
one go is one gather, one stable sort by character and one append per character. The work is
linear in the text for each of the two induction passes.
"""

from __future__ import annotations

import numpy as np

# Places whose prefixes are compared side by side.
BLOCK = 1 << 16


def _ascending_runs(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it (the last one counts as smaller)."""
    starts = np.concatenate([[0], np.flatnonzero(text[1:] != text[:-1]) + 1])
    values = text[starts]
    smaller = np.append(values[:-1] < values[1:], True)
    return np.repeat(smaller, np.diff(np.append(starts, len(text))))


def _deal(positions: np.ndarray, chars: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append each position to its character's bucket, keeping the order."""
    if not len(positions):
        return
    order = np.argsort(chars, kind="stable")
    chars, positions = chars[order], positions[order]
    cuts = np.concatenate([[0], np.flatnonzero(chars[1:] != chars[:-1]) + 1, [len(chars)]])
    for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        buckets[chars[start]].append(positions[start:stop])


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _induce(text: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order."""
    seeded: list[list[np.ndarray]] = [[] for _ in range(size)]
    larger: list[list[np.ndarray]] = [[] for _ in range(size)]
    smaller: list[list[np.ndarray]] = [[] for _ in range(size)]
    _deal(seeds, text[seeds], seeded)
    for c in range(size):
        wave, done = _joined(larger[c]), []
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            chars = text[before]
            _deal(before[chars > c], chars[chars > c], larger)
            wave = before[chars == c]
        larger[c] = done
        before = _joined(seeded[c])
        before = before[before > 0] - 1
        _deal(before, text[before], larger)
    for c in range(size - 1, -1, -1):
        wave, done = _joined(smaller[c]), []
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            chars = text[before]
            _deal(before[chars < c], chars[chars < c], smaller)
            wave = before[chars == c]
        smaller[c] = done
        before = _joined(larger[c])[::-1]
        before = before[before > 0] - 1
        chars = text[before]
        _deal(before[chars < c], chars[chars < c], smaller)
    parts = [np.array([len(text) - 1], np.int32)]
    for c in range(size):
        parts += [*larger[c], _joined(smaller[c])[::-1]]
    return np.concatenate(parts)


def _rank_names(ranks: np.ndarray, tied: np.ndarray, span: int) -> np.ndarray:
    """Rank of every suffix, given the ranks by the first ``span`` names and who shares one.

    A rank is the number of smaller suffixes, so those that are alone keep theirs for good.
    """
    if not len(tied):
        return ranks
    following = np.zeros(len(tied), np.int64)
    inside = tied + span < len(ranks)
    following[inside] = ranks[tied[inside] + span] + 1
    keys = ranks[tied] * (len(ranks) + 1) + following
    order = np.argsort(keys)
    keys, tied = keys[order], tied[order]
    new = np.append(True, keys[1:] != keys[:-1])
    group = np.append(True, ranks[tied[1:]] != ranks[tied[:-1]])
    place = np.arange(len(tied))
    start = np.maximum.accumulate(np.where(new, place, 0))
    ranks = ranks.copy()
    ranks[tied] += start - np.maximum.accumulate(np.where(group, place, 0))
    alone = new & np.append(new[1:], True)
    return _rank_names(ranks, np.sort(tied[~alone]), 2 * span)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``data`` (uint8) in order."""
    text = np.zeros(len(data) + 1, np.uint16)
    text[:-1] = data
    text[:-1] += 1
    size = 257
    if len(data) < 2:
        return np.arange(len(data))
    ascending = _ascending_runs(text)
    marks = (np.flatnonzero(ascending[1:] & ~ascending[:-1]) + 1).astype(np.int32)
    is_mark = np.zeros(len(text), bool)
    is_mark[marks] = True
    first = _induce(text, marks, size)
    ordered = first[is_mark[first]]
    # Two neighbours share a name if they run alike up to and including the next mark.
    length = np.zeros(len(text), np.int32)
    length[marks[:-1]] = np.diff(marks) + 1
    same = np.flatnonzero(length[ordered[1:]] == length[ordered[:-1]])
    alike = np.zeros(len(ordered) - 1, bool)
    step = 0
    while len(same):
        left, right = ordered[same], ordered[same + 1]
        over = length[left] <= step
        alike[same[over]] = True
        left, right, same = left[~over], right[~over], same[~over]
        same = same[text[left + step] == text[right + step]]
        step += 1
    new = np.append(True, ~alike)
    names = np.zeros(len(text), np.int32)
    names[ordered] = np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))
    is_mark[ordered[new & np.append(new[1:], True)]] = False
    ranks = names[marks].astype(np.int64)
    del first, length, names, same, alike
    ranks = _rank_names(ranks, np.flatnonzero(is_mark[marks]), 1)
    seeds = np.empty_like(marks)
    seeds[ranks] = marks
    return _induce(text, seeds, size)[1:]


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in ``order``.

    Where the bytes before both suffixes agree, the value is one less than at the position
    before, so only the other places are compared, eight bytes at a time.
    """
    n = len(data)
    before = np.empty(n, np.int32)
    before[order[1:]] = order[:-1]
    before[order[0]] = n
    padded = np.zeros(n + 16, np.uint8)
    padded[:n] = data
    words = np.ndarray((n + 8,), "<u8", padded, strides=(1,))
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (before[1:] < n) & (data[:-1] == padded[before[1:] - 1])
    heads = np.flatnonzero(~follows).astype(np.int32)
    shared = np.zeros(len(heads), np.int32)
    for start in range(0, len(heads), BLOCK):
        open_ = start + np.flatnonzero(before[heads[start:start + BLOCK]] < n)
        while len(open_):
            a, b = heads[open_] + shared[open_], before[heads[open_]] + shared[open_]
            differ = words[a] ^ words[b]
            lowest = differ & (~differ + np.uint64(1))
            step = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
            room = n - np.maximum(a, b)
            shared[open_] += np.minimum(step, room).astype(np.int32)
            open_ = open_[(differ == 0) & (room > 8)]
    source = np.cumsum(~follows, dtype=np.int32) - np.int32(1)
    out = (shared + heads)[source]
    out -= np.arange(n, dtype=np.int32)
    return out
