"""Stretches of text that repeat the same words over and over, found exactly and cut down to one copy.

A run is a stretch of words that has a period of ``q`` words, is at least ``REPEATS``
periods and ``LEAST`` words long, and can't be made longer with the same period.
Its start and the word ``q`` further on begin the same ``length - q`` words, which
are preceded and followed by different ones: a maximal pair. So the runs are
the maximal pairs whose distance is small enough for the words they share.

Suffixes of the words are sorted, and the intervals of suffixes that share
words are closed bottom-up, the longest shared words first. When two intervals
join, only neighbouring occurrences are compared: if a third occurrence lies
between two, their distance isn't the smallest period.

Texts without three words that soon come again have no run, and aren't sorted.
"""

from __future__ import annotations

from bisect import bisect
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cropgap.llm.common import column_list, text_slices

LEAST = 6
REPEATS = 4
# Any run holds this many words twice in a row of periods.
_SHARED = 3
_SPACE = "[ \t-\r]+"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words end to end, and the number of words of each text; a null text has none."""
    parts = pc.split_pattern_regex(pc.fill_null(texts.cast(pa.string()), ""), _SPACE)
    words, of = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")
    return words.filter(real), np.bincount(of.filter(real).to_numpy(), minlength=len(texts))


def may_repeat(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The texts in which three words return soon enough for a run; ``text`` numbers each word's text.

    In a run of period ``q`` at least ``3 * q - 2`` words in a row begin three words that
    return within ``q`` words.
    """
    n = len(codes) - 2
    if n <= 0:
        return np.zeros(0, np.int64)
    mixed = text.astype(np.uint64)
    for i in range(3):
        mixed = (mixed[:n] ^ codes[i:n + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed, kind="stable")
    again = np.flatnonzero((mixed[order[1:]] == mixed[order[:-1]]) & (text[order[1:]] == text[order[:-1]]))
    distance = np.full(n, n + 3)
    distance[order[again]] = order[again + 1] - order[again]
    found = np.flatnonzero(distance <= n)
    if not len(found):
        return found
    starts = np.flatnonzero(np.r_[True, (np.diff(found) > 1) | (np.diff(text[found]) > 0)])
    many = np.diff(np.r_[starts, len(found)])
    near = np.minimum.reduceat(distance[found], starts)
    return np.unique(text[found[starts[3 * near <= many + 2]]])


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each suffix in sorted order, and how many codes it shares with the one before it."""
    n, width = len(codes), 1
    levels = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    while levels[-1].max() < n - 1:
        rank = levels[-1].astype(np.int64)
        behind = np.zeros(n, np.int64)
        behind[:max(n - width, 0)] = rank[width:] + 1
        levels.append(np.unique(rank * (n + 1) + behind, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in reversed(levels[:-1]):
        width //= 2
        same = np.flatnonzero(np.maximum(a, b) < n)
        same = same[level[a[same]] == level[b[same]]]
        a[same] += width
        b[same] += width
        shared[same + 1] += width
    return order, shared


def _near_groups(order: np.ndarray, shared: np.ndarray) -> Iterator[tuple[list[int], list[int]]]:
    """Suffixes that share ``_SHARED`` codes or more, for groups with two starts near enough for a run."""
    group = np.cumsum(shared < _SHARED)
    by_start = np.lexsort((order, group))
    gap = np.where(np.diff(group[by_start]) == 0, np.diff(order[by_start]), len(order))
    bounds = np.flatnonzero(np.r_[True, np.diff(group) > 0])
    least = np.minimum.reduceat(np.r_[gap, len(order)], bounds)
    most = np.maximum.reduceat(np.where(shared < _SHARED, 0, shared), bounds)
    ends = np.r_[bounds[1:], len(order)]
    for k in np.flatnonzero((REPEATS - 1) * least <= most):
        yield order[bounds[k]:ends[k]].tolist(), shared[bounds[k]:ends[k]].tolist()


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word codes, by start and period."""
    if len(codes) < LEAST:
        return []
    runs: dict[tuple[int, int], int] = {}
    order, shared = sorted_suffixes(codes)
    word = [*codes.tolist(), None]

    def compare(a: int, b: int, same: int) -> None:
        """Note the run that starts with occurrences ``a`` and ``b`` of the same words, if there is one."""
        period = b - a
        if same < (REPEATS - 1) * period or same + period < LEAST:
            return
        # The word to the left of the first text word is none; index -1 has it.
        if word[a - 1] != word[b - 1] and word[a + same] != word[b + same]:
            run = a, same + period
            runs[run] = min(period, runs.get(run, period))

    def join(large: deque, small: deque, same: int) -> deque:
        if len(large) < len(small):
            large, small = small, large
        for start in small:
            if start < large[0]:
                compare(start, large[0], same)
                large.appendleft(start)
            elif start > large[-1]:
                compare(large[-1], start, same)
                large.append(start)
            else:
                place = bisect(large, start)
                compare(large[place - 1], start, same)
                compare(start, large[place], same)
                large.insert(place, start)
        return large

    for starts, depths in _near_groups(order, shared):
        # Open intervals, each with the codes that it shares with the one after it.
        stack: list[tuple[deque, int]] = []
        for start, depth in zip(starts, [*depths[1:], 0]):
            interval = deque([start])
            while stack and stack[-1][1] >= depth:
                before, same = stack.pop()
                interval = join(before, interval, same)
            stack.append((interval, depth))
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``, its words with one period of each run.

    Words are separated by spaces and other ASCII white space, and numbered from 0.
    ``runs`` is a list of ``(start, length, period)``; ``collapsed`` joins the words that
    stay by single spaces. A null or empty text has no words. Input columns with
    these names are replaced, all others and repeated rows are kept.
    """
    docs = docs.drop("n_words", "runs", "collapsed")
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, many = split_words(batch.column("text"))
            codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            ends = np.cumsum(many)
            found: list[list[tuple[int, int, int]]] = [[] for _ in many]
            dropped = np.zeros(len(words) + 1, np.int64)
            for t in may_repeat(codes, np.repeat(np.arange(len(many)), many)).tolist():
                first = ends[t] - many[t]
                found[t] = find_runs(codes[first:ends[t]])
                for start, length, period in found[t]:
                    dropped[first + start + period] += 1
                    dropped[first + start + length] -= 1
            stays = np.cumsum(dropped[:-1]) == 0
            left = np.r_[0, np.cumsum(stays)][np.r_[0, ends]]
            lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(stays)))
            runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found], kind)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(many, pa.int64()), runs, pc.binary_join(lists, " ")],
                [*batch.schema.names, "n_words", "runs", "collapsed"])

    return docs.mapInArrow(run, f"{column_list(docs)}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
