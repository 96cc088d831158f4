"""Find stretches of text that repeat with a fixed period and collapse them.

A run with period q is a pair of equal word sequences q words apart that no
neighbouring word extends on either side.  Such maximal pairs are read off the
tree of LCP intervals, built bottom-up over the document's suffixes: two members
of an interval pair up where their left words differ, and pairs no further apart
than they are long are the runs.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def numbered(words: list[bytes]) -> np.ndarray:
    """Words as numbers from 1, equal words alike."""
    codes: dict[bytes, int] = {}
    return np.fromiter((codes.setdefault(w, len(codes) + 1) for w in words), np.int64, len(words))


def repeated_places(codes: np.ndarray, width: int) -> np.ndarray:
    """Places whose next ``width`` words also stand elsewhere.

    Sequences are told apart by 64-bit hashes; one place too many does no harm.
    """
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    ends = len(codes) - width + 1
    hashes = np.zeros(ends, np.uint64)
    for i in range(width):
        hashes = hashes * np.uint64(0xBF58476D1CE4E5B9) + mixed[i : i + ends]
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    return np.sort(order[np.append(same, False) | np.append(False, same)])


def suffix_levels(codes: np.ndarray, places: np.ndarray, width: int) -> list[np.ndarray]:
    """Ranks of suffixes by their first ``width``, 2 x ``width``, ... words.

    ``places`` are those that share ``width`` words with another; ranks exist for
    them and for the places that follow such a sequence, and are -1 elsewhere.
    The last level tells all suffixes apart.
    """
    padded = np.append(codes, np.zeros(width + 1, np.int64))
    own = np.union1d(places, places + width)
    order = own[np.lexsort([padded[own + i] for i in reversed(range(width))])]
    new = np.append(True, np.any([np.diff(padded[order + i]) != 0 for i in range(width)], axis=0))
    rank = np.full(len(codes) + 1, -1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    levels = [rank]
    while True:
        counts = np.bincount(rank[own])
        own = own[counts[rank[own]] > 1]
        if not len(own):
            return levels
        first, second = rank[own], rank[own + width]
        order = np.lexsort((second, first))
        first, second, own = first[order], second[order], own[order]
        at = np.arange(len(own))
        group = np.append(True, np.diff(first) != 0)
        new = group | np.append(True, np.diff(second) != 0)
        rank = rank.copy()
        rank[own] = first + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        levels.append(rank)
        width *= 2


def common_lengths(codes: np.ndarray, levels: list[np.ndarray], width: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that the suffixes at ``a`` and at ``b`` begin with alike."""
    padded = np.append(codes, 0)
    start = a
    for i in reversed(range(len(levels))):
        same = (levels[i][a] == levels[i][b]) & (levels[i][a] >= 0)
        a, b = a + same * (width << i), b + same * (width << i)
    alike = np.ones(len(a), bool)
    for _ in range(width - 1):
        alike &= padded[a] == padded[b]
        a, b = a + alike, b + alike
    return a - start


def maximal_pairs(suffixes: list[int], common: list[int], left: list[int]) -> list[tuple[int, int, int]]:
    """``(start, distance, length)`` of maximal pairs that overlap or touch.

    ``suffixes`` are places in the order of their suffixes, ``common[k]`` the
    length that suffix k shares with the one before, ``left`` the word before
    each place.  Each interval lists its members by place.  The smaller of two
    joined lists looks up its neighbours in the other: of all members the next
    one is the shortest period away.
    """
    found = []

    def joined(a: list[int], b: list[int], length: int) -> list[int]:
        if len(a) < len(b):
            a, b = b, a
        for x in b:
            k = bisect(a, x)
            if k < len(a) and a[k] - x <= length and left[a[k]] != left[x]:
                found.append((x, a[k] - x, length))
            if k and x - a[k - 1] <= length and left[a[k - 1]] != left[x]:
                found.append((a[k - 1], x - a[k - 1], length))
        if len(b) * 16 > len(a):
            return sorted(a + b)
        for x in b:
            insort(a, x)
        return a

    waiting: list[tuple[int, list[int]]] = []
    own: list[int] = []
    for place, shared in zip([*suffixes, -1], [*common, 0], strict=True):
        while waiting and waiting[-1][0] > shared:
            length, before = waiting.pop()
            own = joined(before, own, length)
        if shared:
            waiting.append((shared, own))
        own = [place]
    return found


def word_runs(codes: np.ndarray, shortest: int = 12) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start, then period.

    A run has at least ``shortest`` words and twice its smallest period.
    """
    width = (shortest + 1) // 2  # a run's two equal sequences have at least half its words each
    none = np.zeros((0, 3), np.int64)
    if len(codes) < shortest:
        return none
    places = repeated_places(codes, width)
    if not len(places):
        return none
    levels = suffix_levels(codes, places, width)
    places = places[np.argsort(levels[-1][places])]
    common = np.append(0, common_lengths(codes, levels, width, places[:-1], places[1:]))
    common[common < width] = 0
    # A place pairs up only if one that starts alike is no further away than the pair is long.
    reach = np.maximum(common, np.append(common[1:], 0))
    order = np.lexsort((places, levels[0][places]))
    gaps = np.where(np.diff(levels[0][places[order]]) == 0, np.diff(places[order]), len(codes))
    nearest = np.zeros(len(places), np.int64)
    nearest[order] = np.minimum(np.append(len(codes), gaps), np.append(gaps, len(codes)))
    kept = np.flatnonzero(nearest <= reach)
    if not len(kept):
        return none
    # What two kept neighbours share is the least that any two between them share.
    common = np.append(0, np.minimum.reduceat(common[: kept[-1] + 1], kept[:-1] + 1)) if len(kept) > 1 else np.zeros(1, np.int64)
    pairs = maximal_pairs(places[kept].tolist(), common.tolist(), np.append(0, codes).tolist())
    if not pairs:
        return none
    start, period, length = np.array(pairs, np.int64).T
    length = length + period
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # Multiples of a run's period pair up over the same stretch.
    first = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0)) & (length >= shortest)
    runs = np.column_stack((start, length, period))[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by spaces, without all but the first period of each run."""
    if not len(runs):
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0))


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Runs of repeated words in each document, and its text without the repeats.

    Words are what stands between ASCII white space, compared exactly.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (``start``,
    ``length`` and ``period`` in words, by start, then period) and ``text``.  A
    null, empty or blank text has no words and no runs; null and repeated ids
    stay as they are, an empty table gives an empty one, and further columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, texts = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                own = word_runs(numbered(words), shortest)
                counts.append(len(words))
                runs.append(own)
                texts.append(collapsed(words, own).decode())
            offsets = np.cumsum([0, *map(len, runs)])
            fields = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
            structs = pa.StructArray.from_arrays([pa.array(fields[:, i].copy()) for i in range(3)], ["start", "length", "period"])
            columns = [
                batch.column(0),
                pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
                pa.array(texts, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
