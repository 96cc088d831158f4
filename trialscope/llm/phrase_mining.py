"""Find word sequences that keep together, from exact counts in all documents.

Every word starts a suffix of up to four words of its piece of text.  The sorted
suffixes of all documents are cut into ranges by their leading words, one range a
task, where a multikey quicksort splits them three ways, word by word: the
suffixes equal to the pivot are the occurrences of a phrase.  Parts with too few
suffixes are given up.  A phrase that spans ranges is summed over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm.storage import saved

ENDS = b".,;:!?\n\x0b\x0c\r"
# Tabs separate words like spaces; every mark that ends a piece becomes a line feed.
PLAIN = bytes(0x20 if b == 9 else 0x0A if b in ENDS else b for b in range(256)).lower()
CHUNK_BYTES = 1 << 22
# Text whose words start the suffixes of one range, on average: about a million words.
RANGE_BYTES = 1 << 23
SAMPLES = 16
SMALL = 1024
SLICE = 100_000


def packed(suffixes: pa.Array, counts: np.ndarray) -> bytes:
    """Suffixes and how often each occurs, compressed; short blocks stay short."""
    offsets = np.frombuffer(suffixes.buffers()[1], np.int64)[suffixes.offset :][: len(suffixes) + 1]
    size = np.array([len(suffixes)], np.int64)
    numbers = np.concatenate((size, np.diff(offsets), counts)).astype("<u4")
    return zstandard.compress(numbers.tobytes() + suffixes.buffers()[2][offsets[0] : offsets[-1]].to_pybytes())


def unpacked(blocks: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The suffixes and counts of several blocks, one after the other."""
    lengths, counts, texts = [np.zeros(1, np.int64)], [], []
    for block in blocks:
        data = zstandard.decompress(block)
        size = int.from_bytes(data[:4], "little")
        numbers = np.frombuffer(data, "<u4", 2 * size, 4)
        lengths.append(numbers[:size])
        counts.append(numbers[size:])
        texts.append(data[8 * size + 4 :])
    offsets = np.cumsum(np.concatenate(lengths), dtype=np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(texts))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers), np.concatenate(counts).astype(np.int64)


def sorted_suffixes(texts: list[tuple[bytes, bytes]], most: int) -> tuple[pa.Array, np.ndarray]:
    """Distinct suffixes of ``(group, text)`` rows, in byte order, with counts.

    A suffix is the group, then up to ``most`` words, each followed by a space.
    """
    words, sizes = [], []
    for _, text in texts:
        own = text.translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
        own.append(b"\n")
        words += own
        sizes.append(len(own))
    encoded = pa.array(words, pa.large_binary()).dictionary_encode()
    known = encoded.dictionary.to_pylist()
    order = sorted(range(len(known)), key=lambda i: known[i] + b" ")
    ranks = np.empty(len(known), np.int64)
    ranks[order] = np.arange(1, len(known) + 1)
    names = pa.array([b"", *(known[i] + b" " for i in order)], pa.large_binary())
    groups = sorted({g for g, _ in texts})
    place = {g: i for i, g in enumerate(groups)}
    codes = ranks[encoded.indices.to_numpy()]
    group = np.repeat([place[g] for g, _ in texts], sizes)
    blank = ranks[known.index(b"")] if b"" in known else -1
    end = ranks[known.index(b"\n")]
    group, codes = group[codes != blank], codes[codes != blank]
    codes = np.append(np.where(codes == end, 0, codes), np.zeros(most, np.int64))
    starts = np.flatnonzero(codes[: len(group)])
    columns = [codes[starts]]
    for i in range(1, most):
        columns.append(np.where(columns[-1] > 0, codes[starts + i], 0))
    columns.insert(0, group[starts])
    bits = max(int(len(known)).bit_length(), len(groups).bit_length())
    keys = []  # as many columns as fit are compared as one number
    for i in range(0, len(columns), per := 63 // bits):
        key = np.zeros(len(starts), np.int64)
        for column in columns[i : i + per]:
            key = key << bits | column
        keys.append(key)
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    new = np.flatnonzero(np.append(True, np.any([np.diff(k[order]) != 0 for k in keys], axis=0))[: len(order)])
    first = order[new]
    parts = [pa.array(groups, pa.large_binary()).take(pa.array(columns[0][first]))]
    parts += [names.take(pa.array(c[first])) for c in columns[1:]]
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary())), np.diff(np.append(new, len(order)))


def range_bounds(docs: DataFrame, most: int) -> list[bytes]:
    """Suffixes that cut all suffixes of ``(group, text)`` rows into even ranges.

    They come from places at even steps through the texts, from a random start in each."""
    step = RANGE_BYTES // SAMPLES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group, text, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                plain = text.encode().translate(PLAIN)
                found += [group_key(group) + s for at in range(first, len(plain), step) if (s := suffix_at(plain, at, most))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["suffix"])

    placed = docs.withColumn("first", (F.rand(1) * step).cast("long")).where(F.col("first") < F.octet_length("text"))
    samples = placed.mapInArrow(run, "suffix binary").toArrow().column("suffix").to_pylist()
    return sorted(samples)[SAMPLES::SAMPLES]


def suffix_at(plain: bytes, at: int, most: int) -> bytes:
    """The suffix that starts with the word around place ``at``; empty between pieces."""
    start = max(plain.rfind(mark, 0, at) for mark in (b" ", b"\n")) + 1
    end = plain.find(b"\n", start)
    words = plain[start : end if end >= 0 else None].split(maxsplit=most)[:most]
    return b"".join(w + b" " for w in words)


def group_key(group: str) -> bytes:
    return group.encode().hex().encode() + b" "


def suffix_ranges(docs: DataFrame, bounds: list[bytes], most: int) -> DataFrame:
    """Sorted suffixes of ``(group, text)`` rows, a few documents at a time, cut at
    ``bounds``: the number of each range and its packed part.

    A part is small, so no step holds more than a few documents' suffixes in a row."""

    def cut(texts: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        suffixes, counts = sorted_suffixes(texts, most)
        at = [0, *(first_at_least(suffixes, b) for b in bounds), len(suffixes)]
        parts = [(i, packed(suffixes[a:b], counts[a:b])) for i, (a, b) in enumerate(pairwise(at)) if a < b]
        columns = [pa.array([i for i, _ in parts], pa.int32()), pa.array([part for _, part in parts], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["range", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = [], 0
        for batch in batches:
            for group, text in zip(batch.column(0), batch.column(1), strict=True):
                texts.append((group_key(group.as_py()), (text.as_py() or "").encode()))
                size += len(texts[-1][1])
                if size >= CHUNK_BYTES:
                    yield cut(texts)
                    texts, size = [], 0
        if texts:
            yield cut(texts)

    return docs.mapInArrow(run, "range int, block binary")


def frequent_prefixes(columns: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(row, depth, count)`` of each prefix that ``least`` suffixes share.

    ``columns`` holds a suffix a row, numbered word by word, 0 behind its end.
    """
    most = columns.shape[1]
    waiting = [(np.arange(len(counts)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if counts[rows].sum() < least:
            continue
        if len(rows) > SMALL:
            words = columns[rows, depth]
            pivot = np.sort(words[:: len(words) // 15])[8]
            equal = rows[words == pivot]
            waiting += [(rows[words < pivot], depth), (rows[words > pivot], depth)]
            if pivot and (count := int(counts[equal].sum())) >= least:
                yield int(equal[0]), depth + 1, count
                if depth + 1 < most:
                    waiting.append((equal, depth + 1))
            continue
        # As in other quicksorts, a small part is finished by plain sorting.
        own = columns[rows]
        order = np.lexsort([own[:, i] for i in reversed(range(depth, most))])
        own, rows = own[order], rows[order]
        total = np.append(0, np.cumsum(counts[rows]))
        new = np.arange(len(rows)) == 0
        for i in range(depth, most):
            new[1:] |= own[1:, i] != own[:-1, i]
            at = np.flatnonzero(new)
            sums = np.diff(total[np.append(at, len(rows))])
            for j in np.flatnonzero((own[at, i] > 0) & (sums >= least)):
                yield int(rows[at[j]]), i + 1, int(sums[j])


def shared_prefixes(columns: np.ndarray, counts: np.ndarray, row: int) -> Iterator[tuple[int, int, int]]:
    """The same for every prefix of one row, whatever its count."""
    rows = np.arange(len(counts))
    for depth in range(np.count_nonzero(columns[row])):
        rows = rows[columns[rows, depth] == columns[row, depth]]
        yield row, depth + 1, int(counts[rows].sum())


def numbered_words(suffixes: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """The words of each suffix as numbers from 1, filled up with 0, and the words."""
    numbers: dict[bytes, int] = {}
    parts = []
    for at in range(0, len(suffixes), SLICE):
        lists = pc.split_pattern(suffixes[at : at + SLICE], b" ")
        pieces = np.diff(lists.offsets.to_numpy())
        encoded = lists.flatten().dictionary_encode()
        own = np.array([numbers.setdefault(w, len(numbers) + 1) for w in encoded.dictionary.to_pylist()], np.int32)
        rows = np.repeat(np.arange(len(pieces)), pieces)
        places = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        columns = np.zeros((len(pieces), int(pieces.max())), np.int32)
        columns[rows, places] = own[encoded.indices.to_numpy()]
        columns[np.arange(len(pieces)), pieces - 1] = 0  # nothing follows the last space
        parts.append(columns[:, :-1])
    columns = np.zeros((len(suffixes), max(p.shape[1] for p in parts)), np.int32)
    for i, part in enumerate(parts):
        columns[i * SLICE : i * SLICE + len(part), : part.shape[1]] = part
    return columns, list(numbers)


def range_counts(suffixes: pa.Array, counts: np.ndarray, least: int) -> list[tuple[tuple[bytes, ...], int]]:
    """Phrases that begin ``least`` of one range's suffixes, with their counts.

    What the range's first or last suffix begins with can go on in the next range,
    so these phrases are returned whatever their counts.
    """
    columns, known = numbered_words(suffixes)
    ends = pc.min_max(suffixes)
    found = list(frequent_prefixes(columns, counts, least))
    for end in ("min", "max"):
        found += shared_prefixes(columns, counts, pc.index(suffixes, ends[end]).as_py())
    return list({tuple(known[c - 1] for c in columns[row, :depth]): count for row, depth, count in found}.items())


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """floor(2,000,000 a / (left + right)), exact for counts of any size."""
    wide = [c.cast("decimal(20, 0)") for c in (a, left, right)]
    return F.floor(F.call_function("div", wide[0] * 2_000_000, wide[1] + wide[2]))


def phrase_counts(docs: DataFrame, by: str = "lang", most: int = 4, least: int = 30) -> DataFrame:
    """Phrases of up to ``most`` words that occur ``least`` times within a group.

    Returns ``lang`` (the value of ``by``, null as ``und``), ``words`` (an array; an
    empty one for the group's number of words) and ``count``.
    """
    texts = docs.select(F.coalesce(by, F.lit("und")).alias("group"), "text")
    bounds = range_bounds(texts, most)

    def count(table: pa.Table) -> pa.Table:
        found = range_counts(*unpacked(table.column("block").to_pylist()), least)
        names = [p[0] for p, _ in found]
        return pa.table(
            {
                "lang": pa.array([bytes.fromhex(n.decode()).decode() for n in names], pa.string()),
                "words": pa.array([[w.decode() for w in p[1:]] for p, _ in found], pa.list_(pa.string())),
                "count": pa.array([n for _, n in found], pa.int64()),
            }
        )

    ranged = suffix_ranges(texts, bounds, most).repartitionById(len(bounds) + 1, F.col("range"))
    parts = ranged.groupBy("range").applyInArrow(count, "lang string, words array<string>, count long")
    return parts.groupBy("lang", "words").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.size("words") == 0))


def first_at_least(suffixes: pa.Array, bound: bytes) -> int:
    """Place of the first of the sorted ``suffixes`` not below ``bound``."""
    low, high = 0, len(suffixes)
    while low < high:
        middle = (low + high) // 2
        if suffixes[middle].as_py() < bound:
            low = middle + 1
        else:
            high = middle
    return low


def collocations(docs: DataFrame, by: str = "lang", most: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of two to ``most`` words whose words keep together best.

    Letters A-Z are lower-cased; words are what stands between spaces and tabs and
    never reach over a mark that ends a piece (full stop, comma, semicolon, colon,
    exclamation or question mark, line break).  A phrase with count ``a`` is cut in
    two where floor(2,000,000 a / (l + r)) is lowest, ``l`` and ``r`` being the
    counts of its parts.  A phrase that a longer one holds at least four times in
    five is left out.  Returns each group's ``top`` phrases: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (the group's words) and ``score``.  Null
    texts are empty, a null group counts as ``und``, repeated rows count again, and an
    empty table has no phrases.
    """
    counts = saved(phrase_counts(docs, by, most, least), "phrases")
    totals = counts.where(F.size("words") == 0).select("lang", F.col("count").alias("n"))
    longer = counts.where(F.size("words") >= 2)
    size = F.size("words")
    cuts = longer.select("lang", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    first = counts.select("lang", F.col("words").alias("head"), F.col("count").alias("l"))
    rest = counts.select("lang", F.col("words").alias("tail"), F.col("count").alias("r"))
    cuts = cuts.withColumn("head", F.expr("slice(words, 1, k)")).withColumn("tail", F.expr("slice(words, k + 1, size(words) - k)"))
    scored = cuts.join(first, ["lang", "head"]).join(rest, ["lang", "tail"])
    score = cohesion(F.col("a"), F.col("l"), F.col("r")).alias("score")
    lowest = scored.groupBy("lang", "words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    inner = longer.where(size > 2).select(
        "lang",
        F.col("count").alias("holder"),
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"
            )
        ).alias("words"),
    )
    held = inner.groupBy("lang", "words").agg(F.max("holder").alias("holder"))
    free = lowest.join(held, ["lang", "words"], "left").where(
        "holder is null or cast(holder as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80"
    )
    named = free.select("lang", F.concat_ws(" ", "words").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
