"""Score texts with a weighted backoff automaton over smoothed n-grams.

The states are the n-grams last read; an arc reads the next word, and a failure
arc drops the oldest word at a cost.  Counts cover all training texts.
Documents are encoded in chunks that fit in memory; each chunk lists its
distinct n-grams, these are added up over all chunks in ranges of their hashes,
and only counts that other chunks change travel back.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.llm.storage import saved

ORDER = 2
CHUNK_TOKENS = 1_500_000
RANGE_NGRAMS = 2_000_000
# What seen words give up for unknown ones, of each count.
DISCOUNT = 0.5
# The failure arc out of a state seen n times weighs (1 + n) ** -FAILURE.
FAILURE = 0.25
END = b""


def squeezed(numbers: np.ndarray, ascending: bool = False) -> bytes:
    """Numbers compressed byte plane by byte plane; as steps if ``ascending``."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0)) if ascending else numbers
    return zstandard.compress(steps.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def stretched(data: bytes, ascending: bool = False, kind: type = np.uint64) -> np.ndarray:
    """What ``squeezed`` made of numbers of this kind."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    numbers = planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
    return np.cumsum(numbers, dtype=np.uint64) if ascending else numbers


def encode(docs: DataFrame, trains: Column) -> DataFrame:
    """Chunks of documents as word numbers, with the hash of each word.

    A text's words, A to Z in lower case, are followed by one end token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        ids, learns, tokens, size = [], [], [], 0

        def finished() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
            lengths = np.array([len(x) for x in tokens], np.int64)
            packed = [squeezed(x) for x in (lengths, np.array(learns, np.uint8), np.concatenate(tokens), hashes)]
            trained = int(lengths[np.array(learns, bool)].sum())
            values = [chunk, size, trained, ids, *packed]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)

        for batch in batches:
            for doc_id, learn, text in zip(*batch.columns, strict=True):
                words = (text.as_py() or "").encode().lower().split()
                words.append(END)
                tokens.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
                ids.append(doc_id.as_py())
                learns.append(learn.as_py())
                size += len(words)
                if size >= CHUNK_TOKENS:
                    yield finished()
                    known.clear()
                    ids, learns, tokens, size, chunk = [], [], [], 0, chunk + 1
        if size:
            yield finished()

    names = ["chunk", "size", "trained", "doc_ids", "lengths", "learns", "tokens", "words"]
    kinds = [*[pa.int64()] * 3, pa.list_(pa.int64()), *[pa.binary()] * 4]
    schema = "chunk long, size long, trained long, doc_ids array<long>, lengths binary, learns binary, tokens binary, words binary"
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(trains, F.lit(False)), "text").mapInArrow(run, schema)


class Chunk:
    """Tokens of a chunk with their n-grams and how often it trains on each."""

    def __init__(self, row: dict[str, bytes], longest: int):
        self.lengths = stretched(row["lengths"], kind=np.int64)
        tokens = stretched(row["tokens"], kind=np.uint32)
        words = stretched(row["words"])
        learns = np.repeat(stretched(row["learns"], kind=np.uint8).astype(bool), self.lengths)
        self.place = np.arange(len(tokens)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.keys, self.counts, self.at = [], [], []
        grams = own = words[tokens]
        for order in range(longest):
            if order:
                grams = np.roll(grams, 1) * np.uint64(0x9E3779B97F4A7C15)
                grams = (grams ^ (grams >> np.uint64(29))) + own
            whole = self.place >= order
            keys, at = np.unique(grams[whole], return_inverse=True)
            place = np.full(len(tokens), len(keys))
            place[whole] = at
            self.keys.append(keys)
            self.at.append(place)
            self.counts.append(np.bincount(at[learns[whole]], minlength=len(keys) + 1).astype(np.uint64))

    def seen(self, order: int) -> np.ndarray:
        """Training count of the n-gram that ends at each token; 0 if it would
        begin before its text."""
        return self.counts[order][self.at[order]].astype(float)


def count_ngrams(chunks: DataFrame, ranges: int, longest: int) -> DataFrame:
    """Totals that differ from a chunk's own counts, per chunk.

    Rows with a null ``chunk`` hold the number of distinct trained n-grams of
    an order and range in ``distinct``.
    """

    def own_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = (np.arange(1, ranges, dtype=object) * 2**64 // ranges).astype(np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row, longest)
                for order, (keys, counts) in enumerate(zip(chunk.keys, chunk.counts, strict=True)):
                    ends = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
                    parts = [(i, a, b) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if b > a]
                    columns = [
                        [order] * len(parts), [i for i, _, _ in parts], [row["chunk"]] * len(parts),
                        [squeezed(keys[a:b], True) for _, a, b in parts], [squeezed(counts[a:b]) for _, a, b in parts],
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names
                    )

    def add_up(table: pa.Table) -> pa.Table:
        order = table.column("order")[0].as_py()
        keys = [stretched(x.as_py(), True) for x in table.column("keys")]
        counts = [stretched(x.as_py()) for x in table.column("counts")]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, np.concatenate(counts).astype(float), len(distinct)).astype(np.uint64)
        rows = [(order, None, None, None, int((totals > 0).sum()))]
        end = 0
        for chunk, own, count in zip(table.column("chunk").to_pylist(), keys, counts, strict=True):
            total = totals[at[end : end + len(own)]]
            end += len(own)
            news = total != count
            if news.any():
                rows.append((order, chunk, squeezed(own[news], True), squeezed(total[news]), None))
        out = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
        return pa.table(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), out, strict=True)],
            names=["order", "chunk", "keys", "counts", "distinct"],
        )

    names = ["order", "range", "chunk", "keys", "counts"]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    own = chunks.drop("doc_ids").mapInArrow(own_counts, "order int, range int, chunk long, keys binary, counts binary")
    return own.groupBy("order", "range").applyInArrow(
        add_up, "order int, chunk long, keys binary, counts binary, distinct long"
    )


def traverse(lengths: np.ndarray, arcs: list[np.ndarray], failures: list[np.ndarray]) -> list[float]:
    """Sum of weights along each text, read once from left to right.

    ``arcs[k][i]`` is the weight of reading token ``i`` from a state of ``k``
    words, NaN where there is no such arc; ``failures[k][i]`` that of giving up
    the state's oldest word there.
    """
    totals, start = [], 0
    for length in lengths.tolist():
        reads, gives = ([x[start : start + length].tolist() for x in side] for side in (arcs, failures))
        total, state = 0.0, 0
        for i in range(length):
            while (weight := reads[state][i]) != weight:
                total += gives[state][i]
                state -= 1
            total += weight
            state = min(state + 1, len(arcs) - 1)
        totals.append(total)
        start += length
    return totals


def log_probabilities(docs: DataFrame, trains: Column, longest: int = ORDER) -> DataFrame:
    """Log10 probability of each text; rows that meet ``trains`` are learnt from.

    The model counts n-grams of up to ``longest`` words.

    Returns per row of ``docs``: ``doc_id``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens`` (all of them),
    ``base_score`` (words on their own, each count raised by 0.1) and ``score``.
    A null text is empty and holds the end alone; words never seen in training
    share one place.  Without training texts every word is unknown.
    """
    chunks = saved(encode(docs, trains), "chunks")
    tokens, trained = chunks.agg(F.sum("size"), F.sum("trained")).first()
    trained = trained or 0
    counts = saved(count_ngrams(chunks, (tokens or 0) // RANGE_NGRAMS + 1, longest), "ngrams")
    distinct = counts.where("order = 0").agg(F.sum("distinct")).first()[0] or 0

    def score(own: pa.Table, news: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        chunk = Chunk(row, longest)
        for order, keys, totals in zip(*(news.column(c).to_pylist() for c in ("order", "keys", "counts")), strict=True):
            chunk.counts[order][np.searchsorted(chunk.keys[order], stretched(keys, True))] = stretched(totals)
        seen = chunk.seen(0)
        starts = np.cumsum(chunk.lengths) - chunk.lengths
        base = np.log10((seen + 0.1) / (trained + 0.1 * (distinct + 1)))
        unknown = max(DISCOUNT * distinct, 1) / max(trained, 1)
        weight = np.where(seen > 0, (seen - DISCOUNT) / max(trained, 1), unknown)
        arcs, failures = [np.log10(weight)], [weight[:0]]
        for order in range(1, longest):
            before, longer = np.roll(seen, 1), chunk.seen(order)
            failure = (1 + before) ** -FAILURE
            weight = failure * weight + (1 - failure) * longer / np.maximum(before, 1)
            arcs.append(np.where(longer > 0, np.log10(weight), np.nan))
            failures.append(np.where(chunk.place >= order, np.log10(failure), 0.0))
            seen = longer
        known = np.add.reduceat(chunk.seen(0) > 0, starts, dtype=np.int64)
        columns = [
            row["doc_ids"], chunk.lengths, known, np.full(len(starts), trained), np.add.reduceat(base, starts),
            traverse(chunk.lengths, arcs, failures),
        ]
        kinds = [*[pa.int64()] * 4, *[pa.float64()] * 2]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    news = counts.where("chunk is not null").drop("distinct")
    return chunks.groupBy("chunk").cogroup(news.groupBy("chunk")).applyInArrow(score, schema)
