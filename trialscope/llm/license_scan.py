"""Find licence statements and notices by a positional index of their rare words.

The index holds the places of each wording's rarest words, rare meaning in few
of the scanned documents.  A document looks up those it contains: where several
agree on the place at which a wording would start, that wording's mandatory
phrases are verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.license_texts import NOTICES, STATEMENTS

# Bytes that belong to no word become spaces; words are ASCII digits and letters and all of non-ASCII.
SPACED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
MATCH = "struct<label: string, start: long, length: long, score: double, stated: boolean>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text."""
    return (text or "").encode().translate(SPACED).split()


@dataclass
class Wording:
    """A statement or notice by the numbers of its words."""

    label: str
    codes: np.ndarray
    phrases: list[np.ndarray]
    stated: bool
    postings: np.ndarray | None = None


class LicenceIndex:
    """Places of each wording's rarest words.

    ``rare`` words a wording are indexed.  A notice is found where those that agree
    on its start, give or take ``slack`` inserted or missing words from one to the
    next, carry the share ``least`` of their weight (inverse document frequency).
    """

    def __init__(self, statements: dict[str, str], notices: list[tuple[str, str, list[str]]], rare: int = 16, slack: int = 4, least: float = 0.6):
        self.rare, self.slack, self.least = rare, slack, least
        texts = [*statements, *(text for _, text, _ in notices)]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for t in texts for w in words_of(t)}), 1)}
        known = [Wording(label, self.numbers(words_of(text)), [self.numbers(words_of(text))], True) for text, label in statements.items()]
        for label, text, phrases in notices:
            known.append(Wording(label, self.numbers(words_of(text)), [self.numbers(words_of(p)) for p in phrases], False))
        self.wordings = known

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Words by their number in the vocabulary, others as 0."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def weigh(self, frequencies: np.ndarray, documents: int) -> None:
        """Index each wording's rarest words by the documents that hold them."""
        self.idf = np.log((documents + 1) / (frequencies + 1)) + 1e-9
        self.shares = np.zeros((len(self.wordings), len(self.idf)))
        for i, wording in enumerate(self.wordings):
            found = np.unique(wording.codes)
            rarest = found[np.lexsort((found, -self.idf[found]))][: self.rare]
            self.shares[i, rarest] = self.idf[rarest] / self.idf[rarest].sum()
            wording.postings = np.flatnonzero(self.shares[i, wording.codes] > 0)

    def phrase_places(self, codes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        """Where the phrase's words stand side by side, looked up by its rarest word."""
        anchor = int(np.argmax(self.idf[phrase]))
        starts = np.flatnonzero(codes == phrase[anchor]) - anchor
        starts = starts[(starts >= 0) & (starts + len(phrase) <= len(codes))]
        for i, code in enumerate(phrase):
            starts = starts[codes[starts + i] == code]
        return starts

    def matches(self, codes: np.ndarray) -> list[tuple[str, int, int, float, bool]]:
        """``label, start, length, score, stated`` of each wording found in a document."""
        held = np.flatnonzero(np.bincount(codes, minlength=1))
        shares = self.shares[:, held].sum(axis=1)
        found = []
        for i in np.flatnonzero(shares >= self.least):
            wording = self.wordings[i]
            if wording.stated:
                length = len(wording.codes)
                found += [(wording.label, int(s), length, 1.0, True) for s in self.phrase_places(codes, wording.codes)]
            else:
                found += self.notice_places(codes, i)
        return sorted(found, key=lambda m: (m[1], m[0], m[2], m[4]))

    def notice_places(self, codes: np.ndarray, number: int) -> list[tuple[str, int, int, float, bool]]:
        """Matches of one notice: rare words that agree on its start, and its phrases."""
        wording = self.wordings[number]
        size = len(wording.codes)
        lookups = [(np.flatnonzero(codes == wording.codes[place]), place) for place in wording.postings]
        starts = np.concatenate([places - place for places, place in lookups])
        words = np.repeat(wording.codes[wording.postings], [len(places) for places, _ in lookups])
        order = np.argsort(starts, kind="stable")
        starts, words = starts[order], words[order]
        phrases = [(self.phrase_places(codes, p), len(p)) for p in wording.phrases]
        found = []
        bounds = [0, *(np.flatnonzero(np.diff(starts) > self.slack) + 1), len(starts)]
        for low, high in pairwise(bounds):
            start, end = max(0, int(starts[low])), min(len(codes), int(starts[high - 1]) + size)
            score = float(self.shares[number, np.unique(words[low:high])].sum())
            if score >= self.least and all(holds(places, start, end - length) for places, length in phrases):
                found.append((wording.label, start, end - start, min(1.0, score), False))
        return found


def holds(places: np.ndarray, first: int, last: int) -> bool:
    """Whether one of the sorted ``places`` lies between ``first`` and ``last``."""
    at = np.searchsorted(places, first)
    return bool(at < len(places) and places[at] <= last)


def document_frequencies(docs: DataFrame, index: LicenceIndex) -> tuple[np.ndarray, int]:
    """How many documents hold each word of the licence vocabulary, and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = np.zeros(len(index.vocabulary) + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                totals[np.unique(index.numbers(words_of(text.as_py())))] += 1
            rows += batch.num_rows
        totals[0] = rows
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], names=["code", "documents"])

    counts = np.zeros(len(index.vocabulary) + 1, np.int64)
    for row in docs.select("text").mapInArrow(run, "code long, documents long").groupBy("code").agg(F.sum("documents").alias("n")).collect():
        counts[row.code] = row.n
    return counts, int(counts[0])


def scan(docs: DataFrame, statements: dict[str, str] = STATEMENTS, notices: list[tuple[str, str, list[str]]] = NOTICES) -> DataFrame:
    """Licence statements and notices in each document.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words`` and ``matches``
    by place: ``label``, ``start`` and ``length`` in words, ``score`` (the share of
    the wording's rare words that agree, by weight) and whether it is a plain
    statement.  Statements are found at every place, overlaps included.  A null or
    empty text has no words; null and repeated ids stay as they are, an empty table
    gives an empty one, and further columns are ignored.
    """
    index = LicenceIndex(statements, notices)
    index.weigh(*document_frequencies(docs, index))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                counts.append(len(words))
                found.append([dict(zip(names, m, strict=True)) for m in index.matches(index.numbers(words))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)], names=["doc_id", "n_words", "matches"])

    names = ["label", "start", "length", "score", "stated"]
    kind = pa.list_(pa.struct(list(zip(names, [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()], strict=True))))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, n_words long, matches array<{MATCH}>")
