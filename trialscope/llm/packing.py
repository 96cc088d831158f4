"""Pack tokenized documents into training sequences, two documents for one.

A sequence is filled greedily with the largest documents that fit.  Its
smallest document then gives way to two unpacked ones whenever a pair fills the
widened gap more tightly.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from trialscope.llm.storage import saved

END = b"\0\0\0\0"
# Where byte-level BPE files of this kind split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_PIECES = 20_000


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoding:
    """The byte-level BPE of a tokenizer file, as ranks.

    It gives the ids of the tokenizer that the file describes, several times as
    fast.  Strings of special tokens in a text become these tokens.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {x["content"]: x["id"] for x in stored["added_tokens"]}
    # Such files write bytes that are no visible Latin-1 character as others, from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in visible]
    byte_of = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, k)): v for k, v in stored["model"]["vocab"].items() if k not in special}
    return Encoding("stored", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, path: str) -> list[int]:
    """Ids of a text by the tokenizer file at ``path``."""
    try:
        return encoder(path).encode(text, allowed_special="all")
    except ValueError:  # a run of a million spaces is beyond its pattern matcher
        return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Token counts and checksums of each document's pieces.

    A document is its token ids, then id 0; a null text counts as empty.  One of
    more than ``length`` ids is cut into pieces of that length, the first of
    which may be shorter.  Returns ``doc_id``, ``piece``, ``start``, ``length``
    and ``ids_crc32``.  ``tokenizer`` is the path of a byte-level BPE file that
    every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array(token_ids(text.as_py() or "", tokenizer), "<u4").tobytes() + END
                total = len(ids) // 4
                start = piece = 0
                while start < total:
                    size = (total - start - 1) % length + 1
                    rows.append((doc_id.as_py(), piece, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)])))
                    start, piece = start + size, piece + 1
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of indices into ``lengths``; no length exceeds ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(capacity + 1), side="right")
    left = np.bincount(lengths, minlength=capacity + 1)
    places = np.arange(capacity + 1)
    taken = np.zeros_like(left)

    def largest(most: int) -> int:
        found = np.flatnonzero(left[: most + 1])
        return int(found[-1]) if len(found) else 0

    bins = []
    while size := largest(capacity):
        own, gap = [], capacity
        while size:
            own.append(size)
            left[size] -= 1
            gap -= size
            size = largest(gap)
        while gap:
            small = own[-1]
            room = gap + small
            below = np.maximum.accumulate(np.where(left[: room + 1] > 0, places[: room + 1], 0))
            one = np.flatnonzero(left[:room])
            two = below[room - one]
            two = np.where((two == one) & (left[one] == 1), below[one - 1], two)
            both = np.where(two > 0, one + two, 0)
            if not len(both) or both.max() <= small:
                break
            at = both.argmax()
            own.pop()
            left[small] += 1
            own += sorted((int(one[at]), int(two[at])), reverse=True)
            left[one[at]] -= 1
            left[two[at]] -= 1
            own.sort(reverse=True)
            gap = room - int(both[at])
        for i, size in enumerate(own):
            taken[size] += 1
            own[i] = int(order[ends[size] - taken[size]])
        bins.append(own)
    return bins


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Assign pieces to sequences of at most ``length`` tokens.

    Adds ``sequence_id`` and ``offset`` to each row of ``pieces``.  Pieces are
    dealt evenly to groups of about ``GROUP_PIECES``, packed side by side; each
    group can leave one sequence half empty, a loss below 0.01 %.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=None) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        lengths = table.column("length").to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        first = TaskContext.get().partitionId() << 32
        for i, own in enumerate(best_two_fit(lengths, length)):
            sequence[own] = first + i
            offset[own] = np.cumsum(lengths[own]) - lengths[own]
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches()

    schema = pieces.schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint"
    return pieces.repartition(groups).mapInArrow(run, schema)


def packed_documents(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Tokenize ``docs`` and pack them; see ``token_pieces`` and ``pack``."""
    return pack(saved(token_pieces(docs, tokenizer, length), "pieces"), length)
