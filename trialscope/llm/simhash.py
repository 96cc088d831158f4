"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared exactly, tile against tile, with exclusive-or and
bit counts.  Two fingerprints within ``radius`` bits of each other have
population counts that differ by at most ``radius`` over the four 16-bit
quarters together, so only tiles whose quarter counts are that close meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trialscope.llm.components import connected_components, spanning_links
from trialscope.llm.storage import saved

SEED = 42
MAX_TILE = 512


def fingerprint(text: str | None, width: int = 3) -> int:
    """64-bit SimHash of the lower-cased words in shingles of ``width``."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) > width:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    else:
        shingles = iter([b" ".join(words)])
    total = max(1, len(words) - width + 1)
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, total, 65536):
        size = min(65536, total - at)
        hashes = np.fromiter((digest(next(shingles), SEED) for _ in range(size)), "<u8", size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, its ``fingerprint`` (the 64 bits as a signed long) and the columns in ``keep``.

    A null, empty or blank text has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(t.as_py(), width) for t in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64)), *batch.columns[2:]], names=names
            )

    names = ["doc_id", "fingerprint", *keep]
    rows = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    schema = StructType([StructField("doc_id", LongType()), StructField("fingerprint", LongType()), *rows.schema[2:]])
    return rows.mapInArrow(run, schema)


def _neighbour_offsets(radius: int) -> list[tuple[int, ...]]:
    """Steps between quarter counts that ``radius`` differing bits can make,
    one of each opposite pair."""
    steps = product(range(-radius, radius + 1), repeat=4)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within
    ``radius`` bits; ``prints`` has one row per distinct ``fingerprint``."""
    quarters = [
        F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))).cast("int")
        for i in range(4)
    ]
    placed = prints.select("fingerprint", F.array(*quarters).alias("counts"))
    # Tiles hold the fingerprints of one combination of counts; a common
    # combination is dealt over several.
    sizes = saved(placed.groupBy("counts").agg(F.ceil(F.count("*") / MAX_TILE).cast("int").alias("tiles")), "tile_sizes")
    tiles = saved(
        placed.join(sizes, "counts")
        .groupBy("counts", F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("own")),
        "tiles",
    )
    offsets = F.array(*(F.array(*map(F.lit, s)) for s in _neighbour_offsets(radius)))
    # Pairs of tiles are numbers until both are known to exist; then each tile is
    # a key of its own, so that common counts spread over tasks.
    visits = (
        tiles.select(
            F.col("counts").alias("from_counts"),
            F.col("tile").alias("from_tile"),
            F.explode(F.transform(offsets, lambda s: F.zip_with("counts", s, lambda x, y: x + y))).alias("counts"),
        )
        .join(sizes, "counts")
        .withColumn("tile", F.explode(F.expr("sequence(0, tiles - 1)")))
        .where("from_counts <> counts or from_tile <= tile")
    )
    visitors = tiles.select(F.col("counts").alias("from_counts"), F.col("tile").alias("from_tile"), F.col("own").alias("visitor"))
    pairs = visits.join(tiles, ["counts", "tile"]).join(visitors, ["from_counts", "from_tile"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                sides = [x.values.to_numpy().view(np.uint64) for x in (left, right)]
                found.append(spanning_links(*sides, np.bitwise_count(sides[0][:, None] ^ sides[1]) <= radius))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return pairs.select("visitor", "own").mapInArrow(run, "a long, b long")


def _rooted(distinct: DataFrame, radius: int) -> DataFrame:
    """Distinct fingerprints with the ``root`` that names their group."""
    roots = connected_components(fingerprint_links(distinct, radius))
    return distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        *(distinct[c] for c in distinct.columns), F.coalesce("root", "fingerprint").alias("root")
    )


def representatives(docs: DataFrame, key: tuple[str, ...], width: int = 3, radius: int = 3) -> DataFrame:
    """The ``key`` of one row of each group of near duplicates.

    It is the row with the smallest ``doc_id``, then the smallest key; a row
    without an id stands for a group in which no row has one.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *key)).alias("first")
    prints = saved(fingerprints(docs, width, key), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(first), "distinct_fingerprints")
    return _rooted(distinct, radius).groupBy("root").agg(F.min("first").alias("first")).select(*(f"first.{k}" for k in key))


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints link at ``radius`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` reachable
    over links, its own included.  Equal texts share a fingerprint and are
    compared once.  Rows with null ids keep their fingerprint and take part;
    ids repeated in the table give repeated rows.
    """
    prints = saved(fingerprints(docs, width), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    grouped = _rooted(distinct, radius)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = saved(grouped.join(smallest, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
