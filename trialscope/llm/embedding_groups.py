"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if their inner product exceeds a
threshold, set for each vector so that it passes equally many.  Directions are
products of two short random codes, so a vector finds all directions it passes
from its best words in the two codes.  Vectors
that pass a filter together are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.components import connected_components, spanning_links
from trialscope.llm.neighbours import usable_vectors
from trialscope.llm.storage import saved

FILTERS_EACH = 12
BUCKET_ROWS = 64
LEAST_CODE = 48
TILE_ROWS = 512


class Filters:
    """Directions for unit vectors of ``size`` parts, one for every pair of words
    of two codes; ``rows`` sets the length of the codes."""

    def __init__(self, size: int, rows: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.size, self.half = size, (size + 1) // 2
        self.code = max(LEAST_CODE, ceil(sqrt(rows * FILTERS_EACH / BUCKET_ROWS)))
        self.turn = np.linalg.qr(rng.normal(size=(2 * self.half, 2 * self.half)))[0]
        words = rng.normal(size=(2, self.half, self.code))
        self.words = words / np.linalg.norm(words, axis=1, keepdims=True) / sqrt(2)

    def passed(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and numbers of all filters that the rows of ``units`` pass."""
        turned = np.pad(units, ((0, 0), (0, 2 * self.half - self.size))) @ self.turn
        halves = turned[:, : self.half] @ self.words[0], turned[:, self.half :] @ self.words[1]
        # The best pairs of words lie among the best words of either half.
        best = [np.argpartition(-x, FILTERS_EACH - 1, axis=1)[:, :FILTERS_EACH] for x in halves]
        first, second = (np.take_along_axis(x, at, axis=1) for x, at in zip(halves, best, strict=True))
        products = (first[:, :, None] + second[:, None, :]).reshape(len(units), -1)
        at = np.argpartition(-products, FILTERS_EACH - 1, axis=1)[:, :FILTERS_EACH]
        words, others = (np.take_along_axis(x, y, axis=1) for x, y in zip(best, (at // FILTERS_EACH, at % FILTERS_EACH), strict=True))
        return np.repeat(np.arange(len(units)), FILTERS_EACH), (words * self.code + others).ravel()


def _shared_before(left: list[np.ndarray], right: list[np.ndarray], number: int) -> np.ndarray:
    """Whether each pair also shares a filter with a smaller number."""
    known = np.unique(np.concatenate([*left, *right]))
    known = known[known < number]
    member = [np.array([np.isin(known, own) for own in side], np.float32).reshape(len(side), len(known)) for side in (left, right)]
    return member[0] @ member[1].T > 0


def linked(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Counts and groups of vectors with cosine ``least`` or more.

    Only rows with equal ``label`` are compared; null labels and unusable
    vectors (see ``usable_vectors``) link with nothing.  Returns per row of
    ``vectors``: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable, its own included) and
    ``kept``, true for that one.  Copies of a vector are compared once, and
    links are counted where they are found, not listed.
    """
    copy = [F.xxhash64("label", "embedding").alias("h1"), F.xxhash64("embedding", "label").alias("h2")]
    usable = usable_vectors(vectors.select("vec_id", "label", "embedding")).where("label is not null").select("*", *copy)
    distinct = saved(
        usable.groupBy("h1", "h2").agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        ),
        "distinct_vectors",
    )
    total, size = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    filters = Filters(size or 1, total)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = np.zeros((batch.num_rows, filters.size))
            for i, row in enumerate(batch.column(3)):
                units[i, : len(row)] = row.values.to_numpy()
            # Scaled first, so that squares of very large or small parts hold.
            units /= np.abs(units).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            at, numbers = filters.passed(units)
            own = np.split(numbers, np.searchsorted(at, np.arange(1, batch.num_rows)))
            columns = [
                *(batch.column(i).take(pa.array(at)) for i in range(3)), pa.array(numbers),
                pa.array([own[i] for i in at], pa.list_(pa.int64())), pa.array([units[i].tobytes() for i in at], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "copies", "label", "filter", "filters", "unit"])

    placed = saved(
        distinct.select("id", "copies", F.xxhash64("label").alias("label"), "embedding").mapInArrow(
            place, "id long, copies long, label long, filter long, filters array<long>, unit binary"
        ),
        "filters",
    )
    key = ["label", "filter"]
    sizes = placed.groupBy(*key).agg(F.count("*").alias("rows")).where("rows > 1")
    tiles = saved(
        placed.join(sizes.select(*key, F.ceil(F.col("rows") / TILE_ROWS).alias("tiles")), key)
        .groupBy(*key, "tiles", F.pmod(F.xxhash64("id"), "tiles").alias("tile"))
        .agg(F.collect_list(F.struct("id", "copies", "filters", "unit")).alias("own")),
        "tiles",
    )
    visits = tiles.select(
        *key, F.col("tile").alias("from"), F.col("own").alias("visitors"), F.explode(F.expr("sequence(tile, tiles - 1)")).alias("tile")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, same, *sides in zip(*batch.columns, strict=True):
                fields = [[side.values.field(i) for i in range(4)] for side in sides]
                ids, copies = ([x[i].to_numpy() for x in fields] for i in range(2))
                units = [np.frombuffer(b"".join(x[3].to_pylist()), np.float64).reshape(-1, filters.size) for x in fields]
                near = units[0] @ units[1].T >= least
                if same.as_py():
                    np.fill_diagonal(near, False)
                if not near.any():
                    continue
                a, b = spanning_links(*ids, near)
                rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                known = [[f.values.to_numpy() for f in x[2].take(pa.array(at))] for x, at in zip(fields, (rows, columns), strict=True)]
                new = near[np.ix_(rows, columns)] & ~_shared_before(*known, number.as_py())
                counts = [(ids[0][rows], new @ copies[1][columns])]
                if not same.as_py():
                    counts.append((ids[1][columns], copies[0][rows] @ new))
                nodes, links = (np.concatenate(x) for x in zip(*counts, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([a, nodes])), pa.concat_arrays([pa.array(b), pa.nulls(len(nodes), pa.int64())]),
                     pa.array(np.concatenate([0 * a, links]))], names=["a", "b", "links"],
                )

    found = saved(
        visits.join(tiles, [*key, "tile"])
        .select("filter", (F.col("from") == F.col("tile")).alias("same"), "visitors", "own")
        .mapInArrow(compare, "a long, b long, links long"),
        "found",
    )
    roots = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = distinct.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select("h1", "h2", "copies", "links", F.coalesce("root", "id").alias("component_id"))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    return rows.select("vec_id", *copy).join(groups, ["h1", "h2"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
