"""Nearest neighbours by largest inner product, from a low-dimensional index.

Vectors are projected to a few dimensions by random Gaussian directions, which
are 2-stable: a projected distance divided by the true one follows a chi
distribution.  The projections lie in the leaves of a kd-tree.  A query visits
them outwards and verifies the vectors it meets, until a chi-square test says
that a nearer vector would, with the wanted certainty, have been met already.
Inner products become distances by one more coordinate, which gives all
vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm.storage import saved

DIMENSIONS = 12
LEAF_ROWS = 4096
TREE_SAMPLE = 50_000
QUERY_ROWS = 512


def chi_square_quantile(certainty: float, freedom: int, draws: int = 400_001) -> float:
    """Quantile of the chi-square distribution, by inverting its density's sum."""
    x = np.linspace(1e-9, freedom + 40 * freedom**0.5, draws)
    density = np.exp((freedom / 2 - 1) * np.log(x) - x / 2)
    total = np.cumsum(density)
    return float(x[np.searchsorted(total, certainty * total[-1])])


class Tree:
    """A kd-tree's splits, fitted to a sample: median cuts of the widest side."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.splits: list[tuple[int, float] | None] = []
        level = [sample]
        for _ in range(depth):
            halves = []
            for own in level:
                spread = np.ptp(own, axis=0) if len(own) else np.zeros(sample.shape[1])
                axis = int(spread.argmax())
                cut = float(np.median(own[:, axis])) if len(own) else 0.0
                self.splits.append((axis, cut))
                below = own[:, axis] <= cut
                halves += [own[below], own[~below]]
            level = halves
        self.depth = depth

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """Number of each point's leaf."""
        node = np.zeros(len(points), np.int64)
        axes, cuts = (np.array(x) for x in zip(*self.splits, strict=True)) if self.splits else (None, None)
        for _ in range(self.depth):
            right = points[np.arange(len(points)), axes[node]] > cuts[node]
            node = 2 * node + 1 + right
        return node - (2**self.depth - 1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows that can be compared, with ``embedding`` as doubles: those with
    an id and a vector that is not zero and has no null or non-finite part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.withColumn("vec_id", F.col("vec_id").cast("long"))
        .withColumn("embedding", F.col("embedding").cast("array<double>"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    )


def _search(
    queries: tuple[np.ndarray, np.ndarray, np.ndarray],
    spots: np.ndarray,
    bounds: np.ndarray,
    leaf: tuple[np.ndarray, np.ndarray],
    places: np.ndarray,
    test: float,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A leaf's best rows for each query, none below its bound: the query's place in
    the block, the row's id and the score, best first.

    ``queries`` holds ids, vectors and, for each, the squared distance of a row
    with inner product 0; ``bounds`` the ``count``-th best scores known so far.
    A query skips the leaf if no row's projected distance passes the test; the others
    verify all rows in one matrix product.
    """
    (own_ids, vectors, far), (row_ids, rows) = queries, leaf
    apart = (spots**2).sum(axis=1)[:, None] + (places**2).sum(axis=1) - 2 * spots @ places.T
    # A row nearer than the count-th best has a larger projection than this only
    # with the small chance that the test allows.
    asking = np.flatnonzero((apart <= (test * np.maximum(far - 2 * bounds, 0) + 1e-9)[:, None]).any(axis=1))
    scores = vectors[asking] @ rows.T
    least = bounds[asking]
    least = np.where(np.isfinite(least), least - 1e-9 * (1 + np.abs(least)), least)
    good = (scores >= least[:, None]) & (own_ids[asking][:, None] != row_ids)
    if len(many := np.flatnonzero(good.sum(axis=1) > 4 * count)):
        own = np.where(good[many], scores[many], -np.inf)
        last = np.partition(own, -count, axis=1)[:, -count]
        good[many] &= own >= (last - 1e-9 * (1 + np.abs(last)))[:, None]
    query, row = np.nonzero(good)
    query = asking[query]
    # Summed in one order for every row, so that equal vectors tie.
    exact = (rows[row] * vectors[query]).sum(axis=1)
    order = np.lexsort((row_ids[row], -exact, query))
    query, row, exact = query[order], row[order], exact[order]
    best = np.arange(len(query)) - query.searchsorted(query) < count
    return query[best], row_ids[row[best]], exact[best]


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, certainty: float = 0.95) -> DataFrame:
    """The ``count`` nearest other rows of each row that meets ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``; unusable vectors (see
    ``usable_vectors``) take no part, shorter ones count as padded with zeros.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; equal scores go to the smaller id.  A true
    neighbour is met with at least ``certainty``.  Rows repeated under one id
    count as one, the smallest.  The tree's splits are fitted to at most
    ``TREE_SAMPLE`` rows; every row is indexed, and a leaf that outgrows
    ``LEAF_ROWS`` is dealt over several blocks.
    """
    usable = saved(usable_vectors(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    total, size, longest = usable.agg(F.count("*"), F.max(F.size("embedding")), F.max(norm)).first()
    size, longest = size or 1, longest or 0.0
    directions = np.random.default_rng(11).normal(size=(size + 1, DIMENSIONS))
    test = chi_square_quantile(certainty, DIMENSIONS)

    def dense(column: pa.Array) -> np.ndarray:
        found = np.zeros((len(column), size))
        for i, x in enumerate(column):
            found[i, : len(x)] = x.values.to_numpy()
        return found

    def unpacked(rows: pa.ListScalar) -> np.ndarray:
        return np.frombuffer(b"".join(rows.as_py()), np.float64).reshape(-1, size)

    def project(points: np.ndarray, indexed: bool) -> np.ndarray:
        """Projections; indexed rows are first brought to the longest's length."""
        missing = longest - (points**2).sum(axis=1) if indexed else np.zeros(len(points))
        return np.column_stack([points, np.sqrt(np.maximum(missing, 0))]) @ directions

    sample = usable.orderBy(F.xxhash64("vec_id")).limit(TREE_SAMPLE).select("embedding").toArrow()
    points = project(dense(sample.column(0).combine_chunks()) if sample.num_rows else np.zeros((0, size)), True)
    depth = min(ceil(log2(max(1, total / LEAF_ROWS))), int(log2(len(points) + 1)) // 2 + 3)
    tree = Tree(points, depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = dense(batch.column(1))
            leaves = np.where(batch.column(2), tree.leaf(project(rows, False)), 0)
            packed = pa.array([x.tobytes() for x in rows], pa.binary())
            columns = [batch.column(0), pa.array(tree.leaf(project(rows, True))), batch.column(2), pa.array(leaves), packed]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "leaf", "asks", "first_leaf", "row"])

    placed = saved(
        usable.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")).mapInArrow(
            place, "id long, leaf long, asks boolean, first_leaf long, row binary"
        ),
        "placed",
    )
    sizes = saved(placed.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_ROWS).alias("parts")), "leaf_sizes")
    rows = F.sort_array(F.collect_list(F.struct("id", "row")))
    leaves = saved(
        placed.join(sizes, "leaf")
        .groupBy("leaf", F.pmod(F.xxhash64("id"), "parts").alias("part"))
        .agg(rows.alias("own"))
        .select("leaf", "part", F.col("own.id").alias("ids"), F.col("own.row").alias("rows")),
        "leaves",
    )
    asking = placed.where("asks").select("id", "row", F.col("first_leaf").alias("leaf"))
    blocks = asking.groupBy("leaf", F.pmod(F.xxhash64("id"), F.lit(total // (20 * QUERY_ROWS) + 1))).agg(rows.alias("own"))

    def search(row: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Query ids and a leaf's best rows for them; ``row`` pairs a block of queries with it."""
        query_ids, query_rows, bounds, ids, rows = row
        queries, own_ids = unpacked(query_rows), query_ids.values.to_numpy()
        found, known = unpacked(rows) if ids.is_valid else np.zeros((0, size)), ids.values if ids.is_valid else []
        far = (queries**2).sum(axis=1) + longest
        best = _search(
            (own_ids, queries, far), project(queries, False), bounds.values.to_numpy(),
            (np.array(known, np.int64), found), project(found, True), test, count,
        )
        return own_ids, *best

    def first_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = []
            for row in zip(*batch.columns, strict=True):
                own_ids, query, _, scores = search(row)
                last = np.full(len(own_ids), -np.inf)
                whole = np.flatnonzero(np.arange(len(query)) - query.searchsorted(query) == count - 1)
                last[query[whole]] = scores[whole]
                bounds.append(last)
            found = pa.array(bounds, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], names=["query_ids", "query_rows", "bounds"])

    def all_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                own_ids, query, ids, scores = search(row)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own_ids[query], ids, scores)], names=["query_id", "vec_id", "score"])

    # The leaf around a query gives its first bound, with which it visits all.
    nothing = F.transform("own.id", lambda _: F.lit(float("-inf"))).alias("bounds")
    bounded = saved(
        blocks.join(leaves.where("part = 0").drop("part"), "leaf", "left")
        .select(F.col("own.id").alias("query_ids"), F.col("own.row"), nothing, "ids", "rows")
        .mapInArrow(first_bounds, "query_ids array<long>, query_rows array<binary>, bounds array<double>"),
        "bounds",
    )
    visits = (
        bounded.withColumn("leaf", F.explode(F.expr(f"sequence(0L, {2**depth - 1}L)")))
        .join(F.broadcast(sizes), "leaf")
        .withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    )
    met = (
        visits.join(leaves, ["leaf", "part"])
        .select("query_ids", "query_rows", "bounds", "ids", "rows")
        .mapInArrow(all_leaves, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )
