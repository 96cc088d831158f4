"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.storage import saved


def spanning_links(left: np.ndarray, right: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all items of two tiles that ``near`` pairs, directly or
    through others: a few per item, not one per pair.

    ``near[i, j]`` tells whether ``left[i]`` and ``right[j]`` belong together.
    """
    rows = np.flatnonzero(near.any(axis=1))
    if not len(rows):
        return left[:0], right[:0]
    near = near[rows]
    first = near.argmax(axis=1)
    a, b = [left[rows]], [right[first]]
    # A column met by several rows links to its first row, which joins those rows.
    columns = np.flatnonzero(near.any(axis=0))
    a.append(left[rows[near[:, columns].argmax(axis=0)]])
    b.append(right[columns])
    # Rows and columns can still hang together only through other pairs, so
    # follow component labels over the matrix and join each to its label.
    label = np.arange(len(rows))
    while True:
        column = np.where(near, label[:, None], len(rows)).min(axis=0)
        lower = np.where(near, column[None, :], len(rows)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    a.append(left[rows])
    b.append(left[rows[label]])
    return np.concatenate(a), np.concatenate(b)


def _attach(links: DataFrame, keep: str) -> DataFrame:
    """Point each neighbour of ``a`` at the smallest node around ``a``.

    The minimum is combined before the shuffle and joined back, so a node
    with very many neighbours can be split over tasks.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(smallest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self
    links do not matter, null ends are ignored.  Returns ``node`` and
    ``root`` for each node with a link to another one; a node without links
    is its own component and is not listed.  Each pass is written to the
    shared folder; the number of passes grows with the logarithm of the
    longest chain.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours hang under the smallest node of the neighbourhood,
        large = _attach(both, "b > a").distinct()
        # then a node's smaller neighbours, and the node itself, do the same.
        roots = large.groupBy("a").agg(F.min("b").alias("b"))
        small = _attach(large, "b > low")
        edges = saved(small.unionByName(roots).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
