"""Mix sources to target token counts by entropy balancing.

Among all document rates that give every source its target and keep documents as
long as they were on average, the balanced ones stay closest (in relative entropy,
weighted by size) to the prior rates.  The dual has one multiplier per source and
one for the length of documents, which acts in all sources together: a mix that
favours a source of short texts takes more of the long texts everywhere.  The dual
is convex; its Newton steps run over sums grouped by source, prior and length, so
documents are read once.  A document's rate is its prior times the exponential of
its multipliers, at most ``cap``, and is then rounded to whole copies, long
documents first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trialscope.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 256
# What a step of 1 in the length's multiplier costs for each word of the mix.  It
# keeps rates within a source alike where the targets leave little choice.
STRAIN = 0.1
# Largest multiplier considered, as a logarithm.
WIDEST = 64.0


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Targets per source from repeating ``weights``.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    order of code points, null last, take the weights in turn and share
    ``share`` times all words; no target exceeds ``cap`` times the source,
    and what that frees is shared again by weight among the others.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = ((F.row_number().over(in_order) - 1) % len(weights)) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
    # Sources reach their limit in order of limit per weight.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * cap
    level = (F.sum("source_size").over(everything) * share - spent) / F.sum("weight").over(after)
    limit = F.col("source_size") * cap
    levels = weighed.withColumn("limit", limit).withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.coalesce(F.least("limit", open_level * F.col("weight")), "limit").cast("double").alias("target"),
    )


def length_multiplier(cells: DataFrame, targets: DataFrame, cap: float, steps: int = 40) -> tuple[float, float]:
    """The dual's multiplier for the logarithm of a document's length, and the mean
    logarithm from which it counts.

    ``cells`` holds the words (``size``) of each ``source``, ``prior`` and
    ``length``.  Each Newton step moves this multiplier and those of all sources
    together; only sums over all sources reach the driver.
    """
    words = F.col("prior") * F.col("size")
    cells = cells.where("length > 0")
    mean = cells.agg(F.sum(words * F.ln("length")) / F.sum(words)).first()[0]
    if mean is None:
        return 0.0, 0.0
    known = targets.where("target > 0")
    strain = STRAIN * (known.agg(F.sum("target")).first()[0] or 1.0)
    start = F.when(F.col("target") < F.col("source_size") * cap * (1 - 1e-10), F.ln(F.col("target") / F.col("source_size")))
    state, weight = known.select("source", "target", start.alias("tilt")), 0.0
    far = F.ln("length") - mean
    for _ in range(steps):
        # A source without a multiplier is taken as often as the cap allows.
        rate = F.coalesce(F.col("prior") * F.exp(F.col("tilt") + weight * far), F.lit(cap))
        taken, free = F.least(rate, F.lit(cap)) * F.col("size"), F.when(rate < cap, rate * F.col("size")).otherwise(0.0)
        sums = saved(
            _same(cells, state, ["source"])
            .groupBy("source", "target", "tilt")
            .agg(
                F.sum(taken * far).alias("pull"), F.sum(free).alias("slope"), F.sum(free * far).alias("lean"),
                F.sum(free * far * far).alias("curve"), (F.col("target") - F.sum(taken)).alias("gap"),
            ),
            "length_sums",
        )
        lean = F.try_divide("lean", "slope")
        pull, curve = sums.agg(
            F.sum(F.col("pull") + F.coalesce(lean * F.col("gap"), F.lit(0.0))),
            F.sum(F.col("curve") - F.coalesce(lean * F.col("lean"), F.lit(0.0))),
        ).first()
        change = min(max(-(pull + strain * weight) / (strain + curve), -0.5), 0.5)
        weight += change
        if abs(change) < 1e-8:
            break
        step = F.coalesce(F.try_divide(F.col("gap") - change * F.col("lean"), "slope"), F.lit(0.0))
        state = sums.select("source", "target", (F.col("tilt") + F.greatest(F.least(step, F.lit(1.0)), F.lit(-1.0))).alias("tilt"))
    return round(weight, 6), round(mean, 6)


def balance(cells: DataFrame, targets: DataFrame, cap: float, tolerance: float = 1e-10) -> DataFrame:
    """Solve the dual: the multiplier (``tilt``) of each source.

    ``cells`` holds the words (``size``) of each ``source`` and ``prior``.  A
    source whose target reaches ``cap`` times its words needs no multiplier
    and gets null: all its documents take ``cap`` copies.
    """
    state = saved(
        targets.select(
            "source", "source_size", "target", F.lit(0.0).alias("tilt"), F.lit(False).alias("done"),
            F.lit(-WIDEST).alias("low"), F.lit(WIDEST).alias("high"),
        ),
        "balance",
    )
    while not state.where("not done").isEmpty():
        rate = F.col("prior") * F.exp("tilt")
        open_part = F.when(rate < cap, rate * F.col("size")).otherwise(0.0)
        sums = (
            cells.join(state, cells.source.eqNullSafe(state.source))
            .groupBy(state.source)
            .agg(F.sum(F.least(rate, F.lit(cap)) * F.col("size")).alias("reached"), F.sum(open_part).alias("slope"))
            .withColumnRenamed("source", "of")
        )
        gap = F.col("target") - F.col("reached")
        full = F.col("target") >= F.col("source_size") * cap * (1 - tolerance)
        close = F.abs(gap) <= F.col("target") * tolerance
        # The optimum stays between the last tilts with too few and too many
        # words; a Newton step (on logarithms) that leaves them is cut to the middle.
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("high")).otherwise(F.col("tilt"))
        step = F.try_divide(F.ln(F.try_divide("target", "reached")) * F.col("reached"), "slope")
        newton = F.col("tilt") + step
        tilt = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = saved(
            state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source",
                "source_size",
                "target",
                F.when(full, None).when(F.col("done") | close, F.col("tilt")).otherwise(tilt).alias("tilt"),
                F.coalesce(F.col("done") | full | close | (F.col("target") <= 0), F.lit(True)).alias("done"),
                low.alias("low"),
                high.alias("high"),
            ),
            "balance",
        )
    return state.drop("done", "low", "high")


def _settle(table: pa.Table) -> pa.Table:
    """Whole numbers of extra copies (``taken``) for each size in one source.

    Longest first, each size passes what rounding leaves over to the next.  What
    the next size is too short to settle is spread over all shorter documents
    by the words that they can still give or take.
    """
    table = table.sort_by([("size", "descending")])
    sizes, documents, parts = (table[c].to_numpy() for c in ("size", "open", "part"))
    wanted = sizes * parts
    room = sizes * documents - wanted
    wanted_left, room_left = (np.cumsum(x[::-1])[::-1] for x in (wanted, room))
    taken, owed, spread = np.zeros(len(sizes), np.int64), 0.0, 0.0
    for i in np.flatnonzero(documents):
        if abs(owed) > sizes[i]:
            owed, spread = 0.0, spread + owed
        able, left = (room[i], room_left[i]) if spread > 0 else (wanted[i], wanted_left[i])
        now = spread * able / left
        spread -= now
        owed += now + wanted[i]
        taken[i] = min(max(round(owed / sizes[i]), 0), documents[i])
        owed -= taken[i] * sizes[i]
    return table.select(["source", "size"]).append_column("taken", pa.array(taken))


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round rates to copies: an extra one wherever the running sum of the
    parts above whole copies passes a half."""
    group, reached = None, 0.0
    for batch in batches:
        groups, starts, wholes, parts = (batch.column(i).to_pylist() for i in range(4))
        copies = []
        for g, start, whole, part in zip(groups, starts, wholes, parts, strict=True):
            if g != group:
                group, reached = g, start
            before, reached = reached, reached + part
            # Sums that differ by rounding errors only must pass the half together.
            copies.append(whole + math.floor(round(reached, 6) + 0.5) - math.floor(round(before, 6) + 0.5))
        kept = [batch.column(i) for i in range(4, batch.num_columns)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(copies, np.int64)), *kept], names=["copies", *batch.schema.names[4:]]
        )


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, where nulls are equal."""
    named = right.withColumnsRenamed({k: f"{k}_" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    return left.join(named, on).drop(*(f"{k}_" for k in keys))


def _rounding(rated: DataFrame) -> DataFrame:
    """How each group (``source``, ``size``, ``place``) rounds its documents.

    Documents of one source and size are alike for the target.  So the number of
    extra copies is settled by size, of which a source has few, and then dealt
    out within the size.  Parts grow towards 1 (``grown``) or shrink towards 0
    (``shrunk``) to add up to that number; ``start`` is their sum in the groups before.
    """
    size = ["source", "size"]
    open_part = F.when(F.col("part") > 0, 1).otherwise(0)
    groups = saved(rated.groupBy(*size, "place").agg(F.sum(open_part).alias("open"), F.sum("part").alias("part")), "groups")
    sizes = saved(groups.groupBy(*size).agg(F.sum("open").alias("open"), F.sum("part").alias("part")), "group_sizes")
    settled = sizes.groupBy("source").applyInArrow(_settle, sizes.select(*size).schema.add("taken", "long"))
    more, fewer = F.col("taken") > F.col("part"), F.col("taken") < F.col("part")
    changes = _same(sizes, settled, size).select(
        *size,
        F.when(more, F.try_divide(F.col("taken") - F.col("part"), F.col("open") - F.col("part"))).otherwise(0.0).alias("grown"),
        F.when(fewer, F.try_divide("taken", "part")).otherwise(1.0).alias("shrunk"),
    )
    changed = (F.col("part") + F.col("grown") * (F.col("open") - F.col("part"))) * F.col("shrunk")
    before = Window.partitionBy(*size).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return _same(groups, changes, size).select(
        *size, "place", "grown", "shrunk", F.coalesce(F.sum(changed).over(before), F.lit(0.0)).alias("start")
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    cap: float = 2.0,
    prior: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Copies of each document for a mix with set shares of the sources.

    Returns, per row of ``docs``, ``doc_id``, ``size`` (its words; 0 for a null
    text), ``source_size``, ``target``, ``copies`` and the columns in ``keep``,
    with at most ``cap`` (rounded up) copies.  ``prior`` names a column of positive
    prior rates; null or missing priors are 1.  A null source is a source of its
    own.  Rounding follows ids, texts and sizes, not the order of rows, so reruns
    agree.  Long documents are settled first and shorter ones make up for them: a
    source misses its target by about half of its shortest document, or by what
    its shorter documents cannot make up for.
    """
    rate = F.coalesce(F.col(prior).cast("double"), F.lit(1.0)) if prior else F.lit(1.0)
    sized = saved(
        docs.select(
            F.col("doc_id").cast("long"),
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            rate.alias("prior"),
            F.xxhash64("doc_id", "text").alias("order"),
            *keep,
        ),
        "sizes",
    )
    cells = saved(sized.groupBy("source", "prior", F.col("size").alias("length")).agg(F.sum("size").alias("size")), "cells")
    sources = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(weighted_targets(sources, weights, share, cap), "targets")
    weight, mean = length_multiplier(cells, targets, cap)

    def by_length(length: str) -> Column:
        return F.col("prior") * F.exp(weight * (F.ln(F.greatest(length, F.lit(1))) - mean))

    tilts = balance(cells.withColumn("prior", by_length("length")), targets, cap).withColumn("tilt", F.round("tilt", 9))
    places = saved(sized.groupBy("source", "size").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("places")), "places")
    rate = F.coalesce(F.least(F.lit(cap), F.round(by_length("size") * F.exp("tilt"), 9)), F.lit(cap))
    rated = saved(
        _same(_same(sized, places, ["source", "size"]), tilts, ["source"])
        .withColumn("rate", rate)
        .withColumn("whole", F.floor("rate"))
        .withColumn("part", F.when(F.col("size") > 0, F.col("rate") - F.col("whole")).otherwise(0.0))
        .withColumn("place", F.pmod("order", "places"))
        .drop("prior", "places", "tilt", "rate"),
        "rates",
    )
    key = ["source", "size", "place"]
    changed = (F.col("part") + F.col("grown") * (1 - F.col("part"))) * F.col("shrunk")
    ordered = (
        _same(rated, saved(_rounding(rated), "rounding"), key)
        .withColumn("part", F.when(F.col("part") > 0, changed).otherwise(0.0))
        .withColumn("group", F.xxhash64(F.col("source").isNull(), *key))
        .repartition("group")
        .sortWithinPartitions("group", "order", "part")
    )
    result = ["doc_id", "size", "source_size", "target", *keep]
    schema = ordered.select(*result).schema
    return ordered.select("group", "start", "whole", "part", *result).mapInArrow(
        _copies, StructType([StructField("copies", LongType()), *schema])
    ).select(*result[:4], "copies", *keep)
