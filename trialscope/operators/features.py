"""Per-organization rollups of clean events.

The shared intermediate is :func:`org_activity_profile`: one row per
(organization, activity) with its event count, the organization's label
and trial bounds, and the set of active days.  It is a single shuffle of
pre-aggregated rows: partial aggregation folds the events of even the
largest organization map-side, so a hot organization costs one row per
activity instead of a third of the events in one task.  Every org-level
table is then a second, small aggregation of the profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.config import MAX_ACTIVITY_VOCABULARY
from trialscope.functions.parsing import fractional_days_between
from trialscope.sources.definitions import definition_names, definition_pairs


def org_activity_profile(ev: DataFrame, day_col: str) -> DataFrame:
    """Per (organization, activity): events, label, bounds and active days."""
    return ev.groupBy("organization_id", "activity_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("converted").alias("converted"),
        F.min("trial_start").alias("trial_start"),
        F.max("trial_end").alias("trial_end"),
        F.max("converted_at").alias("converted_at"),
        F.collect_set(day_col).alias("days"),
    )


def _org_rollup(profile: DataFrame, with_counts: bool = False) -> DataFrame:
    """Per organization from the profile; ``with_counts`` adds the map from
    activity to event count (bounded by the checked vocabulary)."""
    extra = [F.map_from_entries(F.collect_list(F.struct("activity_name", "event_count"))).alias("counts")] if with_counts else []
    return profile.groupBy("organization_id").agg(
        F.max("converted").alias("converted"),
        F.min("trial_start").alias("trial_start"),
        F.max("trial_end").alias("trial_end"),
        F.max("converted_at").alias("converted_at"),
        F.sum("event_count").cast("long").alias("total_events"),
        F.count(F.lit(1)).cast("long").alias("unique_activities"),
        F.size(F.array_distinct(F.flatten(F.collect_list("days")))).cast("long").alias("active_days"),
        *extra,
    )


def org_features(ev: DataFrame) -> DataFrame:
    """One row per organization of strict-clean events.

    ``active_days`` counts distinct UTC calendar dates and ``module_breadth``
    counts distinct activities (equal to ``unique_activities``)."""
    return org_features_from_profile(org_activity_profile(ev, "event_date"))


def org_features_from_profile(profile: DataFrame) -> DataFrame:
    """:func:`org_features` from :func:`org_activity_profile` rows."""
    return _org_rollup(profile).select(
        "organization_id",
        "converted",
        "trial_start",
        "trial_end",
        "converted_at",
        "total_events",
        "unique_activities",
        "active_days",
        F.col("unique_activities").alias("module_breadth"),
    )


def activity_vocabulary(ev: DataFrame) -> list[str]:
    """Sorted distinct activity names of clean events.

    Collected to the driver to name per-activity columns; the size is
    checked so an unbounded vocabulary fails instead of exhausting memory."""
    rows = ev.select("activity_name").distinct().limit(MAX_ACTIVITY_VOCABULARY + 1).collect()
    if len(rows) > MAX_ACTIVITY_VOCABULARY:
        raise ValueError(f"more than {MAX_ACTIVITY_VOCABULARY} distinct activities")
    return sorted(r[0] for r in rows)


def activity_count_matrix(ev: DataFrame, block_names: int = 1000) -> DataFrame:
    """Organization x activity event counts, zero-filled, with ``did`` flags,
    in long form: every organization paired with every observed activity.

    The names stay a distributed table of any size, in blocks of about
    ``block_names``.  Each organization meets each block once, with a map of
    its own counts in that block."""
    pairs = ev.groupBy("organization_id", "activity_name").agg(F.count(F.lit(1)).alias("event_count")).checkpoint()
    names = pairs.select("activity_name").distinct()
    blocks = names.count() // block_names + 1
    block = F.pmod(F.xxhash64("activity_name"), F.lit(blocks)).alias("block")
    named = names.groupBy(block).agg(F.collect_list("activity_name").alias("names"))
    counts = pairs.groupBy("organization_id", block).agg(
        F.map_from_entries(F.collect_list(F.struct("activity_name", "event_count"))).alias("counts")
    )
    grid = pairs.select("organization_id").distinct().crossJoin(named)
    long = grid.join(counts, ["organization_id", "block"], "left").select(
        "organization_id", "counts", F.explode("names").alias("activity_name")
    )
    cnt = F.coalesce(F.element_at(F.col("counts"), F.col("activity_name")), F.lit(0)).cast("long")
    return long.select(
        "organization_id",
        "activity_name",
        cnt.alias("event_count"),
        (cnt > 0).cast("int").alias("did"),
    )


def distinct_names(names: list[str], taken: list[str]) -> list[str]:
    """``names`` as column names that differ in more than case from each other
    and from ``taken``: a later one gets the first free number as suffix."""
    used, found = {t.lower() for t in taken}, []
    for name in names:
        own, number = name, 2
        while own.lower() in used:
            own, number = f"{name}_{number}", number + 1
        used.add(own.lower())
        found.append(own)
    return found


def org_features_wide(ev: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """The wide feature table: base columns, one count column per activity
    (named by the activity) and one ``did__<activity>`` flag per activity,
    then ``module_breadth``; columns sorted by activity name.  Activities whose
    names differ only in case, or equal a base column's, get a number.  The base
    columns and the count map come from one aggregation of the
    (organization, activity) profile, so the events are read once."""
    vocab = vocabulary if vocabulary is not None else activity_vocabulary(ev)
    joined = _org_rollup(org_activity_profile(ev, "event_date"), with_counts=True).select(
        "*", F.col("unique_activities").alias("module_breadth")
    )
    base = [
        "organization_id",
        "converted",
        "trial_start",
        "trial_end",
        "converted_at",
        "total_events",
        "unique_activities",
        "active_days",
    ]
    vocab = sorted(vocab)
    names = distinct_names(vocab + [f"did__{v}" for v in vocab], [*base, "module_breadth"])
    uses = [F.coalesce(F.element_at(F.col("counts"), F.lit(v)), F.lit(0)) for v in vocab]
    cnt = [n.cast("long").alias(name) for n, name in zip(uses, names, strict=False)]
    did = [(n > 0).cast("int").alias(name) for n, name in zip(uses, names[len(vocab) :], strict=True)]
    return joined.select(
        *base,
        *cnt,
        *did,
        "module_breadth",
    )


def org_modules(ev: DataFrame, modules: DataFrame) -> DataFrame:
    """Per organization: max label and the set of modules with at least one
    of its events.

    Module definitions are small (checked) and broadcast; activities in no
    module add nothing.  Events are first folded to (organization,
    activity) rows, so the broadcast join touches one row per pair."""
    pairs = definition_pairs(modules, "module_name")
    per_activity = ev.groupBy("organization_id", "activity_name").agg(F.max("converted").alias("converted"))
    return (
        per_activity.join(pairs, "activity_name", "left")
        .groupBy("organization_id")
        .agg(F.max("converted").alias("converted"), F.collect_set("name").alias("modules"))
    )


def org_level_metrics(ev: DataFrame, modules: DataFrame, multi_day_min: int = 2) -> DataFrame:
    """One row per organization of lenient-clean events: depth, timing,
    multi-day activity (elapsed trial days) and module breadth."""
    pairs = definition_pairs(modules, "module_name")
    # One row per activity with its modules, so the broadcast join keeps
    # exactly one row per (organization, activity).
    module_lists = pairs.groupBy("activity_name").agg(F.collect_set("name").alias("activity_modules"))
    profile = org_activity_profile(ev, "trial_day").join(module_lists, "activity_name", "left")
    rollup = profile.groupBy("organization_id").agg(
        F.max("converted").alias("converted"),
        F.min("trial_start").alias("trial_start"),
        F.max("converted_at").alias("converted_at"),
        F.sum("event_count").cast("long").alias("total_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("days")))).cast("long").alias("active_days"),
        F.count(F.lit(1)).cast("long").alias("unique_activities"),
        F.size(F.array_distinct(F.flatten(F.collect_list(F.coalesce("activity_modules", F.array().cast("array<string>")))))).cast("int").alias("module_breadth"),
    )
    return rollup.select(
        "organization_id",
        "converted",
        "trial_start",
        "converted_at",
        "total_events",
        "active_days",
        "unique_activities",
        (F.col("total_events") / F.greatest(F.col("active_days"), F.lit(1))).cast("double").alias("events_per_active_day"),
        fractional_days_between("trial_start", "converted_at").alias("time_to_convert_days"),
        (F.col("active_days") >= multi_day_min).cast("int").alias("is_multi_day_active"),
        "module_breadth",
    )


def module_usage_flags(ev: DataFrame, modules: DataFrame, module_names: list[str] | None = None) -> DataFrame:
    """Per organization and module of the definitions: ``used`` 1/0."""
    names = module_names if module_names is not None else definition_names(modules, "module_name")
    arr = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    return org_modules(ev, modules).select(
        "organization_id", F.explode(arr).alias("module_name"), "modules"
    ).select(
        "organization_id",
        "module_name",
        F.array_contains(F.col("modules"), F.col("module_name")).cast("int").alias("used"),
    )


def module_adoption_by_conversion(ev: DataFrame, modules: DataFrame, module_names: list[str] | None = None) -> DataFrame:
    """Share of converted and of unconverted organizations using each
    module; module names carry the ``used_`` prefix."""
    flags = org_modules(ev, modules)
    names = module_names if module_names is not None else definition_names(modules, "module_name")
    arr = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    long = flags.select("converted", "modules", F.explode(arr).alias("module_name"))
    return (
        long.groupBy("module_name", "converted")
        .agg(F.avg(F.array_contains(F.col("modules"), F.col("module_name")).cast("int")).alias("used"))
        .select(F.concat(F.lit("used_"), F.col("module_name")).alias("module"), "converted", F.col("used").cast("double"))
    )
