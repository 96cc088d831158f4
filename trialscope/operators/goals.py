"""Activation goals: OR over a goal's activities, AND across goals.

Goal definitions are a small (checked) table broadcast to every task; the
per-organization goal sets come from one aggregation of (organization,
activity) rows, so no event-level join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.stats import lift
from trialscope.sources.definitions import definition_names, definition_pairs


def org_goal_sets(ev: DataFrame, goals: DataFrame) -> DataFrame:
    """Per organization: max label and the set of completed goals."""
    pairs = definition_pairs(goals, "goal_name")
    per_activity = ev.groupBy("organization_id", "activity_name").agg(
        F.max("converted").alias("converted")
    )
    return (
        per_activity.join(pairs, "activity_name", "left")
        .groupBy("organization_id")
        .agg(F.max("converted").alias("converted"), F.collect_set("name").alias("done"))
    )


def _goal_array(names: list[str]) -> F.Column:
    return F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")


def trial_goals(ev: DataFrame, goals: DataFrame, goal_names: list[str] | None = None) -> DataFrame:
    """Goal mart in long form: per organization and goal, ``completed`` 1/0."""
    names = goal_names if goal_names is not None else definition_names(goals, "goal_name")
    sets = org_goal_sets(ev, goals)
    return sets.select(
        "organization_id", F.explode(_goal_array(names)).alias("goal_name"), "converted", "done"
    ).select(
        "organization_id",
        "goal_name",
        "converted",
        F.array_contains(F.col("done"), F.col("goal_name")).cast("int").alias("completed"),
    )


def trial_activation(ev: DataFrame, goals: DataFrame, goal_names: list[str] | None = None) -> DataFrame:
    """Activation mart: goals completed and ``is_activated`` per organization."""
    names = goal_names if goal_names is not None else definition_names(goals, "goal_name")
    sets = org_goal_sets(ev, goals)
    completed = F.size(F.array_intersect(F.col("done"), _goal_array(names)))
    return sets.select(
        "organization_id",
        "converted",
        completed.cast("int").alias("goals_completed"),
        (completed == F.lit(len(names))).cast("int").alias("is_activated"),
    )


def activation_from_goals(goal_rows: DataFrame, n_goals: int) -> DataFrame:
    """Activation mart from goal-mart rows (``trial_goals`` output)."""
    return goal_rows.groupBy("organization_id").agg(
        F.max("converted").alias("converted"),
        F.sum("completed").cast("int").alias("goals_completed"),
    ).select(
        "organization_id",
        "converted",
        "goals_completed",
        (F.col("goals_completed") == F.lit(n_goals)).cast("int").alias("is_activated"),
    )


def goal_flags_wide(ev: DataFrame, goals: DataFrame, goal_names: list[str] | None = None) -> DataFrame:
    """Per organization: label, one 0/1 column per goal and ``is_activated``."""
    names = goal_names if goal_names is not None else definition_names(goals, "goal_name")
    sets = org_goal_sets(ev, goals)
    flags = [F.array_contains(F.col("done"), F.lit(n)).cast("int").alias(n) for n in names]
    completed = F.size(F.array_intersect(F.col("done"), _goal_array(names)))
    return sets.select(
        "organization_id",
        "converted",
        *flags,
        (completed == F.lit(len(names))).cast("int").alias("is_activated"),
    )


def goal_conversion_lift(ev: DataFrame, goals: DataFrame, goal_names: list[str] | None = None, floor: float = 1e-9) -> DataFrame:
    """Per goal and for ``is_activated``: completion rate, conversion when
    completed and when not (null for an empty group) and lift."""
    names = goal_names if goal_names is not None else definition_names(goals, "goal_name")
    sets = org_goal_sets(ev, goals)
    completed = F.size(F.array_intersect(F.col("done"), _goal_array(names)))
    entries = [F.struct(F.lit(n).alias("goal_name"), F.array_contains(F.col("done"), F.lit(n)).alias("hit")) for n in names]
    entries.append(F.struct(F.lit("is_activated").alias("goal_name"), (completed == F.lit(len(names))).alias("hit")))
    long = sets.select("converted", F.explode(F.array(*entries)).alias("g")).select("converted", "g.goal_name", "g.hit")
    agg = long.groupBy("goal_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("hit").alias("n_hit"),
        F.sum(F.when(F.col("hit"), F.col("converted"))).alias("conv_hit"),
        F.sum(F.when(~F.col("hit"), F.col("converted"))).alias("conv_miss"),
    )
    rate_hit = F.when(F.col("n_hit") > 0, F.col("conv_hit") / F.col("n_hit"))
    n_miss = F.col("n") - F.col("n_hit")
    rate_miss = F.when(n_miss > 0, F.col("conv_miss") / n_miss)
    return agg.select(
        "goal_name",
        (F.col("n_hit") / F.col("n")).cast("double").alias("completion_rate"),
        rate_hit.cast("double").alias("conv_rate_when_completed"),
        rate_miss.cast("double").alias("conv_rate_when_not_completed"),
        lift(rate_hit.cast("double"), rate_miss.cast("double"), floor).alias("lift"),
    )


def goal_completion_rates(ev: DataFrame, goals: DataFrame, goal_names: list[str] | None = None) -> DataFrame:
    """Share of organizations completing each goal, and the activated share."""
    return goal_conversion_lift(ev, goals, goal_names).select("goal_name", "completion_rate")


def activity_days(ev: DataFrame) -> DataFrame:
    """Per (organization, activity): first trial day ``day``, last trial
    day ``last_day`` and the label, from one partial aggregation of the
    events."""
    return ev.groupBy("organization_id", "activity_name").agg(
        F.min("trial_day").alias("day"), F.max("trial_day").alias("last_day"), F.max("converted").alias("converted")
    )


def goal_completion_days(per_activity: DataFrame, goals: DataFrame, names: list[str]):
    """Per-organization completion days from :func:`activity_days` rows.

    Returns ``(per_goal, activated)``: per (organization, goal) the first
    trial day any of the goal's activities occurs; per activated
    organization the day its last goal was completed (with no goals, its
    first trial day)."""
    pairs = definition_pairs(goals, "goal_name").where(F.col("name").isin(names))
    per_goal = (
        per_activity.join(pairs, "activity_name", "inner")
        .groupBy("organization_id", "name")
        .agg(F.min("day").alias("day"))
    )
    if names:
        activated = (
            per_goal.groupBy("organization_id")
            .agg(F.count(F.lit(1)).alias("k"), F.max("day").alias("day"))
            .where(F.col("k") == F.lit(len(names)))
            .select("organization_id", "day")
        )
    else:
        activated = per_activity.groupBy("organization_id").agg(F.min("day").alias("day"))
    return per_goal, activated


def goal_completion_by_trial_day(ev: DataFrame, goals: DataFrame, goal_names: list[str] | None = None) -> DataFrame:
    """:func:`goal_curve_from_days` over the events."""
    return goal_curve_from_days(activity_days(ev), goals, goal_names)


def goal_curve_from_days(per_activity: DataFrame, goals: DataFrame, goal_names: list[str] | None = None) -> DataFrame:
    """Activation funnel over time: per goal (and ``is_activated``) and per
    elapsed trial day from 0 to the last observed day, the organizations
    newly completing it that day, those that have completed it by then and
    their share of all organizations.

    A goal is completed on the first trial day any of its activities
    occurs; activation on the day the last goal is completed.  The counts
    come from per-(organization, activity) minima and one grouping per
    (goal, day) over the :func:`activity_days` rows, which are read twice
    (pass a materialized table); only the goal x day grid, bounded by the
    trial length, is ordered for the running sum."""
    from pyspark.sql import Window

    names = goal_names if goal_names is not None else definition_names(goals, "goal_name")
    per_goal, activated = goal_completion_days(per_activity, goals, names)
    done = per_goal.select(F.col("name").alias("goal_name"), "day").unionByName(
        activated.select(F.lit("is_activated").alias("goal_name"), "day")
    )
    new = done.groupBy("goal_name", F.col("day").alias("trial_day")).agg(
        F.count(F.lit(1)).alias("newly_completed")
    )
    totals = per_activity.agg(
        F.count_distinct("organization_id").alias("n_orgs"), F.max("last_day").alias("last_day")
    )
    grid = totals.select(
        "n_orgs",
        "last_day",
        F.explode(_goal_array([*names, "is_activated"])).alias("goal_name"),
    ).select(
        "n_orgs", "goal_name", F.explode(F.sequence(F.lit(0), F.col("last_day"))).alias("trial_day")
    )
    running = Window.partitionBy("goal_name").orderBy("trial_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = grid.join(new, ["goal_name", "trial_day"], "left").select(
        "goal_name",
        "trial_day",
        "n_orgs",
        F.coalesce(F.col("newly_completed"), F.lit(0)).cast("long").alias("newly_completed"),
    )
    cum = F.sum("newly_completed").over(running)
    return filled.select(
        "goal_name",
        F.col("trial_day").cast("int").alias("trial_day"),
        "newly_completed",
        cum.cast("long").alias("orgs_completed"),
        F.when(F.col("n_orgs") > 0, cum / F.col("n_orgs")).cast("double").alias("completion_share"),
    )


def conversion_by_activation_week(
    ev: DataFrame, goals: DataFrame, goal_names: list[str] | None = None, week_days: int = 7
) -> DataFrame:
    """:func:`activation_week_conversion_from_days` over the events."""
    return activation_week_conversion_from_days(activity_days(ev), goals, goal_names, week_days)


def activation_week_conversion_from_days(
    per_activity: DataFrame, goals: DataFrame, goal_names: list[str] | None = None, week_days: int = 7
) -> DataFrame:
    """Per trial week in which organizations became activated
    (``floor(day / week_days)``; null for those never activated):
    organizations, converters and conversion rate, to see whether early
    activation converts better than late.  Labels and activation days are
    both one row per organization, joined on the organization id; the
    :func:`activity_days` rows are read twice (pass a materialized table)."""
    names = goal_names if goal_names is not None else definition_names(goals, "goal_name")
    _, activated = goal_completion_days(per_activity, goals, names)
    labels = per_activity.groupBy("organization_id").agg(F.max("converted").alias("converted"))
    week = F.floor(F.col("day") / F.lit(week_days)).cast("int")
    orgs = labels.join(activated, "organization_id", "left").select(week.alias("activation_week"), "converted")
    return orgs.groupBy("activation_week").agg(
        F.count(F.lit(1)).alias("organizations"),
        F.sum("converted").cast("long").alias("converters"),
        F.avg("converted").cast("double").alias("conversion_rate"),
    )


def goal_evidence(drivers: DataFrame, goals: DataFrame) -> DataFrame:
    """Best-supported listed activity per goal from the driver table:
    smallest adjusted p (10 significant digits), then largest lift, then
    name.  Goals with no observed activity keep a row of nulls."""
    from pyspark.sql import Window

    from trialscope.functions.stats import round_significant

    pairs = definition_pairs(goals, "goal_name")
    names = F.broadcast(goals.select(F.col("goal_name").alias("name")).where(F.col("name").isNotNull()).distinct())
    matched = pairs.join(drivers, "activity_name", "inner")
    w = Window.partitionBy("name").orderBy(
        round_significant(F.col("p_value_adj_bh")).asc_nulls_last(),
        F.col("lift").desc_nulls_last(),
        F.col("activity_name").asc_nulls_last(),
    )
    best = matched.withColumn("pos", F.row_number().over(w)).where(F.col("pos") == 1)
    return names.join(best, "name", "left").select(
        F.col("name").alias("goal_name"),
        "activity_name",
        "lift",
        "p_value",
        "p_value_adj_bh",
        "coverage_rate",
    )


def goal_summary(goal_lift: DataFrame, evidence: DataFrame) -> DataFrame:
    """Goal lifts extended with each goal's best activity evidence."""
    ev = evidence.select(
        "goal_name",
        F.col("activity_name").alias("activity_evidence__activity_name"),
        F.col("lift").alias("activity_evidence__lift"),
        F.col("p_value").alias("activity_evidence__p_value"),
        F.col("p_value_adj_bh").alias("activity_evidence__p_value_adj_bh"),
        F.col("coverage_rate").alias("activity_evidence__coverage_rate"),
    )
    return goal_lift.join(F.broadcast(ev), "goal_name", "left").select(
        "goal_name",
        "completion_rate",
        "conv_rate_when_completed",
        "conv_rate_when_not_completed",
        "lift",
        "activity_evidence__activity_name",
        "activity_evidence__lift",
        "activity_evidence__p_value",
        "activity_evidence__p_value_adj_bh",
        "activity_evidence__coverage_rate",
    )
