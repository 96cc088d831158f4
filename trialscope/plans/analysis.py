"""Query jobs of the analysis: each takes ``(spark, data_dir)`` and returns
a lazy DataFrame over the tables in ``data_dir`` (see
:mod:`trialscope.plans.inputs`)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.config import DEFAULTS
from trialscope.operators import bootstrap, cleaning, descriptive, drivers, features, goals, segments, timing
from trialscope.plans import inputs
from trialscope.sources.definitions import definition_names

log = logging.getLogger(__name__)


def _written_once(table: DataFrame) -> DataFrame:
    """An aggregate of the events (one row per organization, activity or
    organization and activity) checkpointed below ``spark.checkpoint.dir`` (a reliable
    checkpoint, so a lost executor does not lose it).  Reports that pass
    over such a table several times, such as the three passes of the exact
    medians or the lift, Fisher and bootstrap steps over the 2x2 cells,
    then read these files instead of running the event pipeline again for
    every pass: each pass prunes different columns, so their scans of the
    events are not shared."""
    return table.checkpoint()


# --- cleaning -------------------------------------------------------------

def clean_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct in-window events; fails on any invalid label.

    The log tells how many rows came in and how many were left."""
    events, counts = cleaning.clean_events_strict(inputs.trial_events(spark, data_dir))
    log.info("strict cleaning: %d rows, %d after dedupe, %d after filters", *counts)
    return events


def clean_events_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct in-window events; rows with invalid labels dropped."""
    return inputs.lenient_events(spark, data_dir)


def stg_trial_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging model with calendar trial day."""
    return inputs.staged_events(spark, data_dir)


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through strict cleaning."""
    return cleaning.cleaning_row_counts(inputs.trial_events(spark, data_dir))


# --- organization features ----------------------------------------------

def org_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per organization of strict-clean events."""
    return features.org_features(inputs.strict_events(spark, data_dir))


def org_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide feature table with a count and a flag column per activity."""
    return features.org_features_wide(inputs.strict_events(spark, data_dir))


def activity_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization x activity counts and flags in long form."""
    return features.activity_count_matrix(inputs.strict_events(spark, data_dir))


def org_level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per organization of lenient-clean events."""
    return features.org_level_metrics(
        inputs.lenient_events(spark, data_dir), inputs.module_definitions(spark, data_dir)
    )


def module_usage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization and module, whether the module was used."""
    return features.module_usage_flags(
        inputs.lenient_events(spark, data_dir), inputs.module_definitions(spark, data_dir)
    )


# --- goals and activation -------------------------------------------------

def trial_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal mart over staged events."""
    return goals.trial_goals(inputs.staged_events(spark, data_dir), inputs.goal_definitions(spark, data_dir))


def trial_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation mart over staged events."""
    return goals.trial_activation(inputs.staged_events(spark, data_dir), inputs.goal_definitions(spark, data_dir))


def org_goals_and_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal count and activation over strict-clean events."""
    return goals.trial_activation(inputs.strict_events(spark, data_dir), inputs.goal_definitions(spark, data_dir))


def goal_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rate, conversion with and without, and lift per goal."""
    return goals.goal_conversion_lift(inputs.strict_events(spark, data_dir), inputs.goal_definitions(spark, data_dir))


def goal_completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of organizations completing each goal, and activated."""
    return goals.goal_completion_rates(inputs.strict_events(spark, data_dir), inputs.goal_definitions(spark, data_dir))


def goal_completion_by_trial_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of organizations completing each goal, and
    activated, by each elapsed trial day."""
    days = _written_once(goals.activity_days(inputs.strict_events(spark, data_dir)))
    return goals.goal_curve_from_days(days, inputs.goal_definitions(spark, data_dir)).orderBy("goal_name", "trial_day")


def conversion_by_goals_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate by the number of goals an organization completed."""
    defs = inputs.goal_definitions(spark, data_dir)
    names = definition_names(defs, "goal_name")
    activation = goals.trial_activation(inputs.strict_events(spark, data_dir), defs, names)
    return descriptive.conversion_by_goals_completed(activation, len(names))


def conversion_by_activation_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate by the trial week organizations became activated."""
    days = _written_once(goals.activity_days(inputs.strict_events(spark, data_dir)))
    return goals.activation_week_conversion_from_days(days, inputs.goal_definitions(spark, data_dir)).orderBy(
        F.asc_nulls_last("activation_week")
    )


def conversion_by_activation_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion by activation recomputed from current events."""
    return descriptive.conversion_by_activation(org_goals_and_activation(spark, data_dir), with_counts=True)


# --- conversion drivers ---------------------------------------------------

def _cells(spark: SparkSession, data_dir: str, ev: DataFrame | None = None) -> DataFrame:
    events = ev if ev is not None else inputs.strict_events(spark, data_dir)
    return _written_once(drivers.activity_contingency(events))


def activity_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """2x2 organization counts per activity."""
    return _cells(spark, data_dir)


def activity_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure, coverage, conversion with and without, lift."""
    return drivers.activity_lift(_cells(spark, data_dir))


def activity_fisher_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio and two-sided Fisher exact p per activity."""
    return drivers.activity_fisher_exact(_cells(spark, data_dir))


def activity_bh_adjusted_p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benjamini-Hochberg adjusted Fisher p-values."""
    return drivers.benjamini_hochberg(drivers.activity_fisher_exact(_cells(spark, data_dir))).select(
        "activity_name", "p_value", "p_value_adj_bh"
    )


def activity_driver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked conversion-driver table."""
    return drivers.activity_driver_table(_cells(spark, data_dir))


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen strongest drivers."""
    return drivers.top_drivers(activity_driver_table(spark, data_dir), DEFAULTS.top_k)


def top_activities_by_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve largest lifts."""
    return drivers.top_activities_by_lift(activity_lift(spark, data_dir), DEFAULTS.chart_k)


def goal_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best activity evidence per goal."""
    return goals.goal_evidence(activity_driver_table(spark, data_dir), inputs.goal_definitions(spark, data_dir))


def goal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal lifts with activity evidence, both from one cleaning of the events."""
    uses = _written_once(goals.activity_days(inputs.strict_events(spark, data_dir)))
    defs = inputs.goal_definitions(spark, data_dir)
    names = definition_names(defs, "goal_name")
    table = drivers.activity_driver_table(_cells(spark, data_dir, uses))
    return goals.goal_summary(
        goals.goal_conversion_lift(uses, defs, names), goals.goal_evidence(table, defs)
    ).orderBy(F.desc_nulls_last("lift"), F.asc("goal_name"))


def percentile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low/mid/high segments of active days and breadth."""
    return segments.percentile_segments(_written_once(org_features(spark, data_dir)), DEFAULTS.segment_edges)


def engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and medians per segment pair."""
    return segments.engagement_segments(_written_once(org_features(spark, data_dir)), DEFAULTS.segment_edges)


def bootstrap_lift_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept bootstrap lifts of the top drivers."""
    cells = _cells(spark, data_dir)
    top = drivers.top_drivers(drivers.activity_driver_table(cells), DEFAULTS.top_k)
    return bootstrap.bootstrap_lift_replicates(cells, top, DEFAULTS.n_boot, DEFAULTS.seed)


def bootstrap_lift_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap stability of the top drivers' lifts."""
    return bootstrap.bootstrap_lift_stability(bootstrap_lift_replicates(spark, data_dir))


# --- descriptive reports --------------------------------------------------

def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return org_level_metrics(spark, data_dir)


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four data-quality KPIs of strict-clean events."""
    profile = features.org_activity_profile(inputs.strict_events(spark, data_dir), "event_date")
    return descriptive.data_quality_from_profile(
        _written_once(profile.select("organization_id", "activity_name", "event_count", "converted"))
    )


def descriptive_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight headline KPIs."""
    return descriptive.descriptive_summary_metrics(_written_once(_metrics(spark, data_dir)))


def descriptive_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median KPIs."""
    return descriptive.descriptive_medians_approx(_metrics(spark, data_dir))


def active_day_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations per count of active trial days."""
    return descriptive.active_day_distribution(_metrics(spark, data_dir))


def conversion_by_multi_day_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of single- versus multi-day active organizations."""
    return descriptive.conversion_by_multi_day_flag(_metrics(spark, data_dir))


def conversion_by_module_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion by number of modules used."""
    return descriptive.conversion_by_module_breadth(_metrics(spark, data_dir))


def activity_time_to_first_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity and label: how many trial days organizations take to
    first use it (lenient-clean events)."""
    uses = _written_once(timing.first_use(inputs.lenient_events(spark, data_dir)))
    return timing.first_use_summary(uses).orderBy("activity_name", "converted")


def activity_retention_by_trial_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each activity's adopters using it again in each later
    trial week, by label (lenient-clean events)."""
    return timing.activity_retention_by_trial_week(inputs.lenient_events(spark, data_dir)).orderBy(
        "activity_name", "converted", "weeks_since_first_use"
    )


def trial_day_activity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the cohort active per elapsed trial day."""
    return descriptive.trial_day_activity_rate(inputs.lenient_events(spark, data_dir))


def trial_day_activity_rate_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate share of the cohort active per trial day."""
    return descriptive.trial_day_activity_rate_approx(inputs.lenient_events(spark, data_dir, dedupe=False))


def activity_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events per activity."""
    return descriptive.activity_volume(inputs.lenient_events(spark, data_dir))


def top_activities_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve most frequent activities."""
    return descriptive.top_activities_by_volume(activity_volume(spark, data_dir), DEFAULTS.chart_k)


def activity_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct organizations per activity."""
    return descriptive.activity_reach_approx(inputs.lenient_events(spark, data_dir, dedupe=False))


def module_adoption_by_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module adoption of converted and unconverted organizations."""
    return features.module_adoption_by_conversion(
        inputs.lenient_events(spark, data_dir), inputs.module_definitions(spark, data_dir)
    ).orderBy("module", "converted")


def time_to_convert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time to convert of converted organizations."""
    return descriptive.time_to_convert_distribution(_metrics(spark, data_dir))


def time_to_convert_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converters per time-to-convert bin."""
    return descriptive.time_to_convert_histogram(
        spark, time_to_convert_distribution(spark, data_dir), DEFAULTS.histogram_bins
    )
