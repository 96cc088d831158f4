"""Jobs that follow organizations through their trials, each taking
``(spark, data_dir)`` and returning a DataFrame over the tables there."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from trialscope.operators import adjusted, audit, cohorts, forecast, goal_progress, history, transitions
from trialscope.operators.landing import source_rows
from trialscope.plans import inputs
from trialscope.sources.tables import publish_table

# The moment that the report on open trials looks back from by default.
OPEN_TRIALS_AT = datetime.datetime(2025, 7, 1, tzinfo=datetime.timezone.utc)


def conversion_curve_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share converted by trial day in each monthly cohort."""
    outcomes = cohorts.org_outcomes(inputs.lenient_events(spark, data_dir, dedupe=False))
    return cohorts.conversion_curve_by_cohort(outcomes.checkpoint())


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which activity follows which, how soon and with what conversion."""
    return transitions.activity_transitions(inputs.lenient_events(spark, data_dir, dedupe=False))


def engagement_adjusted_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of each activity among organizations of like engagement."""
    orgs = adjusted.org_activity_sets(inputs.strict_events(spark, data_dir, dedupe=False))
    return adjusted.engagement_adjusted_drivers(orgs.checkpoint())


def trial_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily history of every trial, published as table ``trial_health_daily``."""
    days = history.trial_health_daily(inputs.lenient_events(spark, data_dir), inputs.goal_definitions(spark, data_dir))
    return publish_table(spark, days, "trial_health_daily")


def goal_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in which goals are completed, and how well each converts."""
    return goal_progress.goal_paths(
        inputs.staged_events(spark, data_dir, dedupe=False), inputs.goal_definitions(spark, data_dir)
    )


def open_trial_goal_gaps(spark: SparkSession, data_dir: str, as_of: datetime.datetime = OPEN_TRIALS_AT) -> DataFrame:
    """Goals that trials running at ``as_of`` lack."""
    return goal_progress.open_trial_goal_gaps(
        inputs.trial_events(spark, data_dir),
        inputs.event_landing(spark, data_dir),
        inputs.goal_definitions(spark, data_dir),
        as_of,
    )


def organization_attribute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations whose rows disagree on their attributes."""
    return audit.organization_attribute_audit(
        source_rows(inputs.trial_events(spark, data_dir), inputs.event_landing(spark, data_dir))
    )


def early_conversion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a later conversion, learnt from the first week of older trials."""
    return forecast.early_conversion_forecast(inputs.lenient_events(spark, data_dir, dedupe=False))
