"""Whole jobs: the conversion-driver analysis, the descriptive report, the study
that runs both on one export, the marts and the report writer.

Each run writes its tables to a fresh folder, which becomes the job's current
version once all of them are there.  A run that fails leaves the earlier tables
current, and no table of an earlier run mixes with the new ones."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.config import DEFAULTS, DriverSettings, shared_dir, use_utc
from trialscope.operators import bootstrap, cleaning, descriptive, drivers, features, goals, models, segments
from trialscope.plans import inputs
from trialscope.plans.landing import latest_activation
from trialscope.sources.definitions import definition_names
from trialscope.sources.events import read_events_csv
from trialscope.sources.reports import write_report_csv
from trialscope.sources.snapshot import read_saved_activation
from trialscope.sources.tables import current_version, publish_table, record_version, stored

# Tables with a row per organization are written in parts, the others as one file.
ORG_GRAIN_TABLES = ("org_goals_and_activation", "org_level_metrics", "module_usage_flags", "time_to_convert_distribution")


SAVED_ACTIVATION = "activation_snapshot.parquet"

GOAL_SUMMARY_COLUMNS = """goal_name string, completion_rate double, conv_rate_when_completed double,
    conv_rate_when_not_completed double, lift double, activity_evidence__activity_name string,
    activity_evidence__lift double, activity_evidence__p_value double, activity_evidence__p_value_adj_bh double,
    activity_evidence__coverage_rate double"""


def report_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder that holds a job's reports on one table folder."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/trialscope/reports/{job}/{source}"


def driver_tables(spark: SparkSession, raw: DataFrame, defs: DataFrame, settings: DriverSettings = DEFAULTS) -> dict[str, DataFrame]:
    """Every table of the conversion-driver analysis, the models' AUCs included."""
    names = definition_names(defs, "goal_name")
    # All tables follow from events per organization and activity, which are written once.
    profile = stored(features.org_activity_profile(cleaning.clean_events(raw, "strict"), "event_date"), "profile")
    orgs = stored(features.org_features_from_profile(profile), "organizations")
    cells = stored(drivers.activity_contingency(profile), "cells")
    table = drivers.activity_driver_table(cells, settings.lift_floor)
    top = drivers.top_drivers(table, settings.top_k)
    replicates = bootstrap.bootstrap_lift_replicates(cells, top, settings.n_boot, settings.seed, settings.lift_floor)

    data = models.model_data(stored(models.org_design_from_profile(profile), "design"), settings)
    coefficients = models.fit_logistic(data, settings)
    forest = models.fit_forest(data, settings)
    scores = {"logistic": models.logistic_scores(data, coefficients), "random_forest": models.forest_scores(data, forest)}
    aucs = [(f"{m}_{split}_auc", auc) for m, scored in scores.items() for split, auc in models.split_aucs(m, scored).items()]
    return {
        "activity_driver_table": table,
        "logistic_coefficients": models.coefficient_table(data, coefficients),
        "random_forest_importance": models.importance_table(data, forest),
        "engagement_segments": segments.engagement_segments(orgs, settings.segment_edges),
        "bootstrap_lift_stability": bootstrap.bootstrap_lift_stability(replicates),
        "goal_summary": goals.goal_summary(
            goals.goal_conversion_lift(profile, defs, names, settings.lift_floor), goals.goal_evidence(table, defs)
        ).orderBy(F.desc_nulls_last("lift"), F.asc("goal_name")),
        "org_goals_and_activation": goals.trial_activation(profile, defs, names),
        "data_quality_summary": descriptive.data_quality_from_profile(profile),
        "model_auc": spark.createDataFrame(aucs, "metric string, value double"),
        SAVED_ACTIVATION: goals.goal_flags_wide(profile, defs, names),
    }


def descriptive_tables(
    spark: SparkSession, raw: DataFrame, mods: DataFrame, saved: DataFrame | None, settings: DriverSettings = DEFAULTS
) -> dict[str, DataFrame]:
    """Every table of the descriptive report; conversion by activation only if there
    is a ``saved`` activation table."""
    ev = stored(cleaning.clean_events(raw, "lenient"), "events")
    metrics = stored(features.org_level_metrics(ev, mods, settings.multi_day_min), "metrics")
    distribution = descriptive.time_to_convert_distribution(metrics)
    tables = {
        "descriptive_summary_metrics": descriptive.descriptive_summary_metrics(metrics),
        "org_level_metrics": metrics,
        "module_usage_flags": features.module_usage_flags(ev, mods),
        "module_adoption_by_conversion": features.module_adoption_by_conversion(ev, mods).orderBy("module", "converted"),
        "trial_day_activity_rate": descriptive.trial_day_activity_rate(ev),
        "conversion_by_module_breadth": descriptive.conversion_by_module_breadth(metrics),
        "activity_volume": descriptive.activity_volume(ev),
        "active_day_distribution": descriptive.active_day_distribution(metrics),
        "conversion_by_multi_day_flag": descriptive.conversion_by_multi_day_flag(metrics),
        "time_to_convert_distribution": distribution,
        "time_to_convert_histogram": descriptive.time_to_convert_histogram(spark, distribution, settings.histogram_bins),
    }
    if saved is not None:
        tables["conversion_by_activation"] = descriptive.conversion_by_activation(saved)
    return tables


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> str:
    """Write each table as headed CSV, or as parquet if its name says so, to a fresh
    folder below ``out_dir``; return the folder, now the current one."""
    location = f"{out_dir}/run-{uuid.uuid4().hex}"
    for name, df in tables.items():
        if name.endswith(".parquet"):
            df.write.parquet(f"{location}/{name}")
        else:
            write_report_csv(df, f"{location}/{name}", single_file=name not in ORG_GRAIN_TABLES)
    record_version(spark, out_dir, location)
    return location


def read_report(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """Table ``name`` of the last complete run that wrote to ``out_dir``."""
    return spark.read.option("header", True).schema(schema).csv(f"{current_version(spark, out_dir)}/{name}")


def driver_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole conversion-driver job, write its report tables, the model AUCs
    and the activation table, and return the goal summary.  Strict cleaning fails
    before anything is written if a label is invalid."""
    out = out_dir or report_dir(spark, "driver_analysis", data_dir)
    write_tables(spark, driver_tables(spark, inputs.trial_events(spark, data_dir), inputs.goal_definitions(spark, data_dir)), out)
    return read_report(spark, out, "goal_summary", GOAL_SUMMARY_COLUMNS)


def descriptive_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole descriptive job, write its report tables and return
    the eight headline KPIs."""
    out = out_dir or report_dir(spark, "descriptive_report", data_dir)
    raw, mods = inputs.trial_events(spark, data_dir), inputs.module_definitions(spark, data_dir)
    write_tables(spark, descriptive_tables(spark, raw, mods, latest_activation(spark, data_dir)), out)
    return read_report(spark, out, "descriptive_summary_metrics", "metric string, value double")


def write_report_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report table of both jobs as headed CSV and list them with their
    numbers of rows."""
    out = out_dir or report_dir(spark, "report_tables", data_dir)
    raw, mods = inputs.trial_events(spark, data_dir), inputs.module_definitions(spark, data_dir)
    tables = driver_tables(spark, raw, inputs.goal_definitions(spark, data_dir))
    tables |= descriptive_tables(spark, raw, mods, latest_activation(spark, data_dir))
    for unlisted in ("model_auc", SAVED_ACTIVATION, "module_usage_flags", "time_to_convert_histogram"):
        del tables[unlisted]
    location = write_tables(spark, tables, out)
    rows = [(name, spark.read.option("header", True).csv(f"{location}/{name}").count()) for name in tables]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def event_source(spark: SparkSession, source: str) -> DataFrame:
    """Raw events from a headed CSV export (a path) or from a named table."""
    use_utc(spark)
    return read_events_csv(spark, source) if "/" in source else spark.table(source)


def run_study(spark: SparkSession, source: str, defs: DataFrame, mods: DataFrame, out_dir: str) -> DataFrame:
    """Both jobs on one export: the driver analysis saves the activation table from
    which the descriptive report takes conversion by activation.

    ``source`` is a CSV path or a table name.  Reports go to ``drivers`` and
    ``descriptive`` below ``out_dir``.  Returns the saved activation table."""
    raw = event_source(spark, source)
    written = write_tables(spark, driver_tables(spark, raw, defs), f"{out_dir}/drivers")
    saved = read_saved_activation(spark, f"{written}/{SAVED_ACTIVATION}", definition_names(defs, "goal_name"))
    write_tables(spark, descriptive_tables(spark, raw, mods, saved), f"{out_dir}/descriptive")
    return saved


def trial_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The study on the raw export of a table folder, as a named table."""
    inputs.trial_events(spark, data_dir).createOrReplaceTempView("raw_trial_events")
    defs, mods = inputs.goal_definitions(spark, data_dir), inputs.module_definitions(spark, data_dir)
    return run_study(spark, "raw_trial_events", defs, mods, out_dir or report_dir(spark, "trial_study", data_dir))


def trial_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``stg_trial_events``, ``trial_goals`` and ``trial_activation``
    as catalog tables, each read by the next, and return the activation
    mart."""
    defs = inputs.goal_definitions(spark, data_dir)
    names = definition_names(defs, "goal_name")
    stg = publish_table(spark, inputs.staged_events(spark, data_dir), "stg_trial_events")
    goal_rows = publish_table(spark, goals.trial_goals(stg, defs, names), "trial_goals")
    return publish_table(spark, goals.activation_from_goals(goal_rows, len(names)), "trial_activation")
