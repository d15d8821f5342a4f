"""Jobs over the statistics history and the alert rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marktrail.jobs.cleaning import storable_listings
from marktrail.operators import alert_causes, alerts
from marktrail.plans.alerting import read_alerts, store_alerts
from marktrail.session import fresh_dir
from marktrail.sources.tables import Tables


def alert_rules_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert rule with its validity and the reasons it is unusable."""
    return alerts.validate_rules(Tables(spark, tables_dir).alert_rules())


def evaluate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the latest statistics day, stored by date and read back."""
    t = Tables(spark, tables_dir)
    stats = t.price_analysis()
    day = alerts.latest_day(stats)
    raised = alerts.evaluate_alerts(stats, t.alert_rules(), day)
    out = fresh_dir(spark, "alerts")
    store_alerts(raised, out, [day] if day else [])
    return read_alerts(spark, out)


def evaluate_alerts_prior_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the latest day against a baseline of the preceding days only."""
    t = Tables(spark, tables_dir)
    return alerts.evaluate_alerts(t.price_analysis(), t.alert_rules(), include_today=False)


def alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of every valid rule on every day of the statistics history."""
    t = Tables(spark, tables_dir)
    return alerts.alert_history(t.price_analysis(), t.alert_rules())


def rule_scope_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules paired with covered products that have statistics in the look-back."""
    t = Tables(spark, tables_dir)
    return alerts.rule_scope_matches(t.price_analysis(), t.alert_rules())


def baseline_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule and covered product scored on the latest day, firing or not."""
    t = Tables(spark, tables_dir)
    return alerts.baseline_variation(t.price_analysis(), t.alert_rules())


def rule_scope_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many products each rule reaches on the latest day."""
    t = Tables(spark, tables_dir)
    return alerts.rule_scope_coverage(t.price_analysis(), t.alert_rules())


def alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable message per day with alerts over the whole history."""
    t = Tables(spark, tables_dir)
    return alerts.alert_digest(alerts.alert_history(t.price_analysis(), t.alert_rules()))


def suggest_alert_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: the threshold at which only unusual movements of the history raise an alert."""
    t = Tables(spark, tables_dir)
    return alerts.suggest_thresholds(t.price_analysis(), t.alert_rules())


def explain_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price alerts over the archived listings, split into price changes and a changed mix of offers."""
    return alert_causes.explain_alerts(storable_listings(spark, tables_dir), Tables(spark, tables_dir).alert_rules())
