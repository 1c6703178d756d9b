"""Plans for data quality reports on the source records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molinete.columns import JURISDICTION, LINE_DAY_KEY, PROVINCE
from molinete.operators import quality, revisions
from molinete.plans.inputs import Inputs


def province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw province spelling with the normalized name shown on the dashboard."""
    return quality.count_place_variants(Inputs(spark, data_dir).trips(), PROVINCE)


def jurisdiction_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw jurisdiction spelling with the normalized name shown on the dashboard."""
    return quality.count_place_variants(Inputs(spark, data_dir).trips(), JURISDICTION)


def operator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw operator spelling with its normalized name and that name's variant count."""
    return quality.count_operator_variants(Inputs(spark, data_dir).trips())


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, blank, untrimmed and garbled values per raw text column and month."""
    return quality.profile_columns(Inputs(spark, data_dir).trips())


def unreadable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and passengers dropped for each unparseable date format."""
    return quality.unreadable_days(Inputs(spark, data_dir).trips())


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports for the same line and day, which inflate every total."""
    return quality.find_duplicate_reports(
        Inputs(spark, data_dir).fine_demand(*LINE_DAY_KEY)
    )


def missing_place_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which operators have records with a defaulted province or jurisdiction."""
    return quality.summarize_defaulted_places(Inputs(spark, data_dir).trips())


def missing_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely transport mode, per line, for records where it is missing."""
    return quality.infer_missing_modes(Inputs(spark, data_dir).trips())


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record arrival delays per operator."""
    return quality.arrival_delays(Inputs(spark, data_dir).trips())


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of published revisions on each operator's monthly passenger total."""
    inputs = Inputs(spark, data_dir)
    normalized_revisions = revisions.normalize_revisions(inputs.trip_revisions())
    return revisions.compute_monthly_impact(
        inputs.fine_demand(*LINE_DAY_KEY), normalized_revisions
    )
