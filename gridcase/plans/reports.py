"""Reports over a study's dispatch results, as ``(spark, root)`` jobs.

Each function reads the study tables under ``root`` and returns the report
as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcase.operators import results as R
from gridcase.sources.tables import StudyTables


def unserved_energy_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Unserved energy of each case and weather year (the flagship report)."""
    return R.unserved_energy_by_year(StudyTables(spark, root).dispatch_results)


def unserved_energy_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return R.unserved_energy_by_hour(StudyTables(spark, root).dispatch_results)


def voll_series_filter(spark: SparkSession, root: str) -> DataFrame:
    return R.voll_series_filter(StudyTables(spark, root).dispatch_results)


def nse_by_zone_year(spark: SparkSession, root: str) -> DataFrame:
    return R.nse_by_zone_year(StudyTables(spark, root).dispatch_results)


def loss_of_load_hours(spark: SparkSession, root: str) -> DataFrame:
    hourly = R.unserved_energy_by_hour(StudyTables(spark, root).dispatch_results)
    return R.loss_of_load_hours(hourly)


def shortfall_events(spark: SparkSession, root: str) -> DataFrame:
    return R.shortfall_events(R.lost_load_hours(StudyTables(spark, root).dispatch_results))


def peak_unserved_hour(spark: SparkSession, root: str) -> DataFrame:
    hourly = R.unserved_energy_by_hour(StudyTables(spark, root).dispatch_results)
    return R.peak_unserved_hour(hourly)


def worst_weather_years(spark: SparkSession, root: str) -> DataFrame:
    return R.worst_weather_years(unserved_energy_by_year(spark, root))


def expected_unserved_energy(spark: SparkSession, root: str) -> DataFrame:
    return R.expected_unserved_energy(unserved_energy_by_year(spark, root))


def nse_vs_base_case(spark: SparkSession, root: str) -> DataFrame:
    return R.nse_vs_base_case(unserved_energy_by_year(spark, root))


def nse_hour_quantiles(spark: SparkSession, root: str) -> DataFrame:
    hourly = R.unserved_energy_by_hour(StudyTables(spark, root).dispatch_results)
    return R.nse_hour_quantiles(hourly)


def energy_by_file_year(spark: SparkSession, root: str) -> DataFrame:
    return R.energy_by_file_year(StudyTables(spark, root).dispatch_results)


def curtailment_rate(spark: SparkSession, root: str) -> DataFrame:
    return R.curtailment_rate(StudyTables(spark, root).dispatch_results)


def result_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return R.result_redeliveries(StudyTables(spark, root).dispatch_results)
