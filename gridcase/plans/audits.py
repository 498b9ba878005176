"""Checks and costs of dispatch results against the case model, as
``(spark, root)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.operators import audits as A
from gridcase.operators.resources import first_capacity
from gridcase.plans.model import CaseModel


def _results(m: CaseModel) -> DataFrame:
    return m.tables.dispatch_results


def capacity_factor(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return A.capacity_factor(_results(m), m.tables.plant_units,
                             first_capacity(m.tables.unit_capacity))


def curtailment(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    vre = m.profile_units.filter(F.col("kind") == "vre")
    return A.curtailment(_results(m), vre, m.availability)


def ramp_check(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return A.ramp_check(_results(m), m.tables.plant_units, first_capacity(m.tables.unit_capacity))


def storage_state_of_charge(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return A.storage_state_of_charge(_results(m), m.storage)


def storage_cycles(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return A.storage_cycles(_results(m), m.storage)


def fuel_burn_by_fuel(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return A.fuel_burn_by_fuel(_results(m), m.curves, m.tables.plant_units, m.fuel_prices)


def thermal_emissions(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return A.thermal_emissions(_results(m), m.curves, m.tables.plant_units, m.tables.fuel_prices)


def production_cost(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return A.production_cost(_results(m), m.costs)


def flow_limit_check(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return A.flow_limit_check(_results(m), m.lines)


def line_utilisation(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return A.line_utilisation(_results(m), m.lines)


def interface_flow_check(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return A.interface_flow_check(_results(m), m.interfaces, m.interface_members)


def zone_balance(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    must_run = m.availability.join(
        m.profile_units.filter(F.col("kind") == "must_run").select("unit_key", "zone"), "unit_key")
    return A.zone_balance(_results(m), m.tables.study_cases, m.zones, m.costs, m.lines,
                          must_run, m.load)


def regulation_headroom(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    t = m.tables
    eligible = (m.reserve_eligibility.filter(F.col("product") == "regulation")
                .join(t.plant_units.select("unit_key", "kind"), "unit_key")
                .select("unit_key", "case_id", "resource", "kind"))
    capacities = (t.plant_units.select("unit_key", "case_id", "resource")
                  .join(first_capacity(t.unit_capacity), ["case_id", "resource"], "left")
                  .select("unit_key", "end_cap_mw"))
    hydro = m.hydro_availability("elementwise").select("unit_key", "t", "available_mw")
    vre = (m.availability.join(m.profile_units.filter(F.col("kind") == "vre").select("unit_key"),
                               "unit_key", "left_semi")
           .select("unit_key", "t", "available_mw"))
    return A.regulation_headroom(_results(m), t.study_cases, eligible, capacities, hydro, vre,
                                 m.regulation)


def results_completeness(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return A.results_completeness(_results(m), m.tables.study_cases)
