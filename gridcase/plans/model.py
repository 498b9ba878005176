"""The case model: zones, lines, interfaces, resources and hourly series
derived from a study's input tables, as ``(spark, root)`` jobs.

``CaseModel`` names each derived table once, so jobs that need several of
them share one definition; every property is a lazy DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridcase.operators import network as N
from gridcase.operators import profiles as PR
from gridcase.operators import resources as RS
from gridcase.operators import timeseries as TS
from gridcase.operators import validation as V
from gridcase.session import work_dir
from gridcase.sources.tables import StudyTables


class CaseModel:
    """Derived tables of every case under one study root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = StudyTables(spark, root)

    # network
    @cached_property
    def zones(self) -> DataFrame:
        return N.zone_table(self.tables.grid_zones)

    @cached_property
    def lines(self) -> DataFrame:
        return N.line_limits(self.tables.grid_lines, self.tables.line_expansion)

    @cached_property
    def interfaces(self) -> DataFrame:
        return N.interface_limits(self.tables.flow_groups)

    @cached_property
    def interface_members(self) -> DataFrame:
        return N.interface_members(self.tables.flow_groups, self.lines)

    # resources
    @cached_property
    def thermal(self) -> DataFrame:
        t = self.tables
        return RS.thermal_units(t.plant_units, t.unit_capacity, t.type_mappings, t.fuel_prices)

    @cached_property
    def vre(self) -> DataFrame:
        t = self.tables
        return RS.vre_units(t.plant_units, t.unit_capacity, t.type_mappings)

    @cached_property
    def must_run(self) -> DataFrame:
        return RS.must_run_units(self.tables.plant_units, self.tables.unit_capacity)

    @cached_property
    def hydro(self) -> DataFrame:
        return RS.hydro_units(self.tables.plant_units, self.tables.unit_capacity)

    @cached_property
    def storage(self) -> DataFrame:
        t = self.tables
        return RS.storage_units(t.plant_units, t.unit_capacity, t.type_mappings)

    @cached_property
    def voll(self) -> DataFrame:
        return RS.voll_units(self.zones, self.tables.study_cases)

    @cached_property
    def catalog(self) -> DataFrame:
        t = self.tables
        return RS.resource_catalog(t.plant_units, t.unit_capacity, t.type_mappings,
                                   t.fuel_prices, self.zones, t.study_cases)

    @cached_property
    def reserve_eligibility(self) -> DataFrame:
        return RS.reserve_eligibility(self.tables.plant_units)

    @cached_property
    def curves(self) -> DataFrame:
        return RS.heat_rate_curve(self.tables.plant_units)

    @cached_property
    def fuel_prices(self) -> DataFrame:
        return RS.fuel_price_average(self.tables.fuel_prices)

    # hourly series
    @cached_property
    def profile_units(self) -> DataFrame:
        """VRE and customer-solar units, whose output follows an hourly profile."""
        return RS.profile_units(self.tables.plant_units, self.tables.unit_capacity)

    @cached_property
    def thermal_costs(self) -> DataFrame:
        t = self.tables
        return RS.thermal_costs(t.plant_units, t.unit_capacity, t.fuel_prices)

    @cached_property
    def costs(self) -> DataFrame:
        """Zone and costs of every dispatchable resource, lost load included."""
        t = self.tables
        return RS.resource_costs(t.plant_units, t.fuel_prices, self.zones, t.study_cases)

    @cached_property
    def availability(self) -> DataFrame:
        return PR.availability_mw(self.profile_units, self.tables.unit_hours,
                                  self.tables.study_cases)

    def hydro_availability(self, mode: str | None = None) -> DataFrame:
        return PR.hydro_availability(self.hydro, self.tables.unit_hours,
                                     self.tables.study_cases, mode)

    @cached_property
    def hydro_hours(self) -> DataFrame:
        """Hydro availability as dispatch uses it."""
        return self.hydro_availability("elementwise")

    @cached_property
    def load(self) -> DataFrame:
        return PR.zonal_load(self.zones, self.tables.zone_demand, self.tables.study_cases)

    @cached_property
    def regulation(self) -> DataFrame:
        return PR.regulation_requirement(self.tables.study_cases, self.tables.zone_demand)

    @cached_property
    def net_load(self) -> DataFrame:
        return PR.net_load_by_hour(self.load, self.availability, self.profile_units)

    # checks
    @cached_property
    def violations(self) -> DataFrame:
        t = self.tables
        return V.case_validation(t.study_cases, t.grid_zones, self.zones, self.lines,
                                 t.line_expansion, t.flow_groups, t.plant_units,
                                 t.unit_capacity, t.type_mappings, t.fuel_prices,
                                 t.unit_hours, t.zone_demand)

    @cached_property
    def built_cases(self) -> DataFrame:
        """Cases of study_cases without any rule violation.

        One row per case, checkpointed to the shared work folder: later plans
        start from this small table instead of re-planning every rule, and a
        lost executor does not send them back through the validation.
        """
        work_dir(self.spark)
        bad = self.violations.select("case_id").distinct()
        return self.tables.study_cases.join(bad, "case_id", "left_anti").checkpoint()


# ---------------------------------------------------------------- network jobs

def zone_table(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).zones


def non_missing_rows(spark: SparkSession, root: str) -> DataFrame:
    t = StudyTables(spark, root)
    return N.non_missing_rows(t.grid_zones, t.grid_lines)


def line_limits(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).lines


def interface_limits(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).interfaces


def interface_members(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).interface_members


def zone_islands(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return N.zone_islands(m.zones, m.lines)


# ---------------------------------------------------------------- resource jobs

def capacity_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = StudyTables(spark, root)
    return RS.capacity_lookup(t.plant_units, t.unit_capacity)


def mapping_lookup(spark: SparkSession, root: str) -> DataFrame:
    return RS.mapping_lookup(StudyTables(spark, root).type_mappings)


def fuel_price_average(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).fuel_prices


def heat_rate_curve(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).curves


def thermal_units(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).thermal


def vre_units(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).vre


def must_run_units(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).must_run


def hydro_units(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).hydro


def storage_units(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).storage


def voll_units(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).voll


def reserve_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).reserve_eligibility


def resource_catalog(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).catalog


def capacity_by_zone_kind(spark: SparkSession, root: str) -> DataFrame:
    t = StudyTables(spark, root)
    return RS.capacity_by_zone_kind(t.plant_units, t.unit_capacity)


def case_validation(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).violations


# ---------------------------------------------------------------- time jobs

def hourly_calendar(spark: SparkSession, root: str) -> DataFrame:
    return TS.hourly_calendar(StudyTables(spark, root).study_cases)


def weather_year_ranges(spark: SparkSession, root: str) -> DataFrame:
    return TS.weather_year_ranges(StudyTables(spark, root).study_cases)


def series_slice(spark: SparkSession, root: str) -> DataFrame:
    t = StudyTables(spark, root)
    return TS.series_slice(t.study_cases, t.unit_hours)


def horizon_windows(spark: SparkSession, root: str) -> DataFrame:
    return TS.horizon_windows(StudyTables(spark, root).study_cases)


def case_scalars(spark: SparkSession, root: str) -> DataFrame:
    return TS.case_scalars(StudyTables(spark, root).study_cases)


# ---------------------------------------------------------------- hourly series jobs

def availability_mw(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).availability


def hydro_availability(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).hydro_availability()


def hydro_mode_comparison(spark: SparkSession, root: str) -> DataFrame:
    m = CaseModel(spark, root)
    return PR.hydro_mode_comparison(m.hydro, m.tables.unit_hours, m.tables.study_cases)


def zonal_load(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).load


def regulation_requirement(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).regulation


def net_load_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return CaseModel(spark, root).net_load


def net_load_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return PR.net_load_quantiles(CaseModel(spark, root).net_load)
