"""Merit-order dispatch of every built case, as ``(spark, root)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.operators import dispatch as D
from gridcase.plans.model import CaseModel


def dispatch_inputs(m: CaseModel) -> dict:
    """The hourly inputs of the merit order, restricted to built cases."""
    cases = m.built_cases
    hydro = (m.hydro_hours
             .join(m.hydro.select("unit_key", "zone", F.col("marginal_cost").alias("cost")),
                   "unit_key"))
    units = m.profile_units.select("unit_key", "zone", "kind", F.col("marginal_cost").alias("cost"))
    profiled = m.availability.join(units, "unit_key")
    vre = profiled.filter(F.col("kind") == "vre")
    must_run = profiled.filter(F.col("kind") == "must_run")
    return dict(study_cases=cases, zones=m.zones, thermal=m.thermal_costs, hydro_hourly=hydro,
                vre_hourly=vre, load=m.load, must_run_hourly=must_run)


def merit_order_hours(m: CaseModel) -> DataFrame:
    return D.merit_order_hours(**dispatch_inputs(m))


def merit_order_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Least-cost zonal dispatch of every built case and weather year."""
    m = CaseModel(spark, root)
    return D.merit_order_dispatch(merit_order_hours(m), m.built_cases)


def zone_marginal_cost(spark: SparkSession, root: str) -> DataFrame:
    """Marginal price of each zone-hour of the merit-order dispatch."""
    m = CaseModel(spark, root)
    return D.zone_marginal_cost(merit_order_hours(m), m.built_cases)
