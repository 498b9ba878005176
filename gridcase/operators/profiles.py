"""Hourly availability, load and requirement series of each case.

Series stay long: one row per (unit or zone, hour). Units are joined to their
hourly rows by equi-joins on (case_id, resource) or (case_id, zone); the
unit side is a dimension that adaptive execution broadcasts when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HYDRO_MODES = ("elementwise", "lexicographic")
DEMAND_PREFIX = "Demand_MW_z"
LOAD_PREFIX = "Load_z"


def _in_run(unit_hours: DataFrame, study_cases: DataFrame) -> DataFrame:
    """Hourly rows with t in 1..hours_per_year of their case."""
    return (unit_hours.join(study_cases.select("case_id", "hours_per_year"), "case_id")
            .filter((F.col("t") >= 1) & (F.col("t") <= F.col("hours_per_year")))
            .drop("hours_per_year"))


def availability_mw(units: DataFrame, unit_hours: DataFrame, study_cases: DataFrame) -> DataFrame:
    """Hourly profile of renewable and customer-solar units scaled by capacity.

    ``units``: unit_key, case_id, resource, capacity_mw (VRE and must-run units).
    """
    hours = _in_run(unit_hours.select("case_id", "resource", "t", "variability"), study_cases)
    return (hours.join(units.select("unit_key", "case_id", "resource", "capacity_mw"),
                       ["case_id", "resource"])
            .select("unit_key", "case_id", "resource", "t",
                    F.col("variability").alias("factor"),
                    (F.col("variability") * F.col("capacity_mw")).alias("available_mw")))


def hydro_factors(hydro: DataFrame, unit_hours: DataFrame, study_cases: DataFrame,
                  modes=HYDRO_MODES) -> DataFrame:
    """Hydro combinations side by side, one row per unit and hour.

    elementwise: the smaller of variability and budget at each hour (null if
    either is null). lexicographic: the whole series that is smaller at the
    first hour where the two differ, variability on a tie or a null reached
    first. The choice is a per-unit ``min_by`` over the deciding hours, a
    partial aggregate that never gathers a unit's series in one task; it is
    computed only when that mode is asked for.
    """
    hours = _in_run(unit_hours.select("case_id", "resource", "t", "variability", "energy_budget"),
                    study_cases)
    rows = hours.join(hydro.select("unit_key", "case_id", "resource", "capacity_mw"),
                      ["case_id", "resource"])
    v, b = F.col("variability"), F.col("energy_budget")
    out = ["unit_key", "case_id", "resource", "t", "capacity_mw"]
    if "elementwise" in modes:
        rows = rows.withColumn("elementwise", F.when(v.isNotNull() & b.isNotNull(), F.least(v, b)))
        out.append("elementwise")
    if "lexicographic" in modes:
        deciding = v.isNull() | b.isNull() | (v != b)
        choice = (rows.filter(deciding)
                  .groupBy("unit_key")
                  .agg(F.min_by(v.isNotNull() & b.isNotNull() & (b < v), "t").alias("take_budget")))
        rows = (rows.join(choice, "unit_key", "left")
                .withColumn("lexicographic",
                            F.when(F.coalesce("take_budget", F.lit(False)), b).otherwise(v)))
        out.append("lexicographic")
    return rows.select(*out)


def hydro_availability(hydro: DataFrame, unit_hours: DataFrame, study_cases: DataFrame,
                       mode: str | None = None) -> DataFrame:
    """Hydro availability in one mode, or in both when ``mode`` is None."""
    modes = [mode] if mode else list(HYDRO_MODES)
    for m in modes:
        if m not in HYDRO_MODES:
            raise ValueError(f"hydro mode must be one of {HYDRO_MODES}, not {m!r}")
    wide = hydro_factors(hydro, unit_hours, study_cases, modes)
    long = wide.unpivot(["unit_key", "case_id", "resource", "t", "capacity_mw"],
                        modes, "mode", "factor")
    return long.select("unit_key", "case_id", "resource", "mode", "t", "factor",
                       (F.col("factor") * F.col("capacity_mw")).alias("available_mw"))


def hydro_mode_comparison(hydro: DataFrame, unit_hours: DataFrame,
                          study_cases: DataFrame) -> DataFrame:
    """Energy of each hydro unit in the two modes, and whether they differ."""
    wide = hydro_factors(hydro, unit_hours, study_cases)
    cap = F.col("capacity_mw")
    return (wide.groupBy("unit_key", "case_id", "resource")
            .agg(F.coalesce(F.sum(F.col("elementwise") * cap), F.lit(0.0)).alias("elementwise_mwh"),
                 F.coalesce(F.sum(F.col("lexicographic") * cap), F.lit(0.0))
                 .alias("lexicographic_mwh"),
                 F.max(~F.col("elementwise").eqNullSafe(F.col("lexicographic"))).alias("differ")))


def zonal_load(zones: DataFrame, zone_demand: DataFrame, study_cases: DataFrame) -> DataFrame:
    """Hourly demand of each zone, bound to the load ``Load_z<zone>``."""
    names = zones.select("case_id", F.col("zone_no").alias("zone"),
                         F.concat(F.lit(DEMAND_PREFIX), F.col("zone_no").cast("string"))
                         .alias("series"))
    demand = _in_run(zone_demand, study_cases)
    return (demand.join(names, ["case_id", "series"])
            .select("case_id", "zone", "t",
                    F.concat(F.lit(LOAD_PREFIX), F.col("zone").cast("string")).alias("load_name"),
                    F.col("demand_mw").cast("double").alias("demand_mw")))


def regulation_requirement(study_cases: DataFrame, zone_demand: DataFrame) -> DataFrame:
    """Hourly regulation requirement: listed zones' demand times the fraction.

    A zone listed twice counts twice, so each listed series carries its
    multiplicity into the join instead of being deduplicated.
    """
    listed = (study_cases
              .select("case_id", F.explode("reserve_zones").alias("zone"))
              .filter(F.col("zone").isNotNull())
              .groupBy("case_id", "zone").agg(F.count("*").alias("times"))
              .select("case_id", F.concat(F.lit(DEMAND_PREFIX), F.col("zone").cast("string"))
                      .alias("series"), "times"))
    demand = (_in_run(zone_demand, study_cases)
              .join(listed, ["case_id", "series"])
              .groupBy("case_id", "t")
              .agg(F.sum(F.col("demand_mw") * F.col("times")).alias("listed_mw")))
    hours = study_cases.select(
        "case_id", "reg_req_percent_demand",
        F.explode(F.sequence(F.lit(1), F.col("hours_per_year"))).alias("t"))
    return (hours.join(demand, ["case_id", "t"], "left")
            .select("case_id", "t",
                    (F.col("reg_req_percent_demand") * F.coalesce("listed_mw", F.lit(0.0)))
                    .alias("requirement_mw")))


def net_load_by_hour(load: DataFrame, available: DataFrame, units: DataFrame) -> DataFrame:
    """Demand less renewable and customer-solar availability per zone-hour,
    ranked into a load-duration curve.

    ``available``: availability_mw rows; ``units``: unit_key and zone of the
    VRE and must-run units. The duration window holds one zone's run hours.
    """
    supply = (available.join(units.select("unit_key", "zone"), "unit_key")
              .groupBy("case_id", "zone", "t")
              .agg(F.sum(F.coalesce("available_mw", F.lit(0.0))).alias("supply_mw")))
    net = (load.join(supply, ["case_id", "zone", "t"], "left")
           .select("case_id", "zone", "t", "demand_mw",
                   (F.col("demand_mw") - F.coalesce("supply_mw", F.lit(0.0))).alias("net_load_mw")))
    w = Window.partitionBy("case_id", "zone").orderBy(F.col("net_load_mw").desc(), F.col("t").asc())
    return net.withColumn("duration_rank", F.row_number().over(w))


def net_load_quantiles(net_load: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of hourly net load per case and zone."""
    q = F.percentile_approx("net_load_mw", [0.5, 0.9, 0.99], accuracy)
    return (net_load.groupBy("case_id", "zone")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("case_id", "zone", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql_with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())


def availability_sql(vre_sql: str, must_run_sql: str) -> str:
    return f"""
{_sql_with(units=f"SELECT unit_key, case_id, resource, capacity_mw FROM ({vre_sql}) "
                 f"UNION ALL SELECT unit_key, case_id, resource, capacity_mw FROM ({must_run_sql})")}
SELECT u.unit_key, u.case_id, u.resource, h.t, h.variability AS factor,
       h.variability * u.capacity_mw AS available_mw
FROM units u
JOIN unit_hours h ON h.case_id = u.case_id AND h.resource = u.resource
JOIN study_cases s ON s.case_id = u.case_id
WHERE h.t BETWEEN 1 AND s.hours_per_year
"""


def hydro_factors_sql(hydro_sql: str) -> str:
    return f"""
{_sql_with(hydro=hydro_sql)},
rows AS (
  SELECT u.unit_key, u.case_id, u.resource, u.capacity_mw, h.t, h.variability AS v,
         h.energy_budget AS b
  FROM hydro u
  JOIN unit_hours h ON h.case_id = u.case_id AND h.resource = u.resource
  JOIN study_cases s ON s.case_id = u.case_id
  WHERE h.t BETWEEN 1 AND s.hours_per_year),
first_diff AS (
  SELECT unit_key, arg_min(v IS NOT NULL AND b IS NOT NULL AND b < v, t) AS take_budget
  FROM rows WHERE v IS NULL OR b IS NULL OR v <> b GROUP BY unit_key)
SELECT r.unit_key, r.case_id, r.resource, r.t, r.capacity_mw,
       CASE WHEN r.v IS NOT NULL AND r.b IS NOT NULL THEN least(r.v, r.b) END AS elementwise,
       CASE WHEN coalesce(f.take_budget, false) THEN r.b ELSE r.v END AS lexicographic
FROM rows r LEFT JOIN first_diff f USING (unit_key)
"""


def hydro_availability_sql(hydro_sql: str) -> str:
    return f"""
{_sql_with(w=hydro_factors_sql(hydro_sql))}
SELECT unit_key, case_id, resource, 'elementwise' AS mode, t, elementwise AS factor,
       elementwise * capacity_mw AS available_mw FROM w
UNION ALL
SELECT unit_key, case_id, resource, 'lexicographic', t, lexicographic,
       lexicographic * capacity_mw FROM w
"""


def hydro_mode_comparison_sql(hydro_sql: str) -> str:
    return f"""
{_sql_with(w=hydro_factors_sql(hydro_sql))}
SELECT unit_key, case_id, resource,
       coalesce(sum(elementwise * capacity_mw), 0.0) AS elementwise_mwh,
       coalesce(sum(lexicographic * capacity_mw), 0.0) AS lexicographic_mwh,
       bool_or(elementwise IS DISTINCT FROM lexicographic) AS differ
FROM w GROUP BY ALL
"""


def zonal_load_sql(zones_sql: str) -> str:
    return f"""
{_sql_with(zones=zones_sql)}
SELECT z.case_id, z.zone_no AS zone, d.t, 'Load_z' || CAST(z.zone_no AS VARCHAR) AS load_name,
       CAST(d.demand_mw AS DOUBLE) AS demand_mw
FROM zones z
JOIN zone_demand d ON d.case_id = z.case_id AND d.series = 'Demand_MW_z' || CAST(z.zone_no AS VARCHAR)
JOIN study_cases s ON s.case_id = z.case_id
WHERE d.t BETWEEN 1 AND s.hours_per_year
"""


REGULATION_REQUIREMENT_SQL = """
WITH hours AS (
  SELECT case_id, reg_req_percent_demand AS f, unnest(range(1, hours_per_year + 1)) AS t,
         hours_per_year
  FROM study_cases),
listed AS (SELECT case_id, unnest(reserve_zones) AS zone FROM study_cases),
dem AS (
  SELECT l.case_id, d.t, sum(d.demand_mw) AS mw
  FROM listed l
  JOIN zone_demand d ON d.case_id = l.case_id AND d.series = 'Demand_MW_z' || CAST(l.zone AS VARCHAR)
  GROUP BY ALL)
SELECT h.case_id, CAST(h.t AS INTEGER) AS t, h.f * coalesce(d.mw, 0.0) AS requirement_mw
FROM hours h LEFT JOIN dem d ON d.case_id = h.case_id AND d.t = h.t
"""


def net_load_by_hour_sql(load_sql: str, availability: str, units_sql: str) -> str:
    return f"""
{_sql_with(load=load_sql, avail=availability, units=units_sql)},
supply AS (
  SELECT a.case_id, u.zone, a.t, sum(coalesce(a.available_mw, 0.0)) AS mw
  FROM avail a JOIN units u USING (unit_key) GROUP BY ALL),
net AS (
  SELECT l.case_id, l.zone, l.t, l.demand_mw, l.demand_mw - coalesce(s.mw, 0.0) AS net_load_mw
  FROM load l LEFT JOIN supply s ON s.case_id = l.case_id AND s.zone = l.zone AND s.t = l.t)
SELECT *, CAST(row_number() OVER (PARTITION BY case_id, zone ORDER BY net_load_mw DESC, t)
               AS INTEGER) AS duration_rank
FROM net
"""


def _reference_sql():
    from gridcase.operators.resources import (HYDRO_UNITS_SQL, MUST_RUN_UNITS_SQL,
                                              VRE_UNITS_SQL, _ZONES_SQL)
    units = (f"SELECT unit_key, zone FROM ({VRE_UNITS_SQL}) "
             f"UNION ALL SELECT unit_key, zone FROM ({MUST_RUN_UNITS_SQL})")
    availability = availability_sql(VRE_UNITS_SQL, MUST_RUN_UNITS_SQL)
    load = zonal_load_sql(_ZONES_SQL)
    net = net_load_by_hour_sql(load, availability, units)
    return (availability, hydro_availability_sql(HYDRO_UNITS_SQL),
            hydro_mode_comparison_sql(HYDRO_UNITS_SQL), load, net)


(AVAILABILITY_MW_SQL, HYDRO_AVAILABILITY_SQL, HYDRO_MODE_COMPARISON_SQL, ZONAL_LOAD_SQL,
 NET_LOAD_BY_HOUR_SQL) = _reference_sql()
