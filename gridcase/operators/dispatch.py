"""Merit-order dispatch per zone and hour, and what follows from it.

For every zone-hour, demand net of customer solar is met from the cheapest
available units up; whatever is left is unserved (lost load), and customer
solar above demand is surplus. Zones and hours are independent: no trade,
storage, minimum output, ramps or reserves.

Plan shape, chosen for many cases and a very large base case:

* Inputs use the fixed-range convention (every weather year runs input hours
  1..hours_per_year), so the dispatch of a zone-hour is the same in every
  weather year. It is computed once per input hour and stamped with each
  year's clock time at the end, by a narrow ``explode``.
* Hourly rows of thermal units and zone-hours are generated with
  ``explode(sequence(1, hours))`` after a lookup join to the case, never by
  joining units to hours on the case key, so a case with many units does not
  land in one task.
* The stack, the net demand of each zone-hour and its total availability meet
  in one window partitioned by (case, zone, hour) — one shuffle, each window
  partition bounded by the number of units in one zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcase.functions.columns import hour_stamp

def run_hours(df: DataFrame, study_cases: DataFrame) -> DataFrame:
    """Each row of ``df`` once per input hour 1..hours_per_year of its case."""
    return (df.join(study_cases.select("case_id", "hours_per_year"), "case_id")
            .withColumn("t", F.explode(F.sequence(F.lit(1), F.col("hours_per_year"))))
            .drop("hours_per_year"))


def _stack_rows(df: DataFrame, variable: str, avail: str, cost: str) -> DataFrame:
    return (df.filter(F.col(avail).isNotNull() & F.col(cost).isNotNull())
            .select("case_id", "zone", "t", F.lit(variable).alias("variable"),
                    F.col("resource").alias("series"), "unit_key",
                    F.col(cost).alias("cost"), F.col(avail).alias("avail"),
                    F.lit(None).cast("double").alias("net")))


def dispatch_problem(study_cases: DataFrame, zones: DataFrame, thermal: DataFrame,
                     hydro_hourly: DataFrame, vre_hourly: DataFrame,
                     load: DataFrame, must_run_hourly: DataFrame) -> DataFrame:
    """Stack rows of every unit and one net-demand row per zone and input hour.

    ``study_cases`` must hold only the cases to dispatch. Hourly inputs:
    ``hydro_hourly`` and ``vre_hourly`` have (case_id, zone, t, resource,
    unit_key, cost, available_mw); ``must_run_hourly`` (case_id, zone, t,
    available_mw); ``load`` (case_id, zone, t, demand_mw).
    Output: case_id, zone, t, variable ('thermal', 'hydro', 'vre' or 'net'),
    series, unit_key, cost, avail, net.
    """
    cases = study_cases.select("case_id", "hours_per_year")
    zone_hours = run_hours(zones.select("case_id", F.col("zone_no").alias("zone")), cases)
    solar = (must_run_hourly.groupBy("case_id", "zone", "t")
             .agg(F.sum(F.coalesce("available_mw", F.lit(0.0))).alias("solar_mw")))
    net = (zone_hours
           .join(load.select("case_id", "zone", "t", "demand_mw"), ["case_id", "zone", "t"], "left")
           .join(solar, ["case_id", "zone", "t"], "left")
           .select("case_id", "zone", "t", F.lit("net").alias("variable"),
                   F.lit(None).cast("string").alias("series"),
                   F.lit(None).cast("bigint").alias("unit_key"),
                   F.lit(None).cast("double").alias("cost"), F.lit(0.0).alias("avail"),
                   (F.coalesce("demand_mw", F.lit(0.0)) - F.coalesce("solar_mw", F.lit(0.0)))
                   .alias("net")))
    # Zones of the dispatched cases; a small dimension, broadcast by the planner.
    zone_keys = (zones.join(cases, "case_id", "left_semi")
                 .select("case_id", F.col("zone_no").alias("zone")))
    thermal_hours = run_hours(
        thermal.select("case_id", "zone", "resource", "unit_key", "capacity_mw", "marginal_cost")
        .join(zone_keys, ["case_id", "zone"], "left_semi"), cases)
    return (_stack_rows(thermal_hours, "thermal", "capacity_mw", "marginal_cost")
            .unionByName(_stack_rows(hydro_hourly.join(zone_keys, ["case_id", "zone"], "left_semi"),
                                     "hydro", "available_mw", "cost"))
            .unionByName(_stack_rows(vre_hourly.join(zone_keys, ["case_id", "zone"], "left_semi"),
                                     "vre", "available_mw", "cost"))
            .unionByName(net))


def merit_order_hours(study_cases: DataFrame, zones: DataFrame, thermal: DataFrame,
                      hydro_hourly: DataFrame, vre_hourly: DataFrame,
                      load: DataFrame, must_run_hourly: DataFrame) -> DataFrame:
    """Merit-order dispatch per case, zone and input hour, before year stamping.

    Inputs as for ``dispatch_problem``.
    Output: case_id, zone, t, variable, series, cost, mw.
    """
    stack = dispatch_problem(study_cases, zones, thermal, hydro_hourly, vre_hourly, load,
                             must_run_hourly)
    zone_hour = Window.partitionBy("case_id", "zone", "t")
    order = zone_hour.orderBy(F.col("cost").asc_nulls_first(), F.col("series").asc_nulls_first(),
                              F.col("unit_key").asc_nulls_first())
    placed = (stack
              .withColumn("zone_net", F.max("net").over(zone_hour))
              .withColumn("before", F.coalesce(
                  F.sum("avail").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("total", F.sum("avail").over(zone_hour)))
    units = (placed.filter(F.col("variable") != "net")
             .select("case_id", "zone", "t", "variable", "series", "cost",
                     F.least(F.col("avail"),
                             F.greatest(F.lit(0.0), F.col("zone_net") - F.col("before")))
                     .alias("mw")))
    zone_str = F.col("zone").cast("string")
    backstops = (placed.filter(F.col("variable") == "net")
                 .select("case_id", "zone", "t", F.explode(F.array(
                     F.struct(F.lit("voll").alias("variable"),
                              F.concat(F.lit("VoLL_"), zone_str).alias("series"),
                              F.lit(None).cast("double").alias("cost"),
                              F.greatest(F.lit(0.0), F.col("net") - F.col("total")).alias("mw")),
                     F.struct(F.lit("surplus").alias("variable"),
                              F.concat(F.lit("surplus_"), zone_str).alias("series"),
                              F.lit(None).cast("double").alias("cost"),
                              F.greatest(F.lit(0.0), -F.col("net")).alias("mw")))).alias("r"))
                 .select("case_id", "zone", "t", "r.*"))
    return units.unionByName(backstops)


def stamp_years(hourly: DataFrame, study_cases: DataFrame) -> DataFrame:
    """Repeat rows keyed by input hour for every weather year of their case."""
    years = study_cases.select("case_id", F.array_distinct("weather_years").alias("years"))
    return (hourly.join(years, "case_id")
            .withColumn("year", F.explode("years"))
            .filter(F.col("year").isNotNull())
            .drop("years")
            .withColumn("ts", hour_stamp("year", "t")))


def merit_order_dispatch(hourly: DataFrame, study_cases: DataFrame) -> DataFrame:
    """Dispatch rows per case, weather year, zone and hour."""
    return (stamp_years(hourly, study_cases)
            .select("case_id", "year", "zone", "t", "ts", "variable", "series", "mw"))


def zone_marginal_cost(hourly: DataFrame, study_cases: DataFrame) -> DataFrame:
    """Price of the marginal unit per zone-hour: lost load if any, else the
    dearest unit running; null when nothing runs."""
    per_hour = (hourly.groupBy("case_id", "zone", "t")
                .agg(F.max(F.when((F.col("variable") == "voll") & (F.col("mw") > 0), True))
                     .alias("short"),
                     F.max(F.when(F.col("variable").isin("thermal", "hydro", "vre")
                                  & (F.col("mw") > 0), F.col("cost"))).alias("unit_price")))
    priced = (per_hour.join(study_cases.select("case_id", "voll_per_mwh"), "case_id")
              .withColumn("price", F.when(F.coalesce("short", F.lit(False)), F.col("voll_per_mwh"))
                          .otherwise(F.col("unit_price"))))
    return (stamp_years(priced.select("case_id", "zone", "t", "price"), study_cases)
            .select("case_id", "year", "zone", "t", "price"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _reference_sql() -> tuple[str, str]:
    from gridcase.operators import profiles as PR
    from gridcase.operators import resources as RS
    from gridcase.operators.validation import CASE_VALIDATION_SQL

    rows = f"""
built AS (SELECT * FROM study_cases
          WHERE case_id NOT IN (SELECT case_id FROM ({CASE_VALIDATION_SQL}))),
zones AS ({RS._ZONES_SQL}), th AS ({RS.THERMAL_UNITS_SQL}), hy AS ({PR.HYDRO_AVAILABILITY_SQL}),
hyu AS ({RS.HYDRO_UNITS_SQL}), av AS ({PR.AVAILABILITY_MW_SQL}), vre AS ({RS.VRE_UNITS_SQL}),
mr AS ({RS.MUST_RUN_UNITS_SQL}), load AS ({PR.ZONAL_LOAD_SQL}),
zh AS (SELECT z.case_id, z.zone_no AS zone, unnest(range(1, s.hours_per_year + 1)) AS t
       FROM zones z JOIN built s USING (case_id)),
solar AS (SELECT m.case_id, m.zone, a.t, sum(coalesce(a.available_mw, 0.0)) AS mw
          FROM av a JOIN mr m USING (unit_key) GROUP BY ALL),
net AS (SELECT zh.case_id, zh.zone, zh.t,
               coalesce(l.demand_mw, 0.0) - coalesce(so.mw, 0.0) AS net
        FROM zh LEFT JOIN load l ON l.case_id = zh.case_id AND l.zone = zh.zone AND l.t = zh.t
        LEFT JOIN solar so ON so.case_id = zh.case_id AND so.zone = zh.zone AND so.t = zh.t),
stack AS (
  SELECT th.case_id, th.zone, zh.t, 'thermal' AS variable, th.resource AS series, th.unit_key,
         th.marginal_cost AS cost, th.capacity_mw AS avail
  FROM th JOIN zh ON zh.case_id = th.case_id AND zh.zone = th.zone
  WHERE th.capacity_mw IS NOT NULL AND th.marginal_cost IS NOT NULL
  UNION ALL
  SELECT u.case_id, u.zone, h.t, 'hydro', u.resource, u.unit_key, u.marginal_cost, h.available_mw
  FROM hy h JOIN hyu u USING (unit_key)
  JOIN zh ON zh.case_id = u.case_id AND zh.zone = u.zone AND zh.t = h.t
  WHERE h.mode = 'elementwise' AND h.available_mw IS NOT NULL AND u.marginal_cost IS NOT NULL
  UNION ALL
  SELECT v.case_id, v.zone, a.t, 'vre', v.resource, v.unit_key, v.marginal_cost, a.available_mw
  FROM av a JOIN vre v USING (unit_key)
  JOIN zh ON zh.case_id = v.case_id AND zh.zone = v.zone AND zh.t = a.t
  WHERE a.available_mw IS NOT NULL AND v.marginal_cost IS NOT NULL),
placed AS (
  SELECT s.*, n.net,
         coalesce(sum(s.avail) OVER (PARTITION BY s.case_id, s.zone, s.t
                                     ORDER BY s.cost, s.series, s.unit_key
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS before
  FROM stack s JOIN net n USING (case_id, zone, t)),
tot AS (SELECT case_id, zone, t, sum(avail) AS total FROM stack GROUP BY ALL),
rows AS (
  SELECT case_id, zone, t, variable, series, cost, least(avail, greatest(0.0, net - before)) AS mw
  FROM placed
  UNION ALL
  SELECT n.case_id, n.zone, n.t, 'voll', 'VoLL_' || CAST(n.zone AS VARCHAR), NULL,
         greatest(0.0, n.net - coalesce(tot.total, 0.0))
  FROM net n LEFT JOIN tot USING (case_id, zone, t)
  UNION ALL
  SELECT case_id, zone, t, 'surplus', 'surplus_' || CAST(zone AS VARCHAR), NULL, greatest(0.0, -net)
  FROM net),
years AS (SELECT DISTINCT case_id, unnest(weather_years) AS year FROM built)"""
    dispatch = f"""
WITH {rows}
SELECT r.case_id, y.year, r.zone, CAST(r.t AS INTEGER) AS t,
       make_timestamp(y.year, 1, 1, 0, 0, 0) + to_hours(r.t - 1) AS ts, r.variable, r.series, r.mw
FROM rows r JOIN years y USING (case_id) WHERE y.year IS NOT NULL
"""
    price = f"""
WITH {rows},
p AS (
  SELECT r.case_id, r.zone, r.t, b.voll_per_mwh,
         bool_or(r.variable = 'voll' AND r.mw > 0) AS short,
         max(r.cost) FILTER (WHERE r.variable IN ('thermal', 'hydro', 'vre') AND r.mw > 0) AS unit_price
  FROM rows r JOIN built b USING (case_id) GROUP BY ALL)
SELECT p.case_id, y.year, p.zone, CAST(p.t AS INTEGER) AS t,
       CASE WHEN p.short THEN p.voll_per_mwh ELSE p.unit_price END AS price
FROM p JOIN years y USING (case_id) WHERE y.year IS NOT NULL
"""
    return dispatch, price


MERIT_ORDER_DISPATCH_SQL, ZONE_MARGINAL_COST_SQL = _reference_sql()
