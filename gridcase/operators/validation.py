"""Rule checks over every case's inputs.

Each rule is a filter or an anti join that yields (case_id, rule, item) rows;
all rules are combined with one union and one distinct, so a case reports
every problem at once rather than stopping at the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcase.functions.columns import hour_bits, hour_block
from gridcase.operators.resources import CUSTOMER_PV_MARK, mapping_lookup
from gridcase.operators.profiles import DEMAND_PREFIX

SERIES_KINDS = ("Vre", "Hydro", "Must_run")


def _rule(df: DataFrame, rule: str, item) -> DataFrame:
    item = F.col(item) if isinstance(item, str) else item
    return df.select("case_id", F.lit(rule).alias("rule"), item.cast("string").alias("item"))


def case_validation(study_cases: DataFrame, grid_zones: DataFrame, zones: DataFrame,
                    lines: DataFrame, line_expansion: DataFrame, flow_groups: DataFrame,
                    plant_units: DataFrame, unit_capacity: DataFrame,
                    type_mappings: DataFrame, fuel_prices: DataFrame,
                    unit_hours: DataFrame, zone_demand: DataFrame) -> DataFrame:
    """Every rule violation of every case: (case_id, rule, item)."""
    units = plant_units.select("case_id", "kind", "resource", "zone", "fuel",
                               "pwfu_heat_rate_mmbtu_per_mwh_2")
    thermal = units.filter(F.col("kind") == "Thermal")
    maps = mapping_lookup(type_mappings)
    zone_ids = zones.select("case_id", F.col("zone_no").alias("zone"))
    checks = []

    checks.append(_rule(thermal.filter(F.col("pwfu_heat_rate_mmbtu_per_mwh_2").isNotNull()),
                        "segment2", "resource"))
    checks.append(_rule(units.filter((F.col("kind") == "Must_run")
                                     & ~F.col("resource").contains(CUSTOMER_PV_MARK)),
                        "must_run_not_pv", "resource"))
    checks.append(_rule(units.join(unit_capacity.select("case_id", "resource"),
                                   ["case_id", "resource"], "left_anti"),
                        "no_capacity", "resource"))

    expanded = line_expansion.select("case_id").distinct()
    missing_expansion = (lines.select("case_id", "line_no")
                         .join(expanded, "case_id", "left_semi")
                         .join(line_expansion.select("case_id", "line_no"),
                               ["case_id", "line_no"], "left_anti"))
    checks.append(_rule(missing_expansion, "no_expansion", "line_no"))

    movers = maps.filter(F.col("mapping") == "mover").select(
        "case_id", F.col("map_key").alias("resource"))
    checks.append(_rule(units.filter(F.col("kind") != "Must_run")
                        .join(movers, ["case_id", "resource"], "left_anti"),
                        "no_mover", "resource"))

    fuels = thermal.filter(F.col("fuel").isNotNull()).select("case_id", "fuel").distinct()
    fuel_types = maps.filter(F.col("mapping") == "fuel").select(
        "case_id", F.col("map_key").alias("fuel"))
    checks.append(_rule(fuels.join(fuel_types, ["case_id", "fuel"], "left_anti"),
                        "no_fuel_type", "fuel"))
    checks.append(_rule(fuels.join(fuel_prices.select("case_id", "fuel"),
                                   ["case_id", "fuel"], "left_anti"),
                        "no_fuel_price", "fuel"))

    checks.append(_rule(units.join(zone_ids, ["case_id", "zone"], "left_anti"),
                        "bad_zone", "resource"))
    for end in ("start_zone", "end_zone"):
        ends = lines.select("case_id", "line_no", F.col(end).alias("zone"))
        checks.append(_rule(ends.join(zone_ids, ["case_id", "zone"], "left_anti"),
                            "bad_zone", "line_no"))

    line_ids = lines.select("case_id", F.col("line_no").alias("line_number"))
    checks.append(_rule(flow_groups.join(line_ids, ["case_id", "line_number"], "left_anti"),
                        "bad_line", "line_number"))
    checks.append(_rule(flow_groups.filter(~F.col("direction").isin("forward", "reverse")),
                        "bad_direction", "row_no"))

    last_filled = (grid_zones.filter(F.col("network_zone").isNotNull())
                   .groupBy("case_id").agg(F.max("zone_key").alias("last_filled")))
    gaps = (grid_zones.filter(F.col("network_zone").isNull())
            .join(last_filled, "case_id")
            .filter(F.col("zone_key") < F.col("last_filled")))
    checks.append(_rule(gaps, "interior_gap", "zone_no"))

    series_units = units.filter(F.col("kind").isin(*SERIES_KINDS)).select("case_id", "resource")
    run = study_cases.select("case_id", "hours_per_year")
    covered = (unit_hours.join(run, "case_id")
               .filter((F.col("t") >= 1) & (F.col("t") <= F.col("hours_per_year")))
               .groupBy("case_id", "resource", "hours_per_year", hour_block(F.col("t")).alias("block"))
               .agg(hour_bits(F.col("t")).alias("hours"))
               .groupBy("case_id", "resource", "hours_per_year")
               .agg(F.sum(F.bit_count("hours")).alias("n_hours"))
               .filter(F.col("n_hours") >= F.col("hours_per_year"))
               .select("case_id", "resource"))
    short = (series_units.join(run, "case_id", "left_semi")
             .join(covered, ["case_id", "resource"], "left_anti"))
    checks.append(_rule(short, "short_series", "resource"))

    n_zones = zones.groupBy("case_id").agg(F.count("*").alias("n_zones"))
    series = zone_demand.select("case_id", "series").distinct()
    number = F.regexp_extract("series", r"^" + DEMAND_PREFIX + r"(\d+)$", 1)
    extra = (series.join(n_zones, "case_id", "left")
             .filter((number == "") | (number.cast("bigint") > F.coalesce("n_zones", F.lit(0)))))
    checks.append(_rule(extra, "extra_demand", "series"))

    return (reduce(DataFrame.unionByName, checks)
            .filter(F.col("item").isNotNull())
            .distinct())


def _reference_sql():
    from gridcase.operators.network import LINE_LIMITS_SQL
    from gridcase.operators.resources import MAPPING_LOOKUP_SQL, _ZONES_SQL
    return f"""
WITH zones AS ({_ZONES_SQL}), lines AS ({LINE_LIMITS_SQL}), maps AS ({MAPPING_LOOKUP_SQL}),
units AS (SELECT * FROM plant_units),
v AS (
  SELECT case_id, 'segment2' AS rule, resource AS item FROM units
  WHERE kind = 'Thermal' AND pwfu_heat_rate_mmbtu_per_mwh_2 IS NOT NULL
  UNION ALL
  SELECT case_id, 'must_run_not_pv', resource FROM units
  WHERE kind = 'Must_run' AND NOT contains(resource, 'Customer_PV')
  UNION ALL
  SELECT case_id, 'no_capacity', resource FROM units u
  WHERE NOT EXISTS (SELECT 1 FROM unit_capacity c WHERE c.case_id = u.case_id AND c.resource = u.resource)
  UNION ALL
  SELECT case_id, 'no_expansion', CAST(line_no AS VARCHAR) FROM lines l
  WHERE case_id IN (SELECT case_id FROM line_expansion)
    AND NOT EXISTS (SELECT 1 FROM line_expansion e WHERE e.case_id = l.case_id AND e.line_no = l.line_no)
  UNION ALL
  SELECT case_id, 'no_mover', resource FROM units u
  WHERE kind <> 'Must_run' AND NOT EXISTS (
    SELECT 1 FROM maps m WHERE m.case_id = u.case_id AND m.mapping = 'mover' AND m.map_key = u.resource)
  UNION ALL
  SELECT case_id, 'no_fuel_type', fuel FROM units u
  WHERE kind = 'Thermal' AND NOT EXISTS (
    SELECT 1 FROM maps m WHERE m.case_id = u.case_id AND m.mapping = 'fuel' AND m.map_key = u.fuel)
  UNION ALL
  SELECT case_id, 'no_fuel_price', fuel FROM units u
  WHERE kind = 'Thermal' AND NOT EXISTS (
    SELECT 1 FROM fuel_prices p WHERE p.case_id = u.case_id AND p.fuel = u.fuel)
  UNION ALL
  SELECT case_id, 'bad_zone', resource FROM units u
  WHERE NOT EXISTS (SELECT 1 FROM zones z WHERE z.case_id = u.case_id AND z.zone_no = u.zone)
  UNION ALL
  SELECT case_id, 'bad_zone', CAST(line_no AS VARCHAR) FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM zones z WHERE z.case_id = l.case_id AND z.zone_no = l.start_zone)
     OR NOT EXISTS (SELECT 1 FROM zones z WHERE z.case_id = l.case_id AND z.zone_no = l.end_zone)
  UNION ALL
  SELECT case_id, 'bad_line', CAST(line_number AS VARCHAR) FROM flow_groups g
  WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.case_id = g.case_id AND l.line_no = g.line_number)
  UNION ALL
  SELECT case_id, 'bad_direction', CAST(row_no AS VARCHAR) FROM flow_groups
  WHERE direction NOT IN ('forward', 'reverse')
  UNION ALL
  SELECT g.case_id, 'interior_gap', CAST(g.zone_no AS VARCHAR) FROM grid_zones g
  WHERE g.network_zone IS NULL AND g.zone_key < (
    SELECT max(zone_key) FROM grid_zones f WHERE f.case_id = g.case_id AND f.network_zone IS NOT NULL)
  UNION ALL
  SELECT u.case_id, 'short_series', u.resource FROM units u JOIN study_cases s USING (case_id)
  WHERE u.kind IN ('Vre', 'Hydro', 'Must_run') AND (
    SELECT count(DISTINCT t) FROM unit_hours h
    WHERE h.case_id = u.case_id AND h.resource = u.resource AND h.t BETWEEN 1 AND s.hours_per_year)
    < s.hours_per_year
  UNION ALL
  SELECT d.case_id, 'extra_demand', d.series
  FROM (SELECT DISTINCT case_id, series FROM zone_demand) d
  WHERE coalesce(TRY_CAST(NULLIF(regexp_extract(d.series, '^Demand_MW_z(\\d+)$', 1), '') AS BIGINT),
                 9223372036854775807)
        > coalesce((SELECT count(*) FROM zones z WHERE z.case_id = d.case_id), 0))
SELECT DISTINCT case_id, rule, item FROM v WHERE item IS NOT NULL
"""


CASE_VALIDATION_SQL = _reference_sql()
