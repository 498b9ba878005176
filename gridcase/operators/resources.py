"""Resource records of each case: thermal, renewable, customer solar, hydro,
storage and lost-load backstops, with their capacities, costs and codes.

Lookups follow the input files' rules: a capacity row is the *first* row of
a resource name, a mapping value the *last* row of its key. Both are one
grouped aggregate (``min_by`` / ``max_by`` on the row number) followed by an
equi-join; the planner broadcasts the lookup side when its measured size
allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Customer solar marker in must-run resource names.
CUSTOMER_PV_MARK = "Customer_PV"
# Attributes given to every lost-load backstop unit.
VOLL_CAPACITY_MW = 1_000_000.0
VOLL_RAMP = 1000.0
VOLL_PRIME_MOVER = "CC"
HYDRO_PRIME_MOVER = "CC"
MUST_RUN_PRIME_MOVER = "PVe"
MINUTES_PER_HOUR = 60.0

RESERVE_KINDS = ("Thermal", "Vre", "Hydro", "Storage")


def _positive(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.col(c) > 0)


def first_capacity(unit_capacity: DataFrame) -> DataFrame:
    return (unit_capacity.groupBy("case_id", "resource")
            .agg(F.min_by("end_cap_mw", "row_no").alias("end_cap_mw"),
                 F.min_by("end_energy_cap_mwh", "row_no").alias("end_energy_cap_mwh")))


def capacity_lookup(plant_units: DataFrame, unit_capacity: DataFrame) -> DataFrame:
    """Built MW and MWh of every unit from the first capacity row of its name."""
    return (plant_units.select("unit_key", "case_id", "resource")
            .join(first_capacity(unit_capacity), ["case_id", "resource"], "left")
            .select("unit_key", "case_id", "resource", "end_cap_mw", "end_energy_cap_mwh"))


def _units_with_capacity(plant_units: DataFrame, unit_capacity: DataFrame, kind: str) -> DataFrame:
    units = plant_units.filter(F.col("kind") == kind)
    return units.join(first_capacity(unit_capacity), ["case_id", "resource"], "left")


def mapping_lookup(type_mappings: DataFrame) -> DataFrame:
    """One value per key of each mapping file; the last row wins."""
    return (type_mappings.groupBy("case_id", "mapping", "map_key")
            .agg(F.max_by("map_value", "row_no").alias("map_value")))


def _mapping(mappings: DataFrame, name: str, key: str, value: str) -> DataFrame:
    return (mappings.filter(F.col("mapping") == name)
            .select("case_id", F.col("map_key").alias(key), F.col("map_value").alias(value)))


def fuel_price_average(fuel_prices: DataFrame) -> DataFrame:
    """Mean price of each fuel over every row but the first; null if any is missing."""
    priced = F.col("row_no") >= 1
    valid = priced & F.col("price").isNotNull() & ~F.isnan(F.col("price"))
    return (fuel_prices.groupBy("case_id", "fuel")
            .agg(F.count(F.when(priced, True)).alias("n"),
                 F.count(F.when(valid, True)).alias("n_valid"),
                 F.sum(F.when(valid, F.col("price"))).alias("total"))
            .select("case_id", "fuel",
                    F.when((F.col("n") > 0) & (F.col("n_valid") == F.col("n")),
                           F.col("total") / F.col("n")).alias("price")))


def _thermal_curves(plant_units: DataFrame) -> DataFrame:
    """Thermal rows of cases without a second fuel segment, with their curve."""
    thermal = plant_units.filter(F.col("kind") == "Thermal")
    forms = (thermal.groupBy("case_id")
             .agg(F.count("pwfu_heat_rate_mmbtu_per_mwh_2").alias("n_seg2"),
                  F.count("heat_rate_mmbtu_per_mwh").alias("n_plain")))
    plain = F.col("n_plain") > 0
    return (thermal.join(forms.filter(F.col("n_seg2") == 0), "case_id")
            .withColumn("heat_rate", F.when(plain, F.col("heat_rate_mmbtu_per_mwh"))
                        .otherwise(F.col("pwfu_heat_rate_mmbtu_per_mwh_1")))
            .withColumn("no_load_fuel", F.when(plain, F.lit(0.0))
                        .otherwise(F.col("pwfu_fuel_usage_zero_load_mmbtu_per_h"))))


def heat_rate_curve(plant_units: DataFrame) -> DataFrame:
    """Linear fuel curve of each thermal unit.

    The curve form is chosen per case: a plain heat rate if any thermal row
    of the case has one, else the first piecewise segment and the zero-load
    fuel use. A case with a second segment gets no curve.
    """
    return _thermal_curves(plant_units).select("unit_key", "case_id", "resource", "heat_rate",
                                               "no_load_fuel")


def thermal_costs(plant_units: DataFrame, unit_capacity: DataFrame,
                  fuel_prices: DataFrame) -> DataFrame:
    """Thermal units with capacity, fuel curve, fuel price and marginal cost:
    what dispatch and costing need, without the type-code lookups."""
    prices = fuel_price_average(fuel_prices).withColumnRenamed("price", "fuel_price")
    return (_thermal_curves(plant_units)
            .join(first_capacity(unit_capacity), ["case_id", "resource"], "left")
            .join(prices, ["case_id", "fuel"], "left")
            .withColumn("capacity_mw", F.col("end_cap_mw"))
            .withColumn("marginal_cost", F.col("heat_rate") * F.col("fuel_price")))


def thermal_units(plant_units: DataFrame, unit_capacity: DataFrame,
                  type_mappings: DataFrame, fuel_prices: DataFrame) -> DataFrame:
    """Thermal generator records with fuel curve, fuel price and marginal cost."""
    maps = mapping_lookup(type_mappings)
    out = (thermal_costs(plant_units, unit_capacity, fuel_prices)
           .join(_mapping(maps, "mover", "resource", "prime_mover"), ["case_id", "resource"], "left")
           .join(_mapping(maps, "fuel", "fuel", "fuel_type"), ["case_id", "fuel"], "left"))
    return out.select(
        "unit_key", "case_id", "resource", "zone", "capacity_mw",
        F.col("min_power").alias("min_pu"),
        F.lit(1.0).alias("max_pu"),
        (F.col("ramp_up_percentage") / MINUTES_PER_HOUR).alias("ramp_up"),
        (F.col("ramp_dn_percentage") / MINUTES_PER_HOUR).alias("ramp_dn"),
        (F.col("start_cost_per_mw") * F.col("end_cap_mw")).alias("start_cost"),
        "up_time", "down_time", "heat_rate", "no_load_fuel", "fuel_price", "marginal_cost",
        "prime_mover", "fuel_type")


def profile_units(plant_units: DataFrame, unit_capacity: DataFrame) -> DataFrame:
    """Renewable and customer-solar units, whose output follows an hourly
    profile: unit_key, case_id, resource, zone, kind ('vre' or 'must_run'),
    capacity_mw and marginal_cost."""
    vre = F.col("kind") == "Vre"
    pv = (F.col("kind") == "Must_run") & F.col("resource").contains(CUSTOMER_PV_MARK)
    return (plant_units.filter(vre | pv)
            .join(first_capacity(unit_capacity), ["case_id", "resource"], "left")
            .select("unit_key", "case_id", "resource", "zone",
                    F.when(vre, F.lit("vre")).otherwise(F.lit("must_run")).alias("kind"),
                    F.col("end_cap_mw").alias("capacity_mw"),
                    F.when(vre, F.col("var_om_cost_per_mwh")).otherwise(F.lit(0.0))
                    .alias("marginal_cost")))


def resource_costs(plant_units: DataFrame, fuel_prices: DataFrame, zones: DataFrame,
                   study_cases: DataFrame) -> DataFrame:
    """Zone and linear costs of every resource of resource_catalog except
    customer solar: case_id, kind, resource, zone, marginal_cost, charge_cost,
    no_load_cost (thermal no-load fuel cost per running hour)."""
    prices = fuel_price_average(fuel_prices).withColumnRenamed("price", "fuel_price")
    none = F.lit(None).cast("double")
    thermal = (_thermal_curves(plant_units).join(prices, ["case_id", "fuel"], "left")
               .select("case_id", F.lit("thermal").alias("kind"), "resource", "zone",
                       (F.col("heat_rate") * F.col("fuel_price")).alias("marginal_cost"),
                       none.alias("charge_cost"),
                       (F.col("no_load_fuel") * F.col("fuel_price")).alias("no_load_cost")))
    kinds = F.col("kind")
    others = (plant_units.filter(kinds.isin("Vre", "Hydro", "Storage"))
              .select("case_id", F.lower(kinds).alias("kind"), "resource", "zone",
                      F.col("var_om_cost_per_mwh").alias("marginal_cost"),
                      F.when(kinds == "Storage", F.col("var_om_cost_per_mwh_in")).alias("charge_cost"),
                      none.alias("no_load_cost")))
    voll = (voll_units(zones, study_cases)
            .select("case_id", F.lit("voll").alias("kind"), "resource", "zone", "marginal_cost",
                    none.alias("charge_cost"), none.alias("no_load_cost")))
    return thermal.unionByName(others).unionByName(voll)


def vre_units(plant_units: DataFrame, unit_capacity: DataFrame,
              type_mappings: DataFrame) -> DataFrame:
    """Curtailable renewable records costed at variable O&M."""
    units = _units_with_capacity(plant_units, unit_capacity, "Vre")
    movers = _mapping(mapping_lookup(type_mappings), "mover", "resource", "prime_mover")
    return (units.join(movers, ["case_id", "resource"], "left")
            .select("unit_key", "case_id", "resource", "zone",
                    F.col("end_cap_mw").alias("capacity_mw"),
                    F.col("var_om_cost_per_mwh").alias("marginal_cost"), "prime_mover"))


def must_run_units(plant_units: DataFrame, unit_capacity: DataFrame) -> DataFrame:
    """Fixed-output customer solar records: no cost, no reserves."""
    units = _units_with_capacity(plant_units, unit_capacity, "Must_run")
    return (units.filter(F.col("resource").contains(CUSTOMER_PV_MARK))
            .select("unit_key", "case_id", "resource", "zone",
                    F.col("end_cap_mw").alias("capacity_mw"),
                    F.lit(MUST_RUN_PRIME_MOVER).alias("prime_mover"),
                    F.lit(0.0).alias("marginal_cost"),
                    F.lit(False).alias("reg_ok"), F.lit(False).alias("rsv_ok")))


def hydro_units(plant_units: DataFrame, unit_capacity: DataFrame) -> DataFrame:
    """Hydro records, dispatched like thermal units at variable O&M cost."""
    units = _units_with_capacity(plant_units, unit_capacity, "Hydro")
    return units.select(
        "unit_key", "case_id", "resource", "zone",
        F.col("end_cap_mw").alias("capacity_mw"),
        F.col("min_power").alias("min_pu"), F.lit(1.0).alias("max_pu"),
        (F.col("ramp_up_percentage") / MINUTES_PER_HOUR).alias("ramp_up"),
        (F.col("ramp_dn_percentage") / MINUTES_PER_HOUR).alias("ramp_dn"),
        F.col("var_om_cost_per_mwh").alias("marginal_cost"),
        F.lit(HYDRO_PRIME_MOVER).alias("prime_mover"), F.lit(0.0).alias("start_cost"))


def storage_units(plant_units: DataFrame, unit_capacity: DataFrame,
                  type_mappings: DataFrame) -> DataFrame:
    """Storage records: power and energy capacity, efficiencies and costs."""
    units = _units_with_capacity(plant_units, unit_capacity, "Storage")
    maps = mapping_lookup(type_mappings)
    return (units
            .join(_mapping(maps, "storage", "resource", "storage_tech"), ["case_id", "resource"], "left")
            .join(_mapping(maps, "mover", "resource", "prime_mover"), ["case_id", "resource"], "left")
            .select("unit_key", "case_id", "resource", "zone",
                    F.col("end_cap_mw").alias("power_mw"),
                    F.col("end_energy_cap_mwh").alias("energy_mwh"),
                    F.col("eff_up").alias("eff_in"), F.col("eff_down").alias("eff_out"),
                    F.col("var_om_cost_per_mwh_in").alias("charge_cost"),
                    F.col("var_om_cost_per_mwh").alias("discharge_cost"),
                    "storage_tech", "prime_mover", F.lit(0.0).alias("initial_mwh")))


def voll_units(zones: DataFrame, study_cases: DataFrame) -> DataFrame:
    """One lost-load backstop per zone, priced at the case's value of lost load."""
    return (zones.join(study_cases.select("case_id", "voll_per_mwh"), "case_id")
            .select("case_id", F.col("zone_no").alias("zone"),
                    F.concat(F.lit("VoLL_"), F.col("zone_no").cast("string")).alias("resource"),
                    F.lit(VOLL_CAPACITY_MW).alias("capacity_mw"),
                    F.col("voll_per_mwh").alias("marginal_cost"),
                    F.lit(VOLL_RAMP).alias("ramp"),
                    F.lit(VOLL_PRIME_MOVER).alias("prime_mover")))


def reserve_eligibility(plant_units: DataFrame) -> DataFrame:
    """Units that may provide regulation (Reg_Max > 0) or reserves (Rsv_Max > 0)."""
    units = plant_units.filter(F.col("kind").isin(*RESERVE_KINDS))
    products = F.array(
        F.when(_positive("reg_max"), F.lit("regulation")),
        F.when(_positive("rsv_max"), F.lit("reserve")))
    return (units.select("unit_key", "case_id", "resource",
                         F.explode(F.array_compact(products)).alias("product")))


def resource_catalog(plant_units: DataFrame, unit_capacity: DataFrame,
                     type_mappings: DataFrame, fuel_prices: DataFrame,
                     zones: DataFrame, study_cases: DataFrame) -> DataFrame:
    """All resources of a case in one table with the columns dispatch needs."""
    flags = plant_units.select("unit_key", _positive("reg_max").alias("reg_ok"),
                               _positive("rsv_max").alias("rsv_ok"))

    def common(df, kind, capacity="capacity_mw", energy=None, cost="marginal_cost",
               charge=None):
        return df.select(
            "case_id", F.lit(kind).alias("kind"), "resource", "unit_key", "zone",
            F.col(capacity).alias("capacity_mw"),
            (F.col(energy) if energy else F.lit(None).cast("double")).alias("energy_mwh"),
            F.col(cost).alias("marginal_cost"),
            (F.col(charge) if charge else F.lit(None).cast("double")).alias("charge_cost"),
            "prime_mover")

    units = (common(thermal_units(plant_units, unit_capacity, type_mappings, fuel_prices), "thermal")
             .unionByName(common(vre_units(plant_units, unit_capacity, type_mappings), "vre"))
             .unionByName(common(must_run_units(plant_units, unit_capacity), "must_run"))
             .unionByName(common(hydro_units(plant_units, unit_capacity), "hydro"))
             .unionByName(common(storage_units(plant_units, unit_capacity, type_mappings),
                                 "storage", capacity="power_mw", energy="energy_mwh",
                                 cost="discharge_cost", charge="charge_cost")))
    units = (units.join(flags, "unit_key", "left")
             .withColumn("reg_ok", F.coalesce("reg_ok", F.lit(False)) & (F.col("kind") != "must_run"))
             .withColumn("rsv_ok", F.coalesce("rsv_ok", F.lit(False)) & (F.col("kind") != "must_run")))
    voll = voll_units(zones, study_cases).select(
        "case_id", F.lit("voll").alias("kind"), "resource",
        F.lit(None).cast("bigint").alias("unit_key"), "zone", "capacity_mw",
        F.lit(None).cast("double").alias("energy_mwh"), "marginal_cost",
        F.lit(None).cast("double").alias("charge_cost"), "prime_mover",
        F.lit(False).alias("reg_ok"), F.lit(False).alias("rsv_ok"))
    return (units.unionByName(voll)
            .select("case_id", "kind", "resource", "unit_key", "zone", "capacity_mw", "energy_mwh",
                    "marginal_cost", "charge_cost", "prime_mover", "reg_ok", "rsv_ok"))


def capacity_by_zone_kind(plant_units: DataFrame, unit_capacity: DataFrame) -> DataFrame:
    """Built power and energy capacity per case, zone and resource file."""
    return (plant_units.select("case_id", "resource", "zone", "kind")
            .join(first_capacity(unit_capacity), ["case_id", "resource"], "left")
            .groupBy("case_id", "zone", "kind")
            .agg(F.count("*").alias("n_units"),
                 F.coalesce(F.sum("end_cap_mw"), F.lit(0.0)).alias("capacity_mw"),
                 F.coalesce(F.sum("end_energy_cap_mwh"), F.lit(0.0)).alias("energy_mwh"),
                 F.count(F.when(F.col("end_cap_mw").isNull(), True)).alias("n_no_capacity")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CAPACITY_LOOKUP_SQL = """
WITH first AS (
  SELECT case_id, resource, arg_min_null(end_cap_mw, row_no) AS end_cap_mw,
         arg_min_null(end_energy_cap_mwh, row_no) AS end_energy_cap_mwh
  FROM unit_capacity GROUP BY ALL)
SELECT p.unit_key, p.case_id, p.resource, f.end_cap_mw, f.end_energy_cap_mwh
FROM plant_units p LEFT JOIN first f ON f.case_id = p.case_id AND f.resource = p.resource
"""

MAPPING_LOOKUP_SQL = """
SELECT case_id, mapping, map_key, arg_max(map_value, row_no) AS map_value
FROM type_mappings GROUP BY ALL
"""

FUEL_PRICE_AVERAGE_SQL = """
SELECT case_id, fuel,
       CASE WHEN count(*) FILTER (WHERE row_no >= 1) > 0
             AND count(*) FILTER (WHERE row_no >= 1 AND price IS NOT NULL AND NOT isnan(price))
                 = count(*) FILTER (WHERE row_no >= 1)
            THEN avg(price) FILTER (WHERE row_no >= 1) END AS price
FROM fuel_prices GROUP BY ALL
"""

HEAT_RATE_CURVE_SQL = """
WITH t AS (SELECT * FROM plant_units WHERE kind = 'Thermal'),
f AS (SELECT case_id, count(pwfu_heat_rate_mmbtu_per_mwh_2) AS n2,
             count(heat_rate_mmbtu_per_mwh) AS np FROM t GROUP BY case_id)
SELECT t.unit_key, t.case_id, t.resource,
       CASE WHEN f.np > 0 THEN t.heat_rate_mmbtu_per_mwh ELSE t.pwfu_heat_rate_mmbtu_per_mwh_1 END
         AS heat_rate,
       CASE WHEN f.np > 0 THEN 0.0 ELSE t.pwfu_fuel_usage_zero_load_mmbtu_per_h END AS no_load_fuel
FROM t JOIN f USING (case_id) WHERE f.n2 = 0
"""

_MAPS_SQL = f"WITH maps AS ({MAPPING_LOOKUP_SQL}), caps AS ({CAPACITY_LOOKUP_SQL})"

THERMAL_UNITS_SQL = f"""
{_MAPS_SQL}, curve AS ({HEAT_RATE_CURVE_SQL}), prices AS ({FUEL_PRICE_AVERAGE_SQL})
SELECT p.unit_key, p.case_id, p.resource, p.zone, c.end_cap_mw AS capacity_mw,
       p.min_power AS min_pu, 1.0 AS max_pu,
       p.ramp_up_percentage / 60 AS ramp_up, p.ramp_dn_percentage / 60 AS ramp_dn,
       p.start_cost_per_mw * c.end_cap_mw AS start_cost, p.up_time, p.down_time,
       h.heat_rate, h.no_load_fuel, fp.price AS fuel_price, h.heat_rate * fp.price AS marginal_cost,
       mv.map_value AS prime_mover, ft.map_value AS fuel_type
FROM plant_units p
JOIN curve h USING (unit_key)
LEFT JOIN caps c USING (unit_key)
LEFT JOIN prices fp ON fp.case_id = p.case_id AND fp.fuel = p.fuel
LEFT JOIN maps mv ON mv.case_id = p.case_id AND mv.mapping = 'mover' AND mv.map_key = p.resource
LEFT JOIN maps ft ON ft.case_id = p.case_id AND ft.mapping = 'fuel' AND ft.map_key = p.fuel
"""

VRE_UNITS_SQL = f"""
{_MAPS_SQL}
SELECT p.unit_key, p.case_id, p.resource, p.zone, c.end_cap_mw AS capacity_mw,
       p.var_om_cost_per_mwh AS marginal_cost, mv.map_value AS prime_mover
FROM plant_units p LEFT JOIN caps c USING (unit_key)
LEFT JOIN maps mv ON mv.case_id = p.case_id AND mv.mapping = 'mover' AND mv.map_key = p.resource
WHERE p.kind = 'Vre'
"""

MUST_RUN_UNITS_SQL = f"""
WITH caps AS ({CAPACITY_LOOKUP_SQL})
SELECT p.unit_key, p.case_id, p.resource, p.zone, c.end_cap_mw AS capacity_mw,
       'PVe' AS prime_mover, 0.0 AS marginal_cost, false AS reg_ok, false AS rsv_ok
FROM plant_units p LEFT JOIN caps c USING (unit_key)
WHERE p.kind = 'Must_run' AND contains(p.resource, 'Customer_PV')
"""

HYDRO_UNITS_SQL = f"""
WITH caps AS ({CAPACITY_LOOKUP_SQL})
SELECT p.unit_key, p.case_id, p.resource, p.zone, c.end_cap_mw AS capacity_mw,
       p.min_power AS min_pu, 1.0 AS max_pu, p.ramp_up_percentage / 60 AS ramp_up,
       p.ramp_dn_percentage / 60 AS ramp_dn, p.var_om_cost_per_mwh AS marginal_cost,
       'CC' AS prime_mover, 0.0 AS start_cost
FROM plant_units p LEFT JOIN caps c USING (unit_key)
WHERE p.kind = 'Hydro'
"""

STORAGE_UNITS_SQL = f"""
{_MAPS_SQL}
SELECT p.unit_key, p.case_id, p.resource, p.zone, c.end_cap_mw AS power_mw,
       c.end_energy_cap_mwh AS energy_mwh, p.eff_up AS eff_in, p.eff_down AS eff_out,
       p.var_om_cost_per_mwh_in AS charge_cost, p.var_om_cost_per_mwh AS discharge_cost,
       st.map_value AS storage_tech, mv.map_value AS prime_mover, 0.0 AS initial_mwh
FROM plant_units p LEFT JOIN caps c USING (unit_key)
LEFT JOIN maps st ON st.case_id = p.case_id AND st.mapping = 'storage' AND st.map_key = p.resource
LEFT JOIN maps mv ON mv.case_id = p.case_id AND mv.mapping = 'mover' AND mv.map_key = p.resource
WHERE p.kind = 'Storage'
"""

_ZONES_SQL = """
SELECT z.case_id, z.zone_no, z.zone_name
FROM grid_zones z
JOIN (SELECT case_id, count(network_zone) AS n FROM grid_zones GROUP BY case_id) c USING (case_id)
WHERE z.zone_no BETWEEN 1 AND c.n
"""

VOLL_UNITS_SQL = f"""
WITH zones AS ({_ZONES_SQL})
SELECT z.case_id, z.zone_no AS zone, 'VoLL_' || CAST(z.zone_no AS VARCHAR) AS resource,
       1000000.0 AS capacity_mw, s.voll_per_mwh AS marginal_cost, 1000.0 AS ramp,
       'CC' AS prime_mover
FROM zones z JOIN study_cases s USING (case_id)
"""

RESERVE_ELIGIBILITY_SQL = """
SELECT unit_key, case_id, resource, 'regulation' AS product FROM plant_units
WHERE kind IN ('Thermal', 'Vre', 'Hydro', 'Storage') AND reg_max > 0 AND NOT isnan(reg_max)
UNION ALL
SELECT unit_key, case_id, resource, 'reserve' FROM plant_units
WHERE kind IN ('Thermal', 'Vre', 'Hydro', 'Storage') AND rsv_max > 0 AND NOT isnan(rsv_max)
"""

RESOURCE_CATALOG_SQL = f"""
WITH elig AS ({RESERVE_ELIGIBILITY_SQL}),
units AS (
  SELECT case_id, 'thermal' AS kind, resource, unit_key, zone, capacity_mw,
         NULL::DOUBLE AS energy_mwh, marginal_cost, NULL::DOUBLE AS charge_cost, prime_mover
  FROM ({THERMAL_UNITS_SQL})
  UNION ALL
  SELECT case_id, 'vre', resource, unit_key, zone, capacity_mw, NULL, marginal_cost, NULL, prime_mover
  FROM ({VRE_UNITS_SQL})
  UNION ALL
  SELECT case_id, 'must_run', resource, unit_key, zone, capacity_mw, NULL, marginal_cost, NULL,
         prime_mover
  FROM ({MUST_RUN_UNITS_SQL})
  UNION ALL
  SELECT case_id, 'hydro', resource, unit_key, zone, capacity_mw, NULL, marginal_cost, NULL,
         prime_mover
  FROM ({HYDRO_UNITS_SQL})
  UNION ALL
  SELECT case_id, 'storage', resource, unit_key, zone, power_mw, energy_mwh, discharge_cost,
         charge_cost, prime_mover
  FROM ({STORAGE_UNITS_SQL}))
SELECT u.*,
       u.kind <> 'must_run' AND u.unit_key IN (SELECT unit_key FROM elig WHERE product = 'regulation')
         AS reg_ok,
       u.kind <> 'must_run' AND u.unit_key IN (SELECT unit_key FROM elig WHERE product = 'reserve')
         AS rsv_ok
FROM units u
UNION ALL
SELECT case_id, 'voll', resource, NULL, zone, capacity_mw, NULL, marginal_cost, NULL, prime_mover,
       false, false
FROM ({VOLL_UNITS_SQL})
"""

CAPACITY_BY_ZONE_KIND_SQL = f"""
WITH caps AS ({CAPACITY_LOOKUP_SQL})
SELECT p.case_id, p.zone, p.kind, count(*) AS n_units,
       coalesce(sum(c.end_cap_mw), 0.0) AS capacity_mw,
       coalesce(sum(c.end_energy_cap_mwh), 0.0) AS energy_mwh,
       count(*) FILTER (WHERE c.end_cap_mw IS NULL) AS n_no_capacity
FROM plant_units p LEFT JOIN caps c USING (unit_key)
GROUP BY ALL
"""
