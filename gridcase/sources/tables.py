"""Readers for a study's tables.

A study root holds one Parquet dataset per table. Readers select columns by
name, so a file with extra or reordered columns reads the same, and Catalyst
prunes the scan to the columns an operator uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridcase.sources.versions import is_versioned, read_current

# Schema of each table this library reads, by column name.
TABLE_SCHEMAS = {
    "study_cases": "case_id bigint, case_name string, weather_years array<int>, "
                   "hours_per_year int, voll_per_mwh double, reg_req_percent_demand double, "
                   "reserve_zones array<int>, submitted_at timestamp",
    "grid_zones": "zone_key bigint, case_id bigint, zone_no int, zone_name string, "
                  "network_zone string",
    "grid_lines": "line_key bigint, case_id bigint, line_no int, start_zone int, end_zone int, "
                  "line_max_flow_mw double, profile_forward double, profile_reverse double",
    "line_expansion": "case_id bigint, row_no int, line_no int, new_trans_capacity_mw double",
    "flow_groups": "case_id bigint, row_no int, group_name string, line_number int, "
                   "direction string, limit_mw double",
    "plant_units": "unit_key bigint, case_id bigint, kind string, row_no bigint, resource string, "
                   "zone int, technology string, fuel string, heat_rate_mmbtu_per_mwh double, "
                   "pwfu_heat_rate_mmbtu_per_mwh_1 double, pwfu_heat_rate_mmbtu_per_mwh_2 double, "
                   "pwfu_fuel_usage_zero_load_mmbtu_per_h double, min_power double, "
                   "ramp_up_percentage double, ramp_dn_percentage double, "
                   "start_cost_per_mw double, up_time double, down_time double, "
                   "var_om_cost_per_mwh double, var_om_cost_per_mwh_in double, eff_up double, "
                   "eff_down double, reg_max double, rsv_max double",
    "unit_capacity": "case_id bigint, row_no bigint, resource string, end_cap_mw double, "
                     "end_energy_cap_mwh double",
    "type_mappings": "case_id bigint, mapping string, row_no bigint, map_key string, "
                     "map_value string",
    "fuel_prices": "case_id bigint, fuel string, row_no int, price double",
    "unit_hours": "case_id bigint, resource string, t int, variability double, "
                  "energy_budget double",
    "zone_demand": "case_id bigint, t int, series string, demand_mw double",
    "dispatch_results": "case_id bigint, result_folder string, file_name string, "
                        "ts timestamp_ntz, series string, mw double, loaded_at timestamp",
}

# Tables of the case inputs, which an import replaces together.
CASE_TABLES = [name for name in TABLE_SCHEMAS if name != "dispatch_results"]

TABLE_COLUMNS = {name: [field.split()[0] for field in ddl.split(", ")]
                 for name, ddl in TABLE_SCHEMAS.items()}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one study table by name with its declared schema.

    Columns are matched by name; a declared schema spares the footer scan
    that schema inference would run on every read. A study of imported cases
    gives the current version of each.
    """
    if name in CASE_TABLES and is_versioned(spark, root):
        return read_current(spark, root, f"{name}.parquet", TABLE_SCHEMAS[name], "case_id bigint")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class StudyTables:
    """Lazy access to every table of a study root: ``tables.plant_units``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_COLUMNS:
            raise AttributeError(name)
        # One reader per table: the file listing and footer read happen once.
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
