import os

import pytest

from gridcase.operators import network as N
from gridcase.operators import profiles as PR
from gridcase.operators import resources as RS
from gridcase.operators import timeseries as TS
from gridcase.operators import validation as V
from gridcase.plans import model as M

from .compare import check_against_sql
from .conftest import data_dir, sf_dir

CASES = [
    (M.zone_table, N.ZONE_TABLE_SQL, ["case_id", "zone_no"]),
    (M.non_missing_rows, N.NON_MISSING_ROWS_SQL, ["case_id", "part"]),
    (M.line_limits, N.LINE_LIMITS_SQL, ["case_id", "line_no"]),
    (M.interface_limits, N.INTERFACE_LIMITS_SQL, ["case_id", "group_name"]),
    (M.interface_members, N.INTERFACE_MEMBERS_SQL, ["case_id", "group_name", "line_no"]),
    (M.zone_islands, N.ZONE_ISLANDS_SQL, ["case_id", "zone_no"]),
    (M.capacity_lookup, RS.CAPACITY_LOOKUP_SQL, ["unit_key"]),
    (M.mapping_lookup, RS.MAPPING_LOOKUP_SQL, ["case_id", "mapping", "map_key"]),
    (M.fuel_price_average, RS.FUEL_PRICE_AVERAGE_SQL, ["case_id", "fuel"]),
    (M.heat_rate_curve, RS.HEAT_RATE_CURVE_SQL, ["unit_key"]),
    (M.thermal_units, RS.THERMAL_UNITS_SQL, ["unit_key"]),
    (M.vre_units, RS.VRE_UNITS_SQL, ["unit_key"]),
    (M.must_run_units, RS.MUST_RUN_UNITS_SQL, ["unit_key"]),
    (M.hydro_units, RS.HYDRO_UNITS_SQL, ["unit_key"]),
    (M.storage_units, RS.STORAGE_UNITS_SQL, ["unit_key"]),
    (M.voll_units, RS.VOLL_UNITS_SQL, ["case_id", "zone"]),
    (M.reserve_eligibility, RS.RESERVE_ELIGIBILITY_SQL, ["unit_key", "product"]),
    (M.resource_catalog, RS.RESOURCE_CATALOG_SQL, ["case_id", "kind", "resource"]),
    (M.capacity_by_zone_kind, RS.CAPACITY_BY_ZONE_KIND_SQL, ["case_id", "zone", "kind"]),
    (M.case_validation, V.CASE_VALIDATION_SQL, ["case_id", "rule", "item"]),
    (M.hourly_calendar, TS.HOURLY_CALENDAR_SQL, ["case_id", "year", "t"]),
    (M.weather_year_ranges, TS.WEATHER_YEAR_RANGES_SQL, ["case_id", "year"]),
    (M.series_slice, TS.SERIES_SLICE_SQL, ["case_id", "resource", "year", "t"]),
    (M.horizon_windows, TS.HORIZON_WINDOWS_SQL, ["case_id", "year", "t"]),
    (M.case_scalars, TS.CASE_SCALARS_SQL, ["case_id"]),
    (M.availability_mw, PR.AVAILABILITY_MW_SQL, ["unit_key", "t"]),
    (M.hydro_availability, PR.HYDRO_AVAILABILITY_SQL, ["unit_key", "mode", "t"]),
    (M.hydro_mode_comparison, PR.HYDRO_MODE_COMPARISON_SQL, ["unit_key"]),
    (M.zonal_load, PR.ZONAL_LOAD_SQL, ["case_id", "zone", "t"]),
    (M.regulation_requirement, PR.REGULATION_REQUIREMENT_SQL, ["case_id", "t"]),
    (M.net_load_by_hour, PR.NET_LOAD_BY_HOUR_SQL, ["case_id", "zone", "t"]),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,key", CASES, ids=IDS)
def test_model_matches_sql_on_small(spark, duck_small, job, sql, key):
    check_against_sql(job(spark, sf_dir("sf0.01")), duck_small, sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=IDS)
def test_model_matches_sql_on_odd(spark, duck_odd, job, sql, key):
    check_against_sql(job(spark, os.path.join(data_dir(), "odd")), duck_odd, sql, key)


def test_net_load_quantiles_within_one_percent(spark):
    import math
    net = M.net_load_by_hour(spark, sf_dir("sf0.01")).toPandas()
    q = M.net_load_quantiles(spark, sf_dir("sf0.01")).toPandas().set_index(["case_id", "zone"])
    assert len(q) == net.groupby(["case_id", "zone"]).ngroups
    for key, grp in net.groupby(["case_id", "zone"]):
        values = sorted(grp["net_load_mw"])
        n = len(values)
        row = q.loc[key]
        assert row["n"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target, slack = math.ceil(p * n), max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (key, col)


def test_horizon_windows_with_a_day_horizon(spark):
    import datetime as dt
    from gridcase.sources.tables import read_table
    cases = read_table(spark, sf_dir("sf0.01"), "study_cases")
    rows = TS.horizon_windows(cases, 24).toPandas()
    hours = {r.case_id: r.hours_per_year for r in cases.collect()}
    assert len(rows) == sum(hours[c] * len(set(y)) for c, y in
                            ((r.case_id, r.weather_years) for r in cases.collect()))
    for r in rows.sample(200, random_state=1).itertuples():
        assert r.window_id == (r.t - 1) // 24
        assert r.step == (r.t - 1) % 24 + 1
        assert r.window_start == dt.datetime(r.year, 1, 1) + dt.timedelta(hours=24 * r.window_id)


def test_continuous_record_slices_each_year_by_the_leap_rule(spark):
    from gridcase.operators.timeseries import record_year_starts
    starts = {y: (s, n) for y, s, n in record_year_starts()}
    assert starts[2000][1] == 8784 and starts[2020][1] == 8760 and starts[1999][1] == 8760
    assert sum(n for _, n in starts.values()) == 201600
    # Made-up series: one resource, rows 1..30 around the 1998/1999 boundary and rows
    # at the start of 2000.
    b1999, b2000 = starts[1999][0], starts[2000][0]
    ts = list(range(1, 4)) + list(range(b1999 - 2, b1999 + 3)) + list(range(b2000, b2000 + 2))
    hours = spark.createDataFrame([(3, "r", t, float(t), None) for t in ts],
                                  "case_id bigint, resource string, t int, variability double, "
                                  "energy_budget double")
    cases = spark.createDataFrame([(3, "c", [1998, 1999, 2000], 2, 1.0, 0.1, [1], None)],
                                  "case_id bigint, case_name string, weather_years array<int>, "
                                  "hours_per_year int, voll_per_mwh double, "
                                  "reg_req_percent_demand double, reserve_zones array<int>, "
                                  "submitted_at timestamp")
    got = sorted((r.year, r.t, r.variability) for r in
                 TS.series_slice(cases, hours, continuous=True).collect())
    assert got == [(1998, 1, 1.0), (1998, 2, 2.0), (1999, 1, float(b1999)),
                   (1999, 2, float(b1999 + 1)), (2000, 1, float(b2000)), (2000, 2, float(b2000 + 1))]


def test_packed_windows_hold_each_window_in_hour_order(spark):
    from gridcase.sources.tables import read_table
    root = sf_dir("sf0.01")
    sliced = TS.series_slice(read_table(spark, root, "study_cases"),
                             read_table(spark, root, "unit_hours"))
    packed = TS.packed_windows(sliced, 24).toPandas()
    flat = sliced.toPandas()
    assert packed["values"].map(len).sum() == len(flat)
    assert packed["values"].map(len).max() <= 24
    row = packed.sample(1, random_state=3).iloc[0]
    expected = (flat[(flat.case_id == row.case_id) & (flat.resource == row.resource)
                     & (flat.year == row.year) & ((flat.t - 1) // 24 == row.window_id)]
                .sort_values("t")["variability"].tolist())
    assert [None if v != v else v for v in row["values"]] == \
        [None if v != v else v for v in expected]
