"""A two-zone, three-hour case small enough to work out by hand.

All rows here are made up for the test. Zone 1 has a gas unit (100 MW, heat
rate 8, fuel NG at 4 $/MMBtu on average), a wind unit (80 MW, free) and
customer solar (20 MW); zone 2 a hydro unit (40 MW, 3 $/MWh) and a battery
(10 MW, 40 MWh, 0.9 efficiency each way). One line joins zone 1 to zone 2.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridcase.plans import audits, dispatch, model, reports
from gridcase.sources.tables import TABLE_SCHEMAS

CASE = 7


def _rows(table, rows):
    cols = [f.split()[0] for f in TABLE_SCHEMAS[table].split(", ")]
    return [tuple(r.get(c) for c in cols) for r in rows]


def _unit(key, kind, row_no, resource, zone, **extra):
    return dict(unit_key=key, case_id=CASE, kind=kind, row_no=row_no, resource=resource, zone=zone,
                technology=kind, **extra)


TABLES = {
    "study_cases": [dict(case_id=CASE, case_name="hand", weather_years=[1998], hours_per_year=3,
                         voll_per_mwh=9000.0, reg_req_percent_demand=0.01, reserve_zones=[1, 2],
                         submitted_at=dt.datetime(2026, 1, 1))],
    "grid_zones": [dict(zone_key=1, case_id=CASE, zone_no=1, zone_name="north", network_zone="z1"),
                   dict(zone_key=2, case_id=CASE, zone_no=2, zone_name="south", network_zone="z2")],
    "grid_lines": [dict(line_key=1, case_id=CASE, line_no=1, start_zone=1, end_zone=2,
                        line_max_flow_mw=100.0, profile_forward=1.0, profile_reverse=0.5),
                   dict(line_key=2, case_id=CASE)],
    "line_expansion": [dict(case_id=CASE, row_no=1, line_no=1, new_trans_capacity_mw=20.0)],
    "flow_groups": [],
    "plant_units": [
        _unit(1, "Thermal", 1, "gas_1", 1, fuel="NG", heat_rate_mmbtu_per_mwh=8.0,
              start_cost_per_mw=50.0, ramp_up_percentage=0.6, ramp_dn_percentage=0.6,
              min_power=0.0, up_time=1.0, down_time=1.0),
        _unit(2, "Vre", 1, "wind_1", 1, var_om_cost_per_mwh=0.0),
        _unit(3, "Must_run", 1, "Customer_PV_1", 1),
        _unit(4, "Hydro", 1, "hydro_2", 2, var_om_cost_per_mwh=3.0),
        _unit(5, "Storage", 1, "batt_2", 2, eff_up=0.9, eff_down=0.9, var_om_cost_per_mwh=0.0,
              var_om_cost_per_mwh_in=0.0),
    ],
    "unit_capacity": [dict(case_id=CASE, row_no=i + 1, resource=r, end_cap_mw=c, end_energy_cap_mwh=e)
                      for i, (r, c, e) in enumerate([("gas_1", 100.0, 0.0), ("wind_1", 80.0, 0.0),
                                                     ("Customer_PV_1", 20.0, 0.0),
                                                     ("hydro_2", 40.0, 0.0), ("batt_2", 10.0, 40.0)])],
    "type_mappings": [dict(case_id=CASE, mapping="mover", row_no=i + 1, map_key=k, map_value=v)
                      for i, (k, v) in enumerate([("gas_1", "CT"), ("wind_1", "WT"),
                                                  ("hydro_2", "HY"), ("batt_2", "BA")])]
    + [dict(case_id=CASE, mapping="fuel", row_no=1, map_key="NG", map_value="NATURAL_GAS"),
       dict(case_id=CASE, mapping="storage", row_no=1, map_key="batt_2", map_value="LIB")],
    "fuel_prices": [dict(case_id=CASE, fuel="NG", row_no=i, price=p)
                    for i, p in enumerate([0.05, 2.0, 4.0, 6.0])],
    "unit_hours": [dict(case_id=CASE, resource=r, t=t + 1, variability=v, energy_budget=b)
                   for r, vs, bs in [("wind_1", [1.0, 0.25, 0.0], [None] * 3),
                                     ("Customer_PV_1", [0.0, 0.5, 0.0], [None] * 3),
                                     ("hydro_2", [0.25, 1.0, 0.5], [0.5, 0.5, 0.5])]
                   for t, (v, b) in enumerate(zip(vs, bs))],
    "zone_demand": [dict(case_id=CASE, t=t + 1, series=s, demand_mw=d)
                    for s, ds in [("Demand_MW_z1", [60.0, 100.0, 130.0]),
                                  ("Demand_MW_z2", [10.0, 30.0, 25.0])]
                    for t, d in enumerate(ds)],
    "dispatch_results": [],
}


@pytest.fixture(scope="module")
def study(spark):
    root = tempfile.mkdtemp(prefix="hand-case-", dir="/tmp")
    for name, rows in TABLES.items():
        spark.createDataFrame(_rows(name, rows), TABLE_SCHEMAS[name]).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def _add_results(spark, root, rows):
    schema = TABLE_SCHEMAS["dispatch_results"]
    loaded = dt.datetime(2026, 2, 1)
    data = [(CASE, "results1998", f, dt.datetime(1998, 1, 1) + dt.timedelta(hours=t - 1), s, mw, loaded)
            for f, s, t, mw in rows]
    out = tempfile.mkdtemp(prefix="hand-results-", dir="/tmp")
    for name in TABLES:
        if name != "dispatch_results":
            os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    spark.createDataFrame(data, schema).write.parquet(os.path.join(out, "dispatch_results.parquet"))
    return out


def test_case_passes_validation(spark, study):
    assert model.case_validation(spark, study).count() == 0


def test_thermal_record(spark, study):
    gas = model.thermal_units(spark, study).first()
    assert gas.fuel_price == pytest.approx(4.0)
    assert gas.marginal_cost == pytest.approx(32.0)
    assert gas.start_cost == pytest.approx(5000.0)
    assert gas.ramp_up == pytest.approx(0.01)


def test_line_limits(spark, study):
    line = model.line_limits(spark, study).first()
    assert (line.rating_mw, line.rating_pu, line.fwd_limit_mw, line.rev_limit_mw) == \
        pytest.approx((120.0, 1.2, 120.0, 60.0))


def test_hydro_modes(spark, study):
    rows = model.hydro_availability(spark, study).orderBy("mode", "t").collect()
    by_mode = {}
    for r in rows:
        by_mode.setdefault(r.mode, []).append(r.available_mw)
    assert by_mode == {"elementwise": [10.0, 20.0, 20.0], "lexicographic": [10.0, 40.0, 20.0]}


def test_regulation_requirement(spark, study):
    rows = model.regulation_requirement(spark, study).orderBy("t").collect()
    assert [r.requirement_mw for r in rows] == pytest.approx([0.7, 1.3, 1.55])


def test_merit_order_dispatch(spark, study):
    rows = dispatch.merit_order_dispatch(spark, study).collect()
    got = {}
    for r in rows:
        got.setdefault(r.series, [0.0] * 3)[r.t - 1] = r.mw
    assert got["wind_1"] == pytest.approx([60.0, 20.0, 0.0])
    assert got["gas_1"] == pytest.approx([0.0, 70.0, 100.0])
    assert got["hydro_2"] == pytest.approx([10.0, 20.0, 20.0])
    assert got["VoLL_1"] == pytest.approx([0.0, 0.0, 30.0])
    assert got["VoLL_2"] == pytest.approx([0.0, 10.0, 5.0])
    assert got["surplus_1"] == pytest.approx([0.0, 0.0, 0.0])


def test_costs_energy_and_storage_from_results(spark, study):
    served = [("activepower_thermalstandard", "gas_1", t, mw) for t, mw in [(1, 0.0), (2, 70.0), (3, 100.0)]]
    served += [("activepower_thermalstandard", "hydro_2", t, mw) for t, mw in [(1, 10.0), (2, 20.0), (3, 20.0)]]
    served += [("activepower_thermalstandard", "VoLL_1", t, mw) for t, mw in [(1, 0.0), (2, 0.0), (3, 30.0)]]
    served += [("activepower_thermalstandard", "VoLL_2", t, mw) for t, mw in [(1, 0.0), (2, 10.0), (3, 5.0)]]
    served += [("df_ren_dis", "wind_1", t, mw) for t, mw in [(1, 60.0), (2, 20.0), (3, 0.0)]]
    served += [("charge_energyreservoirstorage", "batt_2", t, mw) for t, mw in [(1, 10.0), (2, 0.0), (3, 0.0)]]
    served += [("discharge_energyreservoirstorage", "batt_2", t, mw) for t, mw in [(1, 0.0), (2, 4.5), (3, 0.0)]]
    root = _add_results(spark, study, served)
    nse = reports.unserved_energy_by_year(spark, root).first()
    assert nse.nse_mwh == pytest.approx(45.0)
    cost = audits.production_cost(spark, root).agg(F.sum("cost_usd")).first()[0]
    assert cost == pytest.approx(410590.0)
    soc = audits.storage_state_of_charge(spark, root).orderBy("ts").collect()
    assert [r.soc_mwh for r in soc] == pytest.approx([9.0, 4.0, 4.0])
    curtailed = audits.curtailment(spark, root).orderBy("ts").collect()
    assert [r.curtailed_mw for r in curtailed] == pytest.approx([20.0, 0.0, 0.0])
