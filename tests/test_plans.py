"""Plan checks: batch jobs stay in the JVM and every window is partitioned."""

import re

import pytest

from gridcase.plans import audits, dispatch, model, reports

from .conftest import sf_dir

JOBS = [getattr(mod, name) for mod, names in [
    (reports, ["unserved_energy_by_year", "unserved_energy_by_hour", "worst_weather_years",
               "energy_by_file_year", "result_redeliveries", "nse_hour_quantiles"]),
    (model, ["line_limits", "case_validation", "resource_catalog", "hydro_availability",
             "net_load_by_hour", "regulation_requirement", "series_slice"]),
    (audits, ["zone_balance", "regulation_headroom", "storage_state_of_charge", "ramp_check",
              "production_cost", "interface_flow_check"]),
    (dispatch, ["merit_order_dispatch", "zone_marginal_cost"]),
] for name in names]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_udf_and_no_global_window(spark, job):
    plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert all(partition.strip() for partition in windows), windows
