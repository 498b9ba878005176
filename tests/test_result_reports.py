import pytest

from gridcase.operators import results as R
from gridcase.plans import reports as P

from .compare import check_against_sql
from .conftest import sf_dir, data_dir

CASES = [
    (P.unserved_energy_by_year, R.UNSERVED_ENERGY_BY_YEAR_SQL, ["case_id", "year"]),
    (P.unserved_energy_by_hour, R.UNSERVED_ENERGY_BY_HOUR_SQL, ["case_id", "year", "ts"]),
    (P.voll_series_filter, R.VOLL_SERIES_SQL, ["case_id", "year", "series", "ts"]),
    (P.nse_by_zone_year, R.NSE_BY_ZONE_YEAR_SQL, ["case_id", "year", "zone"]),
    (P.loss_of_load_hours, R.LOSS_OF_LOAD_HOURS_SQL, ["case_id", "year"]),
    (P.shortfall_events, R.SHORTFALL_EVENTS_SQL, ["case_id", "year", "start_ts"]),
    (P.peak_unserved_hour, R.PEAK_UNSERVED_HOUR_SQL, ["case_id", "year"]),
    (P.worst_weather_years, R.WORST_WEATHER_YEARS_SQL, ["case_id", "rank"]),
    (P.expected_unserved_energy, R.EXPECTED_UNSERVED_ENERGY_SQL, ["case_id"]),
    (P.nse_vs_base_case, R.NSE_VS_BASE_CASE_SQL, ["case_id", "year"]),
    (P.energy_by_file_year, R.ENERGY_BY_FILE_YEAR_SQL, ["case_id", "year", "file_name"]),
    (P.curtailment_rate, R.CURTAILMENT_RATE_SQL, ["case_id", "year"]),
    (P.result_redeliveries, R.RESULT_REDELIVERIES_SQL, ["case_id", "year", "file_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_small(spark, duck_small, job, sql, key):
    check_against_sql(job(spark, sf_dir("sf0.01")), duck_small, sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd(spark, duck_odd, job, sql, key):
    import os
    check_against_sql(job(spark, os.path.join(data_dir(), "odd")), duck_odd, sql, key)


def test_quantiles_within_one_percent(spark):
    import math
    hourly = P.unserved_energy_by_hour(spark, sf_dir("sf0.01")).toPandas()
    q = P.nse_hour_quantiles(spark, sf_dir("sf0.01")).toPandas().set_index("case_id")
    for case_id, grp in hourly.groupby("case_id"):
        values = sorted(grp["nse_mw"])
        n = len(values)
        row = q.loc[case_id]
        assert row["n"] == n
        assert row["max_mw"] == max(values)
        for col, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            target = math.ceil(p * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (case_id, col)


def test_current_cell_rule_on_made_up_rows(spark):
    # Made-up result rows: an exact repeat, a later redelivery with a new value,
    # two differing values in one delivery, a NaN and a null.
    import datetime as dt
    from pyspark.sql import Row
    t0 = dt.datetime(1998, 1, 1, 0)
    early, late = dt.datetime(2026, 3, 1, 0), dt.datetime(2026, 3, 5, 0)
    rows = [
        Row(case_id=7, result_folder="results1998", file_name="activepower_thermalstandard",
            ts=t0, series="VoLL_1", mw=5.0, loaded_at=early),
        Row(case_id=7, result_folder="results1998", file_name="activepower_thermalstandard",
            ts=t0, series="VoLL_1", mw=5.0, loaded_at=early),
        Row(case_id=7, result_folder="results1998", file_name="activepower_thermalstandard",
            ts=t0, series="VoLL_1", mw=2.0, loaded_at=late),
        Row(case_id=7, result_folder="results1998", file_name="activepower_thermalstandard",
            ts=t0, series="VoLL_1", mw=3.0, loaded_at=late),
        Row(case_id=7, result_folder="results_1998", file_name="activepower_thermalstandard",
            ts=t0, series="VoLL_2", mw=float("nan"), loaded_at=early),
        Row(case_id=7, result_folder="year=1999", file_name="activepower_thermalstandard",
            ts=t0, series="gas", mw=None, loaded_at=early),
        Row(case_id=7, result_folder="results", file_name="activepower_thermalstandard",
            ts=t0, series="VoLL_1", mw=9.0, loaded_at=early),
    ]
    schema = ("case_id bigint, result_folder string, file_name string, ts timestamp_ntz, "
              "series string, mw double, loaded_at timestamp")
    df = spark.createDataFrame(rows, schema)
    got = {(r.case_id, r.year): r.nse_mwh for r in R.unserved_energy_by_year(df).collect()}
    assert got == {(7, 1998): 3.0, (7, 1999): 0.0}


def test_shortfall_events_on_made_up_hours(spark):
    """Two spells with a gap of one hour, one across a month's end; each sum law holds."""
    import datetime as dt
    hour = lambda d, h: dt.datetime(1998, 1, d, h)
    rows = [(1, 1998, hour(31, 22), 2.0), (1, 1998, hour(31, 23), 5.0), (1, 1998, dt.datetime(1998, 2, 1), 5.0),
            (1, 1998, dt.datetime(1998, 2, 1, 2), 1.0), (2, 1998, hour(31, 23), 3.0), (1, 1999, dt.datetime(1999, 1, 1), 4.0)]
    hours = spark.createDataFrame(rows, "case_id long, year int, ts timestamp_ntz, nse_mw double")
    assert sorted(map(tuple, R.shortfall_events(hours).collect())) == [
        (1, 1998, hour(31, 22), 3, 12.0, 5.0, hour(31, 23)), (1, 1998, dt.datetime(1998, 2, 1, 2), 1, 1.0, 1.0, dt.datetime(1998, 2, 1, 2)),
        (1, 1999, dt.datetime(1999, 1, 1), 1, 4.0, 4.0, dt.datetime(1999, 1, 1)), (2, 1998, hour(31, 23), 1, 3.0, 3.0, hour(31, 23))]


def test_shortfall_events_add_up_to_the_yearly_reports(spark):
    events = P.shortfall_events(spark, sf_dir("sf0.01")).toPandas().groupby(["case_id", "year"])[["n_hours", "nse_mwh"]].sum()
    hours = P.loss_of_load_hours(spark, sf_dir("sf0.01")).toPandas().set_index(["case_id", "year"])
    energy = P.unserved_energy_by_year(spark, sf_dir("sf0.01")).toPandas().set_index(["case_id", "year"])
    both = hours[["lolh"]].join(energy).join(events.add_prefix("event_")).fillna(0)
    assert (both["lolh"] == both["event_n_hours"]).all()
    assert ((both["nse_mwh"] - both["event_nse_mwh"]).abs() < 1e-6 * (1 + both["nse_mwh"])).all()


def test_tasks_that_find_current_cells_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(R, "ROWS_PER_TASK", 100)
    rows = spark.range(5000).selectExpr("id as case_id")
    assert R.spread(rows, ["case_id"]).rdd.getNumPartitions() == 51


def test_tasks_that_find_current_cells_stay_few_enough_to_write_straight_to_files(spark, monkeypatch):
    monkeypatch.setattr(R, "ROWS_PER_TASK", 1)
    rows = spark.range(5000).selectExpr("id as case_id")
    assert R.spread(rows, ["case_id"]).rdd.getNumPartitions() == 200


def test_current_cells_are_sorted_and_not_held_in_hash_tables(spark):
    """Made-up deliveries: the latest one counts, of equal ones the largest value, even if the latest is missing."""
    import datetime as dt
    first, later, ts = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(1998, 1, 1)
    rows = [(1, "results1998", "flows", ts, series, mw, at) for series, mw, at in
            [("1", 9.0, first), ("1", 2.0, later), ("1", 3.0, later), ("1", 3.0, later), ("2", 5.0, first), ("2", None, later), ("3", 4.0, None)]]
    cells = R.current_cells(spark.createDataFrame(rows, "case_id long, result_folder string, file_name string, ts timestamp_ntz, series string, mw double, loaded_at timestamp"))
    assert {r.series: r.mw for r in cells.collect()} == {"1": 3.0, "2": None, "3": None}
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan
