"""Calendars, weather-year cuts and forecast windows.

Time is kept as the integer input hour ``t`` (1-based) and stamped with
clock time only for output, so no step depends on time-zone handling or
on Spark's epoch-aligned ``window()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcase.functions.columns import (
    RECORD_FIRST_YEAR,
    RECORD_LAST_YEAR,
    SHORT_LEAP_YEARS,
    hour_stamp,
    hours_in_record_year,
)


def case_years(study_cases: DataFrame) -> DataFrame:
    """(case_id, year, hours_per_year) for each distinct weather year of a case."""
    return (study_cases
            .select("case_id", "hours_per_year",
                    F.explode(F.array_distinct("weather_years")).alias("year"))
            .filter(F.col("year").isNotNull()))


def _year_hours(study_cases: DataFrame) -> DataFrame:
    years = case_years(study_cases).filter(F.col("hours_per_year") >= 1)
    return years.select("case_id", "year", "hours_per_year",
                        F.explode(F.sequence(F.lit(1), F.col("hours_per_year"))).alias("t"))


def hourly_calendar(study_cases: DataFrame) -> DataFrame:
    """Each case's run hours of every weather year with their clock time."""
    return _year_hours(study_cases).select(
        "case_id", "year", "t", hour_stamp("year", "t").alias("ts"),
        F.col("t").alias("hour_of_year"))


def weather_year_ranges(study_cases: DataFrame) -> DataFrame:
    """Row range of each weather year in the continuous multi-year record."""
    years = case_years(study_cases).filter(
        F.col("year").between(RECORD_FIRST_YEAR, RECORD_LAST_YEAR))
    earlier = F.filter(F.sequence(F.lit(RECORD_FIRST_YEAR), F.col("year")),
                       lambda y: y < F.col("year"))
    before = F.aggregate(earlier, F.lit(0).cast("bigint"),
                         lambda acc, y: acc + hours_in_record_year(y).cast("bigint"))
    return years.select(
        "case_id", "year", (before + 1).alias("start_t"),
        (before + hours_in_record_year("year")).alias("end_t"),
        hours_in_record_year("year").cast("int").alias("n_hours"))


def record_year_starts() -> list[tuple[int, int, int]]:
    """(year, first row, rows) of every year of the continuous record."""
    out, start = [], 1
    for year in range(RECORD_FIRST_YEAR, RECORD_LAST_YEAR + 1):
        hours = 8784 if year % 4 == 0 and year not in SHORT_LEAP_YEARS else 8760
        out.append((year, start, hours))
        start += hours
    return out


def series_slice(study_cases: DataFrame, unit_hours: DataFrame,
                 continuous: bool = False) -> DataFrame:
    """Run window of each hourly series for every weather year, stamped with time.

    Fixed-range mode (the default): every weather year uses input rows
    t = 1..hours_per_year. Continuous mode: the series holds the weather years
    of the record end to end, and year y takes its own rows of the record
    (``weather_year_ranges``) up to hours_per_year of them. Each row finds its
    year from the record's 23 year starts held as a literal array, so no
    range join is needed.
    """
    cases = study_cases.select("case_id", "hours_per_year",
                               F.array_distinct("weather_years").alias("years"))
    rows = unit_hours.join(cases, "case_id")
    if not continuous:
        return (rows.filter((F.col("t") >= 1) & (F.col("t") <= F.col("hours_per_year")))
                .select("case_id", "resource", "t", "variability", "energy_budget",
                        F.explode("years").alias("year"))
                .filter(F.col("year").isNotNull())
                .select("case_id", "resource", "year", "t", hour_stamp("year", "t").alias("ts"),
                        "variability", "energy_budget"))
    starts = F.array(*[F.lit(start) for _, start, _ in record_year_starts()])
    index = F.size(F.filter(starts, lambda s: s <= F.col("t")))
    year = (F.lit(RECORD_FIRST_YEAR) + index - 1).cast("int")
    hour = (F.col("t") - F.element_at(starts, F.greatest(index, F.lit(1))) + 1).cast("int")
    return (rows.withColumn("year", year).withColumn("hour", hour)
            .filter((index >= 1) & (F.col("year") <= RECORD_LAST_YEAR)
                    & F.array_contains("years", F.col("year"))
                    & (F.col("hour") <= F.col("hours_per_year")))
            .select("case_id", "resource", "year", F.col("hour").alias("t"),
                    hour_stamp("year", "hour").alias("ts"), "variability", "energy_budget"))


def horizon_windows(study_cases: DataFrame, horizon: int | None = None) -> DataFrame:
    """Tumbling forecast windows of ``horizon`` hours from 1 January 00:00.

    Without ``horizon`` each case uses its own hours_per_year: one window a year.
    """
    cal = _year_hours(study_cases)
    h = F.lit(horizon) if horizon else F.col("hours_per_year")
    window_id = F.floor((F.col("t") - 1) / h).cast("int")
    return cal.select(
        "case_id", "year", "t", window_id.alias("window_id"),
        (F.pmod(F.col("t") - 1, h) + 1).cast("int").alias("step"),
        hour_stamp("year", window_id * h + 1).alias("window_start"))


def packed_windows(sliced: DataFrame, horizon: int, value: str = "variability") -> DataFrame:
    """Each series cut into tumbling windows of ``horizon`` hours from the first
    hour of the year, packed as one array per window in hour order.

    ``sliced``: rows of ``series_slice``. A window holds at most ``horizon``
    values, so the packed arrays stay bounded whatever the data size.
    Output: case_id, resource, year, window_id, window_start, values.
    """
    window_id = F.floor((F.col("t") - 1) / horizon).cast("int")
    return (sliced.withColumn("window_id", window_id)
            .groupBy("case_id", "resource", "year", "window_id")
            .agg(F.array_sort(F.collect_list(F.struct("t", F.col(value).alias("v")))).alias("p"))
            .select("case_id", "resource", "year", "window_id",
                    hour_stamp("year", F.col("window_id") * horizon + 1).alias("window_start"),
                    F.transform("p", lambda x: x["v"]).alias("values")))


def case_scalars(study_cases: DataFrame) -> DataFrame:
    """Single-valued settings of each case."""
    return study_cases.select(
        "case_id", "voll_per_mwh", F.col("reg_req_percent_demand").alias("reg_fraction"),
        "reserve_zones", F.size("reserve_zones").cast("int").alias("n_reserve_zones"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CASE_YEARS_SQL = """
SELECT DISTINCT case_id, hours_per_year, unnest(weather_years) AS year FROM study_cases
"""

HOURLY_CALENDAR_SQL = f"""
SELECT case_id, year, t, make_timestamp(year, 1, 1, 0, 0, 0) + to_hours(t - 1) AS ts,
       t AS hour_of_year
FROM (SELECT case_id, year, unnest(range(1, hours_per_year + 1)) AS t
      FROM ({_CASE_YEARS_SQL}) WHERE year IS NOT NULL)
"""

WEATHER_YEAR_RANGES_SQL = f"""
WITH years AS (SELECT y AS year, CASE WHEN y % 4 = 0 AND y <> 2020 THEN 8784 ELSE 8760 END AS n
               FROM range(1998, 2021) r(y)),
starts AS (SELECT year, n, 1 + coalesce(sum(n) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING
                                                     AND 1 PRECEDING), 0) AS start_t FROM years)
SELECT c.case_id, c.year, CAST(s.start_t AS BIGINT) AS start_t,
       CAST(s.start_t + s.n - 1 AS BIGINT) AS end_t, CAST(s.n AS INTEGER) AS n_hours
FROM ({_CASE_YEARS_SQL}) c JOIN starts s USING (year)
"""

SERIES_SLICE_SQL = f"""
SELECT u.case_id, u.resource, c.year, u.t,
       make_timestamp(c.year, 1, 1, 0, 0, 0) + to_hours(u.t - 1) AS ts,
       u.variability, u.energy_budget
FROM unit_hours u JOIN ({_CASE_YEARS_SQL}) c USING (case_id)
WHERE c.year IS NOT NULL AND u.t BETWEEN 1 AND c.hours_per_year
"""

HORIZON_WINDOWS_SQL = f"""
SELECT c.case_id, c.year, c.t, CAST((c.t - 1) // s.hours_per_year AS INTEGER) AS window_id,
       CAST((c.t - 1) % s.hours_per_year + 1 AS INTEGER) AS step,
       make_timestamp(c.year, 1, 1, 0, 0, 0)
         + to_hours(((c.t - 1) // s.hours_per_year) * s.hours_per_year) AS window_start
FROM ({HOURLY_CALENDAR_SQL}) c JOIN study_cases s USING (case_id)
"""

CASE_SCALARS_SQL = """
SELECT case_id, voll_per_mwh, reg_req_percent_demand AS reg_fraction, reserve_zones,
       CAST(len(reserve_zones) AS INTEGER) AS n_reserve_zones
FROM study_cases
"""
