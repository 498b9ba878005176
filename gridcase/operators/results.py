"""Operators over dispatch result rows.

Result rows arrive one per cell (case, result folder, file, series, hour),
possibly repeated exactly and possibly delivered again later with changed
values. Every report here starts from the *current* cells: per cell only the
rows of the latest delivery count, and among them the largest MW wins.

The current-cell rule is one shuffle on the cell key followed by one sorted
aggregate in the same stage. Every report also accepts the ingested
current-results table, which already holds one row per current cell. Reports that need only part of the results
filter file and series before that shuffle, so the filter reaches the
Parquet scan and only the rows a report uses cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcase.functions.columns import (
    RESULT_FILE_VARIABLES,
    CURTAILMENT_FILE,
    THERMAL_FILE,
    VOLL_MARK,
    VRE_FILE,
    FLOW_FILE,
    folder_year,
    hour_bits,
    hour_block,
    hour_of_year,
    is_missing,
    nan_to_null,
    zero_if_missing,
)

CELL = ["case_id", "result_folder", "file_name", "series", "ts"]
# All weather years of one result column; at most a few hundred thousand cells.
SERIES = ["case_id", "file_name", "series"]
# The same of one unit, whose charge and discharge lie in two files.
UNIT = ["case_id", "series"]
# Rows that a task takes to find current cells, while there are up to MOST_TASKS of them.
ROWS_PER_TASK = 200_000
# Spark writes a shuffle for so many tasks straight to files. For more, each task that
# reads results would first sort all its rows in memory.
MOST_TASKS = 200


def is_current_table(results: DataFrame) -> bool:
    """Whether ``results`` is the ingested current-results table (one row per
    current cell, with ``variable`` and ``year``) rather than delivered rows."""
    return "variable" in results.columns and "result_folder" not in results.columns


def file_of_variable(variable="variable"):
    """Result file name of a short variable name; inverse of ``result_variable``."""
    expr = None
    for name, short in RESULT_FILE_VARIABLES.items():
        cond = F.col(variable) == short
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def spread(rows: DataFrame, keys: list[str], counted: DataFrame | None = None) -> DataFrame:
    """``rows`` with equal ``keys`` in one task, in as many tasks as their number asks for.

    Result rows shrink to a few bytes each in a shuffle, so tasks sized by those bytes
    would hold too many rows of a large study. Counting reads only filtered columns.
    ``counted`` are rows to count instead, where they are about as many and take less work.
    """
    tasks = min((rows if counted is None else counted).count() // ROWS_PER_TASK + 1, MOST_TASKS)
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, tasks), *keys)


def _latest() -> Column:
    """Aggregate: the latest delivery of a cell with its largest MW, as the greatest pair.

    Spark finds it by sorting, which takes a third of the memory of hash tables and
    can go to disk.
    """
    return F.max(F.struct("loaded_at", "mw"))


def _with_latest(cells: DataFrame, *more: str) -> DataFrame:
    """Cells with the columns of their ``latest`` pair and their weather year, and the columns ``more``."""
    mw = F.when(F.col("latest.loaded_at").isNotNull(), F.col("latest.mw"))
    return cells.select(*CELL, "latest.loaded_at", mw.alias("mw"), folder_year("result_folder").alias("year"), *more)


def current_cells(results: DataFrame, files=None, series_filter=None, together=CELL) -> DataFrame:
    """Current value of each result cell, with its weather year.

    ``results`` is either delivered rows (dispatch_results) or the ingested
    current-results table. Delivered rows are reduced with one shuffle on the
    cell key; the ingested table already holds one row per current cell, so it
    is only projected — reports on it need no shuffle for deduplication and
    prune partitions by case and year. ``files`` and ``series_filter`` narrow
    the rows before any shuffle. ``together``, a part of the cell key, names what
    that shuffle brings into one task, for reports that go on per series.
    Output: case_id, result_folder, file_name, series, ts, year, mw, loaded_at.
    """
    if is_current_table(results):
        rows = results.select("case_id", F.lit(None).cast("string").alias("result_folder"),
                              file_of_variable().alias("file_name"), "series", "ts", "year", "mw",
                              "loaded_at")
        if files is not None:
            rows = rows.filter(F.col("file_name").isin(*files))
        if series_filter is not None:
            rows = rows.filter(series_filter)
        return rows
    rows = results
    if files is not None:
        rows = rows.filter(F.col("file_name").isin(*files))
    if series_filter is not None:
        rows = rows.filter(series_filter)
    return _with_latest(spread(rows, together).groupBy(*CELL).agg(_latest().alias("latest")))


def result_case_years(results: DataFrame) -> DataFrame:
    """(case_id, year) of every weather year with results; a partial aggregate
    of two narrow columns, never a shuffle of whole rows. The year is read from
    each distinct folder name, not from each row."""
    if is_current_table(results):
        years = results.select("case_id", "year")
    else:
        folders = results.select("case_id", "result_folder").distinct()
        years = folders.select("case_id", folder_year("result_folder").alias("year"))
    return years.filter(F.col("year").isNotNull()).distinct()


def result_columns(results: DataFrame) -> DataFrame:
    """(case_id, year, file_name, series) of every column of the delivered result files.

    Each delivered row has a current cell, so this needs none of them.
    """
    columns = results.select("case_id", "result_folder", "file_name", "series").distinct()
    return _dated(columns.withColumn("year", folder_year("result_folder"))).drop("result_folder").distinct()


def _dated(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("year").isNotNull())


def _is_voll(series="series"):
    return F.col(series).contains(VOLL_MARK)


# ---------------------------------------------------------------- unserved energy

def unserved_energy_by_year(results: DataFrame) -> DataFrame:
    """Unserved energy (MWh) per case and weather year.

    Only the lost-load series are deduplicated and shuffled; the case-years
    that have a thermal file at all come from a separate partial aggregate of
    three narrow columns, so a case-year without lost load still reports 0.
    """
    if is_current_table(results):
        cells = current_cells(results, files=[THERMAL_FILE])
        return (_dated(cells).groupBy("case_id", "year")
                .agg(F.sum(F.when(_is_voll(), zero_if_missing("mw")).otherwise(F.lit(0.0)))
                     .alias("nse_mwh")))
    thermal = results.filter(F.col("file_name") == THERMAL_FILE)
    voll = current_cells(thermal, series_filter=_is_voll())
    energy = (_dated(voll).groupBy("case_id", "year")
              .agg(F.sum(zero_if_missing("mw")).alias("nse_mwh")))
    present = (result_case_years(thermal)
               .groupBy("case_id", "year").agg(F.lit(0.0).alias("nse_mwh")))
    return (energy.unionByName(present)
            .groupBy("case_id", "year").agg(F.sum("nse_mwh").alias("nse_mwh")))


def unserved_energy_by_hour(results: DataFrame) -> DataFrame:
    """Unserved power (MW) per case, weather year and hour of the thermal file."""
    cells = _dated(current_cells(results, files=[THERMAL_FILE]))
    return (cells.groupBy("case_id", "year", "ts")
            .agg(F.sum(F.when(_is_voll(), zero_if_missing("mw")).otherwise(F.lit(0.0)))
                 .alias("nse_mw")))


def voll_series_filter(results: DataFrame, text: str = VOLL_MARK) -> DataFrame:
    """Current cells of the thermal file whose series contains ``text``."""
    cells = current_cells(results, files=[THERMAL_FILE],
                          series_filter=F.col("series").contains(text))
    return _dated(cells).select("case_id", "year", "series", "ts",
                                nan_to_null("mw").alias("mw"))


def nse_by_zone_year(results: DataFrame) -> DataFrame:
    """Unserved energy per case, weather year and zone from ``VoLL_<zone>`` series."""
    pattern = r"^VoLL_(\d+)$"
    cells = current_cells(results, files=[THERMAL_FILE],
                          series_filter=F.col("series").rlike(pattern))
    mw = zero_if_missing("mw")
    return (_dated(cells)
            .withColumn("zone", F.regexp_extract("series", pattern, 1).cast("int"))
            .groupBy("case_id", "year", "zone")
            .agg(F.sum(mw).alias("nse_mwh"),
                 F.count_distinct(F.when(mw > 0, F.col("ts"))).alias("hours_with_nse")))


def loss_of_load_hours(hourly: DataFrame) -> DataFrame:
    """Hours with unserved energy per case-year, from ``unserved_energy_by_hour``."""
    return (hourly.groupBy("case_id", "year")
            .agg(F.count(F.when(F.col("nse_mw") > 0, True)).alias("lolh"),
                 F.count("*").alias("n_hours"))
            .withColumn("lolh_share", F.col("lolh") / F.col("n_hours")))


def lost_load_hours(results: DataFrame) -> DataFrame:
    """The hours of ``unserved_energy_by_hour`` with unserved power, from lost-load cells alone."""
    cells = _dated(current_cells(results, files=[THERMAL_FILE], series_filter=_is_voll()))
    return cells.groupBy("case_id", "year", "ts").agg(F.sum(zero_if_missing("mw")).alias("nse_mw")).filter("nse_mw > 0")


def shortfall_events(hours: DataFrame) -> DataFrame:
    """Unbroken spells of unserved demand, from ``lost_load_hours``.

    Within a case-year, an hour less its number among the short hours stays the
    same until an hour is left out, so it names the spell.
    """
    number = F.row_number().over(Window.partitionBy("case_id", "year").orderBy("ts"))
    spell = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts")) - number
    peak = F.max(F.struct("nse_mw", (-F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))).alias("early"), "ts"))
    return (hours.withColumn("spell", spell).groupBy("case_id", "year", "spell")
            .agg(F.min("ts").alias("start_ts"), F.count("*").alias("n_hours"), F.sum("nse_mw").alias("nse_mwh"), peak.alias("peak"))
            .select("case_id", "year", "start_ts", "n_hours", "nse_mwh", F.col("peak.nse_mw").alias("peak_mw"), F.col("peak.ts").alias("peak_ts")))


def peak_unserved_hour(hourly: DataFrame) -> DataFrame:
    """Largest hourly unserved power per case-year and the earliest hour it occurs."""
    key = F.struct((-F.col("nse_mw")).alias("neg"), F.col("ts").alias("ts"))
    return (hourly.groupBy("case_id", "year")
            .agg(F.max("nse_mw").alias("peak_nse_mw"),
                 F.min_by("ts", key).alias("peak_ts")))


def worst_weather_years(yearly: DataFrame, keep: int = 3) -> DataFrame:
    """Each case's ``keep`` weather years with the most unserved energy.

    The window holds one case's years, at most one per year of the record.
    """
    w = Window.partitionBy("case_id").orderBy(F.col("nse_mwh").desc(), F.col("year").asc())
    return (yearly.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= keep)
            .select("case_id", "rank", "year", "nse_mwh"))


def expected_unserved_energy(yearly: DataFrame) -> DataFrame:
    """Mean and worst unserved energy per weather year of each case."""
    return (yearly.groupBy("case_id")
            .agg(F.count("*").alias("n_years"),
                 F.avg("nse_mwh").alias("eue_mwh"),
                 F.max("nse_mwh").alias("max_nse_mwh")))


def nse_vs_base_case(yearly: DataFrame, base_case_id: int = 1) -> DataFrame:
    """Each case's unserved energy next to the base case's in the same year.

    The base case contributes one row per weather year of the record, so it
    is broadcast; the other side is never shuffled.
    """
    base = (yearly.filter(F.col("case_id") == base_case_id)
            .select("year", F.col("nse_mwh").alias("base_nse_mwh")))
    return (yearly.filter(F.col("case_id") != base_case_id)
            .join(F.broadcast(base), "year")
            .select("case_id", "year", "nse_mwh", "base_nse_mwh",
                    (F.col("nse_mwh") - F.col("base_nse_mwh")).alias("delta_mwh")))


def nse_hour_quantiles(hourly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of hourly unserved power per case.

    ``percentile_approx`` keeps a mergeable sketch per case, so a case with
    many hours is aggregated map-side and never gathered in one task.
    Its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("nse_mw", [0.5, 0.95, 0.99], accuracy)
    return (hourly.groupBy("case_id")
            .agg(F.count("*").alias("n"), q.alias("q"), F.max("nse_mw").alias("max_mw"))
            .select("case_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"), "max_mw"))


# ---------------------------------------------------------------- long results table

def result_variable(file_name="file_name"):
    """Short variable name of a result file: thermal, vre, curtailment, charge,
    discharge or flow; null for other files."""
    expr = None
    for name, variable in RESULT_FILE_VARIABLES.items():
        cond = F.col(file_name) == name
        expr = F.when(cond, F.lit(variable)) if expr is None else expr.when(cond, F.lit(variable))
    return expr


def results_table(cells: DataFrame, *more: str) -> DataFrame:
    """Current cells as the long results table: one row per case, year,
    variable, series and hour; NaN becomes null. Also has the columns ``more``."""
    return (_dated(cells)
            .select("case_id", "year", result_variable().alias("variable"), "series", "ts",
                    hour_of_year("ts", "year").alias("hour"),
                    nan_to_null("mw").alias("mw"), "loaded_at", *more))


def undated_rows(results: DataFrame) -> DataFrame:
    """Result rows whose folder names no weather year."""
    return results.filter(folder_year("result_folder").isNull())


def counted_cells(results: DataFrame) -> DataFrame:
    """The results table with the row counts of each cell, after one shuffle on the cell key.

    ``n_rows`` are the rows delivered for the cell and ``n_distinct`` the distinct ones
    among them, so a report of the load needs no second pass over the raw rows.
    """
    per_row = (spread(_dated(results.withColumn("year", folder_year("result_folder"))), CELL)
               .groupBy(*CELL, "loaded_at", "mw").agg(F.count("*").alias("n")))
    cells = per_row.groupBy(*CELL).agg(_latest().alias("latest"), F.sum("n").alias("n_rows"), F.count("*").alias("n_distinct"))
    return results_table(_with_latest(cells, "n_rows", "n_distinct"), "n_rows", "n_distinct")


def ingest_report(cells: DataFrame, undated: DataFrame) -> DataFrame:
    """Rows read, exact repeats and superseded rows dropped, cells kept and rows
    quarantined, as one row: from loaded ``counted_cells`` and the quarantined rows."""
    kept = cells.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n"), F.coalesce(F.sum("n_distinct"), F.lit(0)).alias("d"), F.count("*").alias("cells_kept"))
    apart = undated.groupBy(*undated.columns).count().agg(F.coalesce(F.sum("count"), F.lit(0)).alias("undated"), F.count("*").alias("undated_distinct"))
    return kept.join(F.broadcast(apart), F.lit(True)).select(
        (F.col("n") + F.col("undated")).alias("rows_read"),
        (F.col("n") - F.col("d") + F.col("undated") - F.col("undated_distinct")).alias("exact_repeats"),
        (F.col("d") - F.col("cells_kept")).alias("superseded_rows"), "cells_kept", F.col("undated").alias("rows_quarantined"))


# ---------------------------------------------------------------- result file totals

def energy_by_file_year(results: DataFrame) -> DataFrame:
    """Energy of each result file per case and weather year; flows count absolute.

    Distinct hours are counted as bits, 64 hours to a number: cells shrink to one
    row per series and 64 hours where they lie, and only those rows are shuffled.
    A series is counted in the first of its rows.
    """
    cells = _dated(current_cells(results, together=SERIES))
    mw = zero_if_missing("mw")
    energy = F.when(F.col("file_name") == FLOW_FILE, F.abs(mw)).otherwise(mw)
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    file_year = ["case_id", "year", "file_name"]
    parts = (cells.groupBy(*file_year, "series", hour_block(hour).alias("block"))
             .agg(hour_bits(hour).alias("hours"), F.sum(energy).alias("energy_mwh"),
                  F.count(F.when(is_missing("mw"), True)).alias("n_missing")))
    first = F.min("block").over(Window.partitionBy(*file_year, "series"))
    blocks = (parts.withColumn("starts", F.col("series").isNotNull() & (F.col("block") == first))
              .groupBy(*file_year, "block")
              .agg(F.bit_or("hours").alias("hours"), F.sum("energy_mwh").alias("energy_mwh"),
                   F.count_if("starts").alias("n_series"), F.sum("n_missing").alias("n_missing")))
    return (blocks.groupBy(*file_year)
            .agg(F.sum("energy_mwh").alias("energy_mwh"), F.sum("n_series").alias("n_series"),
                 F.sum(F.bit_count("hours").cast("bigint")).alias("n_hours"),
                 F.sum("n_missing").alias("n_missing")))


def curtailment_rate(results: DataFrame) -> DataFrame:
    """Share of renewable energy curtailed per case and weather year."""
    cells = _dated(current_cells(results, files=[VRE_FILE, CURTAILMENT_FILE]))
    mw = zero_if_missing("mw")
    out = (cells.groupBy("case_id", "year")
           .agg(F.sum(F.when(F.col("file_name") == VRE_FILE, mw).otherwise(0.0))
                .alias("dispatched_mwh"),
                F.sum(F.when(F.col("file_name") == CURTAILMENT_FILE, mw).otherwise(0.0))
                .alias("curtailed_mwh")))
    total = F.col("dispatched_mwh") + F.col("curtailed_mwh")
    return out.withColumn("rate", F.when(total != 0, F.col("curtailed_mwh") / total))


def result_redeliveries(results: DataFrame) -> DataFrame:
    """Repeated rows, redelivered cells and changed values per case-year and file.

    All per-cell work runs after one shuffle on the cell key. Needs the
    delivered rows; the current-results table no longer holds repeats.
    """
    if is_current_table(results):
        raise ValueError("redeliveries are counted from delivered rows, not the current table")
    per_value = (spread(results, CELL)
                 .groupBy(*CELL, "loaded_at", "mw").agg(F.count("*").alias("n")))
    per_delivery = (per_value.groupBy(*CELL, "loaded_at")
                    .agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats"),
                         F.max("mw").alias("mw")))
    per_cell = (per_delivery.groupBy(*CELL)
                .agg(F.sum("n").alias("n"), F.sum("repeats").alias("repeats"),
                     F.count("*").alias("deliveries"),
                     F.max_by("mw", "loaded_at").alias("last_mw"),
                     F.min_by("mw", "loaded_at").alias("first_mw"),
                     F.max("loaded_at").alias("last_loaded_at")))
    changed = (F.col("deliveries") > 1) & ~F.col("last_mw").eqNullSafe(F.col("first_mw"))
    return (per_cell.withColumn("year", folder_year("result_folder"))
            .filter(F.col("year").isNotNull())
            .groupBy("case_id", "year", "file_name")
            .agg(F.sum("n").alias("n_rows"), F.sum("repeats").alias("exact_repeats"),
                 F.count(F.when(F.col("deliveries") > 1, True)).alias("redelivered_cells"),
                 F.count(F.when(changed, True)).alias("changed_cells"),
                 F.max("last_loaded_at").alias("last_loaded_at")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CURRENT_CELLS_SQL = r"""
current_cells AS (
  SELECT case_id, result_folder, file_name, series, ts,
         CAST(NULLIF(regexp_extract(result_folder, '(\d{4})', 1), '') AS INTEGER) AS year,
         max(mw) AS mw, max(loaded_at) AS loaded_at
  FROM (SELECT *, max(loaded_at) OVER (PARTITION BY case_id, result_folder, file_name, series, ts)
                  AS last_at
        FROM dispatch_results)
  WHERE loaded_at = last_at
  GROUP BY case_id, result_folder, file_name, series, ts
)"""

UNSERVED_ENERGY_BY_YEAR_SQL = f"""
WITH {CURRENT_CELLS_SQL}
SELECT case_id, year,
       coalesce(sum(CASE WHEN series LIKE '%VoLL%' AND NOT isnan(mw) THEN mw END), 0.0) AS nse_mwh
FROM current_cells
WHERE file_name = 'activepower_thermalstandard' AND year IS NOT NULL
GROUP BY case_id, year
"""

UNSERVED_ENERGY_BY_HOUR_SQL = f"""
WITH {CURRENT_CELLS_SQL}
SELECT case_id, year, ts,
       coalesce(sum(CASE WHEN series LIKE '%VoLL%' AND NOT isnan(mw) THEN mw END), 0.0) AS nse_mw
FROM current_cells
WHERE file_name = 'activepower_thermalstandard' AND year IS NOT NULL
GROUP BY case_id, year, ts
"""

VOLL_SERIES_SQL = f"""
WITH {CURRENT_CELLS_SQL}
SELECT case_id, year, series, ts, CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw
FROM current_cells
WHERE file_name = 'activepower_thermalstandard' AND year IS NOT NULL
  AND series LIKE '%VoLL%'
"""

NSE_BY_ZONE_YEAR_SQL = f"""
WITH {CURRENT_CELLS_SQL}
SELECT case_id, year, CAST(regexp_extract(series, '^VoLL_(\\d+)$', 1) AS INTEGER) AS zone,
       coalesce(sum(CASE WHEN NOT isnan(mw) THEN mw END), 0.0) AS nse_mwh,
       count(DISTINCT CASE WHEN mw > 0 AND NOT isnan(mw) THEN ts END) AS hours_with_nse
FROM current_cells
WHERE file_name = 'activepower_thermalstandard' AND year IS NOT NULL
  AND regexp_matches(series, '^VoLL_\\d+$')
GROUP BY ALL
"""

LOSS_OF_LOAD_HOURS_SQL = f"""
WITH hourly AS ({UNSERVED_ENERGY_BY_HOUR_SQL})
SELECT case_id, year, count(*) FILTER (WHERE nse_mw > 0) AS lolh, count(*) AS n_hours,
       count(*) FILTER (WHERE nse_mw > 0) / count(*) AS lolh_share
FROM hourly GROUP BY case_id, year
"""

SHORTFALL_EVENTS_SQL = f"""
WITH short AS (SELECT * FROM ({UNSERVED_ENERGY_BY_HOUR_SQL}) WHERE nse_mw > 0),
starts AS (SELECT *, CASE WHEN lag(ts) OVER w = ts - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts
           FROM short WINDOW w AS (PARTITION BY case_id, year ORDER BY ts)),
events AS (SELECT *, sum(starts) OVER (PARTITION BY case_id, year ORDER BY ts) AS event FROM starts)
SELECT case_id, year, min(ts) AS start_ts, count(*) AS n_hours, sum(nse_mw) AS nse_mwh,
       max(nse_mw) AS peak_mw, arg_min(ts, (-nse_mw, ts)) AS peak_ts
FROM events GROUP BY case_id, year, event
"""

PEAK_UNSERVED_HOUR_SQL = f"""
WITH hourly AS ({UNSERVED_ENERGY_BY_HOUR_SQL})
SELECT case_id, year, max(nse_mw) AS peak_nse_mw,
       arg_min(ts, (-nse_mw, ts)) AS peak_ts
FROM hourly GROUP BY case_id, year
"""

WORST_WEATHER_YEARS_SQL = f"""
WITH yearly AS ({UNSERVED_ENERGY_BY_YEAR_SQL})
SELECT case_id, rank, year, nse_mwh FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY nse_mwh DESC, year) AS rank
  FROM yearly)
WHERE rank <= 3
"""

EXPECTED_UNSERVED_ENERGY_SQL = f"""
WITH yearly AS ({UNSERVED_ENERGY_BY_YEAR_SQL})
SELECT case_id, count(*) AS n_years, avg(nse_mwh) AS eue_mwh, max(nse_mwh) AS max_nse_mwh
FROM yearly GROUP BY case_id
"""

NSE_VS_BASE_CASE_SQL = f"""
WITH yearly AS ({UNSERVED_ENERGY_BY_YEAR_SQL})
SELECT c.case_id, c.year, c.nse_mwh, b.nse_mwh AS base_nse_mwh, c.nse_mwh - b.nse_mwh AS delta_mwh
FROM yearly c JOIN yearly b ON b.case_id = 1 AND c.year = b.year
WHERE c.case_id <> 1
"""

ENERGY_BY_FILE_YEAR_SQL = f"""
WITH {CURRENT_CELLS_SQL}
SELECT case_id, year, file_name,
       coalesce(sum(CASE WHEN isnan(mw) THEN NULL
                         WHEN file_name = 'flows' THEN abs(mw) ELSE mw END), 0.0) AS energy_mwh,
       count(DISTINCT series) AS n_series, count(DISTINCT ts) AS n_hours,
       count(*) FILTER (WHERE mw IS NULL OR isnan(mw)) AS n_missing
FROM current_cells WHERE year IS NOT NULL
GROUP BY case_id, year, file_name
"""

CURTAILMENT_RATE_SQL = f"""
WITH {CURRENT_CELLS_SQL},
t AS (
  SELECT case_id, year,
         coalesce(sum(CASE WHEN file_name = 'df_ren_dis' AND NOT isnan(mw) THEN mw END), 0.0)
           AS dispatched_mwh,
         coalesce(sum(CASE WHEN file_name = 'curtailment' AND NOT isnan(mw) THEN mw END), 0.0)
           AS curtailed_mwh
  FROM current_cells
  WHERE file_name IN ('df_ren_dis', 'curtailment') AND year IS NOT NULL
  GROUP BY case_id, year)
SELECT *, CASE WHEN dispatched_mwh + curtailed_mwh <> 0
               THEN curtailed_mwh / (dispatched_mwh + curtailed_mwh) END AS rate
FROM t
"""

RESULT_REDELIVERIES_SQL = r"""
WITH per_delivery AS (
  SELECT case_id, result_folder, file_name, series, ts, loaded_at,
         count(*) AS n, count(*) - count(DISTINCT coalesce(CAST(mw AS VARCHAR), 'null')) AS repeats,
         max(mw) AS mw
  FROM dispatch_results GROUP BY ALL),
per_cell AS (
  SELECT case_id, result_folder, file_name, series, ts,
         sum(n) AS n, sum(repeats) AS repeats, count(*) AS deliveries,
         arg_max_null(mw, loaded_at) AS last_mw, arg_min_null(mw, loaded_at) AS first_mw,
         max(loaded_at) AS last_loaded_at
  FROM per_delivery GROUP BY ALL)
SELECT case_id, CAST(NULLIF(regexp_extract(result_folder, '(\d{4})', 1), '') AS INTEGER) AS year,
       file_name, sum(n) AS n_rows, sum(repeats) AS exact_repeats,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered_cells,
       count(*) FILTER (WHERE deliveries > 1 AND last_mw IS DISTINCT FROM first_mw) AS changed_cells,
       max(last_loaded_at) AS last_loaded_at
FROM per_cell
WHERE regexp_extract(result_folder, '(\d{4})', 1) <> ''
GROUP BY ALL
"""

RESULTS_TABLE_SQL = f"""
WITH {CURRENT_CELLS_SQL}
SELECT case_id, year,
       CASE file_name WHEN 'activepower_thermalstandard' THEN 'thermal' WHEN 'df_ren_dis' THEN 'vre'
         WHEN 'curtailment' THEN 'curtailment' WHEN 'charge_energyreservoirstorage' THEN 'charge'
         WHEN 'discharge_energyreservoirstorage' THEN 'discharge' WHEN 'flows' THEN 'flow' END
         AS variable,
       series, ts, CAST(date_diff('hour', make_timestamp(year, 1, 1, 0, 0, 0), ts) + 1 AS INTEGER)
         AS hour,
       CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw, loaded_at
FROM current_cells WHERE year IS NOT NULL
"""

RESULTS_INGEST_SQL = f"""
SELECT case_id, year, variable, series, ts, hour, mw FROM ({RESULTS_TABLE_SQL})
"""

RESULTS_UPSERT_SQL = f"""
SELECT case_id, year, variable, series, ts, mw, loaded_at FROM ({RESULTS_TABLE_SQL})
"""
