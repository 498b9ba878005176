"""Building the case model and running the merit-order study, as jobs that
write their tables.

``case_model_build`` validates every case, writes the violation report and
the model tables of the cases that pass, and returns one status row per
case. ``merit_order_study`` builds the model, dispatches every built case and
weather year, writes the dispatch rows by case and year, and reports energy
totals per case-year. Both can be rerun or restarted: model tables are
replaced whole, and a study skips the case-years a stopped run completed.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.operators import dispatch as D
from gridcase.plans.dispatch import dispatch_inputs
from gridcase.plans.model import CaseModel
from gridcase.session import new_job_dir, stored
from gridcase.sources.tables import TABLE_COLUMNS
from gridcase.sources.writers import path_exists, write_partitions, write_table

def model_tables(m: CaseModel) -> dict[str, DataFrame]:
    """The model tables of a study, by name."""
    return {
        "zone_table": m.zones,
        "line_limits": m.lines,
        "interface_limits": m.interfaces,
        "interface_members": m.interface_members,
        "resource_catalog": m.catalog,
        "reserve_eligibility": m.reserve_eligibility,
        "availability_mw": m.availability,
        "hydro_availability": m.hydro_hours,
        "zonal_load": m.load,
        "regulation_requirement": m.regulation,
    }


def build_status(m: CaseModel) -> DataFrame:
    """One row per study case: model sizes, violation count and status."""
    cases = m.tables.study_cases.select("case_id")

    def count(df, name):
        return df.groupBy("case_id").agg(F.count("*").alias(name))

    zero = F.lit(0).cast("bigint")
    out = (cases
           .join(count(m.zones, "n_zones"), "case_id", "left")
           .join(count(m.lines, "n_lines"), "case_id", "left")
           .join(count(m.catalog, "n_resources"), "case_id", "left")
           .join(count(m.violations, "n_violations"), "case_id", "left"))
    return out.select(
        "case_id",
        *[F.coalesce(c, zero).alias(c) for c in ("n_zones", "n_lines", "n_resources",
                                                 "n_violations")],
        F.when(F.coalesce("n_violations", zero) == 0, F.lit("built")).otherwise(F.lit("rejected"))
        .alias("status"))


def write_model(m: CaseModel, target: str) -> DataFrame:
    """Write the violation report, the model tables of built cases and the
    status table under ``target``; returns the status table as written.

    Cases are validated once: ``m`` goes on with the report as written.
    """
    spark = m.spark
    write_table(m.violations, os.path.join(target, "violations"))
    m.violations = spark.read.parquet(os.path.join(target, "violations"))
    built = m.built_cases.select("case_id")
    for name, df in model_tables(m).items():
        write_table(df.join(built, "case_id", "left_semi").sortWithinPartitions("case_id"),
                    os.path.join(target, name))
    write_table(build_status(m), os.path.join(target, "status"))
    return spark.read.parquet(os.path.join(target, "status"))


def written_model(m: CaseModel, target: str) -> CaseModel:
    """``m`` with its hourly tables and zones read from what ``write_model`` wrote,
    which holds built cases only, instead of derived from the inputs again."""
    for name, table in {"zones": "zone_table", "load": "zonal_load", "availability": "availability_mw",
                        "hydro_hours": "hydro_availability"}.items():
        setattr(m, name, m.spark.read.parquet(os.path.join(target, table)))
    return m


def case_model_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate every case, write its model tables if it passes, report status."""
    target = target or new_job_dir(spark, "case-model")
    return write_model(CaseModel(spark, root), target)


def study_report(dispatch_rows: DataFrame, load: DataFrame, availability: DataFrame,
                 vre: DataFrame, case_years: DataFrame) -> DataFrame:
    """Demand, unserved, curtailed and surplus energy per built case-year.

    ``dispatch_rows`` as written by the study; ``load`` and ``availability``
    are per input hour, the same in every weather year of a case.
    """
    by_year = (dispatch_rows.groupBy("case_id", "year")
               .agg(F.sum(F.when(F.col("variable") == "voll", F.col("mw"))).alias("nse_mwh"),
                    F.sum(F.when(F.col("variable") == "surplus", F.col("mw"))).alias("surplus_mwh"),
                    F.sum(F.when(F.col("variable") == "vre", F.col("mw"))).alias("vre_mwh")))
    demand = load.groupBy("case_id").agg(F.sum("demand_mw").alias("demand_mwh"))
    available = (availability.join(vre.select("unit_key"), "unit_key", "left_semi")
                 .groupBy("case_id").agg(F.sum("available_mw").alias("vre_available_mwh")))
    zero = F.lit(0.0)
    return (case_years
            .join(by_year, ["case_id", "year"], "left")
            .join(demand, "case_id", "left")
            .join(available, "case_id", "left")
            .select("case_id", "year",
                    F.coalesce("demand_mwh", zero).alias("demand_mwh"),
                    F.coalesce("nse_mwh", zero).alias("nse_mwh"),
                    (F.coalesce("vre_available_mwh", zero) - F.coalesce("vre_mwh", zero))
                    .alias("curtailed_mwh"),
                    F.coalesce("surplus_mwh", zero).alias("surplus_mwh")))


def inputs_fingerprint(m: CaseModel) -> int:
    """A number that changes with any row of the study's input tables."""
    parts = [getattr(m.tables, name).select(F.xxhash64(F.lit(name), "*").cast("decimal(38,0)").alias("h"))
             for name in TABLE_COLUMNS if name != "dispatch_results"]
    rows = reduce(DataFrame.union, parts)
    return int(rows.agg(F.sum("h")).first()[0] or 0) % (1 << 63)


def merit_order_study(spark: SparkSession, root: str, target: str | None = None,
                      groups: int = 4) -> DataFrame:
    """Build the model, dispatch every built case-year and report its energy.

    Dispatch rows go to ``target/dispatch`` partitioned by case and year, one of
    ``groups`` groups of cases after the other. Case-years are listed in
    ``target/done`` once their rows are committed, with a fingerprint of the
    inputs. A restart on the same inputs dispatches only cases that are not
    listed, and replaces what a stopped run left half written; other inputs
    start anew. Without ``target`` each call has a folder of its own.
    """
    target = target or new_job_dir(spark, "merit-order-study")
    m = CaseModel(spark, root)
    write_model(m, os.path.join(target, "model"))
    m = written_model(m, os.path.join(target, "model"))
    built = m.built_cases
    case_years = (built.select("case_id", F.explode(F.array_distinct("weather_years")).alias("year"))
                  .filter(F.col("year").isNotNull()))
    done_path = os.path.join(target, "done")
    dispatch_path = os.path.join(target, "dispatch")
    inputs = inputs_fingerprint(m)
    todo = case_years
    if path_exists(spark, done_path):
        done = spark.read.parquet(done_path).filter(F.col("inputs") == inputs)
        todo = case_years.join(done, ["case_id", "year"], "left_anti")
    todo = stored(todo.withColumn("part", F.pmod(F.xxhash64("case_id"), F.lit(groups))))
    for (part,) in sorted(todo.select("part").distinct().collect()):
        own = todo.filter(F.col("part") == part).drop("part")
        cases = built.join(own.select("case_id").distinct(), "case_id", "left_semi")
        hours = D.merit_order_hours(**(dispatch_inputs(m) | {"study_cases": cases}))
        rows = D.merit_order_dispatch(hours, cases).join(own, ["case_id", "year"], "left_semi")
        write_partitions(rows, dispatch_path, ["case_id", "year"])
        own.withColumn("inputs", F.lit(inputs).cast("bigint")).write.mode("append").parquet(done_path)
    if path_exists(spark, dispatch_path):
        written = spark.read.schema(DISPATCH_SCHEMA).parquet(dispatch_path)
    else:
        written = spark.createDataFrame([], DISPATCH_SCHEMA)
    written = written.join(case_years, ["case_id", "year"], "left_semi")
    vre = m.profile_units.filter(F.col("kind") == "vre")
    return study_report(written, m.load, m.availability, vre, case_years)


DISPATCH_SCHEMA = ("zone int, t int, ts timestamp_ntz, variable string, series string, "
                   "mw double, case_id bigint, year int")


def _reference_sql() -> tuple[str, str]:
    from gridcase.operators import network as N
    from gridcase.operators import profiles as PR
    from gridcase.operators import resources as RS
    from gridcase.operators.dispatch import MERIT_ORDER_DISPATCH_SQL
    from gridcase.operators.validation import CASE_VALIDATION_SQL

    status = f"""
WITH v AS ({CASE_VALIDATION_SQL}), z AS ({RS._ZONES_SQL}), l AS ({N.LINE_LIMITS_SQL}),
r AS ({RS.RESOURCE_CATALOG_SQL}),
c AS (
  SELECT s.case_id,
         (SELECT count(*) FROM z WHERE z.case_id = s.case_id) AS n_zones,
         (SELECT count(*) FROM l WHERE l.case_id = s.case_id) AS n_lines,
         (SELECT count(*) FROM r WHERE r.case_id = s.case_id) AS n_resources,
         (SELECT count(*) FROM v WHERE v.case_id = s.case_id) AS n_violations
  FROM study_cases s)
SELECT *, CASE WHEN n_violations = 0 THEN 'built' ELSE 'rejected' END AS status FROM c
"""
    study = f"""
WITH d AS ({MERIT_ORDER_DISPATCH_SQL}), load AS ({PR.ZONAL_LOAD_SQL}),
av AS ({PR.AVAILABILITY_MW_SQL}), vre AS ({RS.VRE_UNITS_SQL}),
built AS (SELECT * FROM study_cases
          WHERE case_id NOT IN (SELECT case_id FROM ({CASE_VALIDATION_SQL}))),
cy AS (SELECT DISTINCT case_id, unnest(weather_years) AS year FROM built),
agg AS (SELECT case_id, year,
               sum(mw) FILTER (WHERE variable = 'voll') AS nse,
               sum(mw) FILTER (WHERE variable = 'surplus') AS surplus,
               sum(mw) FILTER (WHERE variable = 'vre') AS vre_mw
        FROM d GROUP BY ALL),
dem AS (SELECT case_id, sum(demand_mw) AS demand FROM load GROUP BY ALL),
va AS (SELECT a.case_id, sum(a.available_mw) AS avail FROM av a
       WHERE a.unit_key IN (SELECT unit_key FROM vre) GROUP BY ALL)
SELECT cy.case_id, cy.year, coalesce(dem.demand, 0.0) AS demand_mwh,
       coalesce(agg.nse, 0.0) AS nse_mwh,
       coalesce(va.avail, 0.0) - coalesce(agg.vre_mw, 0.0) AS curtailed_mwh,
       coalesce(agg.surplus, 0.0) AS surplus_mwh
FROM cy LEFT JOIN agg USING (case_id, year) LEFT JOIN dem USING (case_id)
LEFT JOIN va USING (case_id)
WHERE cy.year IS NOT NULL
"""
    return status, study


CASE_MODEL_BUILD_SQL, MERIT_ORDER_STUDY_SQL = _reference_sql()
