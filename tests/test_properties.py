import os
import tempfile

from pyspark.sql import functions as F

from gridcase.plans import dispatch, reports
from gridcase.plans.model import CaseModel
from gridcase.sources.tables import TABLE_COLUMNS, read_table

from .compare import assert_same_rows
from .conftest import sf_dir


def test_results_do_not_depend_on_partitioning(spark):
    root = sf_dir("sf0.01")
    base = reports.unserved_energy_by_year(spark, root).toPandas()
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.files.maxPartitionBytes": "65536",
                "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        other = reports.unserved_energy_by_year(spark, root).toPandas()
        hourly = reports.unserved_energy_by_hour(spark, root).groupBy("case_id", "year") \
            .agg(F.sum("nse_mw").alias("nse_mwh")).toPandas()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert_same_rows(other, base, ["case_id", "year"])
    assert_same_rows(hourly, base, ["case_id", "year"])


def test_more_capacity_never_raises_unserved_energy(spark):
    root = sf_dir("sf0.01")
    bigger = tempfile.mkdtemp(prefix="more-capacity-", dir="/tmp")
    for name in TABLE_COLUMNS:
        df = read_table(spark, root, name)
        if name == "unit_capacity":
            df = df.withColumn("end_cap_mw", F.col("end_cap_mw") * 1.5)
        df.write.parquet(os.path.join(bigger, f"{name}.parquet"))

    def nse(study):
        return (dispatch.merit_order_dispatch(spark, study)
                .filter(F.col("variable") == "voll")
                .groupBy("case_id", "year", "zone", "t").agg(F.sum("mw").alias("mw")))

    before, after = nse(root).alias("b"), nse(bigger).alias("a")
    joined = before.join(after, ["case_id", "year", "zone", "t"])
    assert joined.count() == before.count() > 0
    assert joined.filter(F.col("a.mw") > F.col("b.mw") + 1e-9).count() == 0
    assert after.agg(F.sum("mw")).first()[0] < before.agg(F.sum("mw")).first()[0]


def test_dispatch_never_exceeds_availability(spark):
    root = sf_dir("sf0.01")
    rows = dispatch.merit_order_dispatch(spark, root)
    m = CaseModel(spark, root)
    vre = m.availability.select(F.col("resource").alias("series"), "case_id", "t", "available_mw")
    over = (rows.filter(F.col("variable") == "vre").join(vre, ["case_id", "series", "t"])
            .filter(F.col("mw") > F.col("available_mw") + 1e-9))
    assert over.count() == 0
    cap = m.thermal_costs.select("case_id", F.col("resource").alias("series"), "capacity_mw")
    over = (rows.filter(F.col("variable") == "thermal").join(cap, ["case_id", "series"])
            .filter(F.col("mw") > F.col("capacity_mw") + 1e-9))
    assert over.count() == 0
