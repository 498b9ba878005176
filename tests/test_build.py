import os
import tempfile

from gridcase.plans import build as B
from gridcase.plans.model import CaseModel

from .compare import assert_same_rows, check_against_sql
from .conftest import data_dir, sf_dir


def test_case_model_build_matches_sql_and_reruns_cleanly(spark, duck_odd):
    root = os.path.join(data_dir(), "odd")
    target = tempfile.mkdtemp(prefix="model-", dir="/tmp")
    got = check_against_sql(B.case_model_build(spark, root, target), duck_odd,
                            B.CASE_MODEL_BUILD_SQL, ["case_id"])
    assert set(got["status"]) == {"built", "rejected"}
    zones_first = spark.read.parquet(os.path.join(target, "zone_table")).count()
    again = B.case_model_build(spark, root, target).toPandas()
    assert_same_rows(again, got, ["case_id"])
    assert spark.read.parquet(os.path.join(target, "zone_table")).count() == zones_first
    built = set(got.loc[got["status"] == "built", "case_id"])
    written = {r.case_id for r in
               spark.read.parquet(os.path.join(target, "resource_catalog")).select("case_id")
               .distinct().collect()}
    assert written <= built


def test_merit_order_study_matches_sql_and_resumes(spark, duck_small):
    root = sf_dir("sf0.01")
    target = tempfile.mkdtemp(prefix="study-", dir="/tmp")
    got = check_against_sql(B.merit_order_study(spark, root, target), duck_small,
                            B.MERIT_ORDER_STUDY_SQL, ["case_id", "year"])
    rows = spark.read.parquet(os.path.join(target, "dispatch")).count()
    again = B.merit_order_study(spark, root, target).toPandas()
    assert_same_rows(again, got, ["case_id", "year"])
    assert spark.read.parquet(os.path.join(target, "dispatch")).count() == rows


def test_a_study_starts_anew_on_changed_inputs(spark):
    """Doubles the demand of a copied study; the reused target must give a fresh run's report."""
    root, changed = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="changed-", dir="/tmp")
    for name in os.listdir(root):
        if name != "zone_demand.parquet":
            os.symlink(os.path.join(root, name), os.path.join(changed, name))
    demand = spark.read.parquet(os.path.join(root, "zone_demand.parquet"))
    demand.withColumn("demand_mw", demand.demand_mw * 2).write.parquet(os.path.join(changed, "zone_demand.parquet"))
    target = tempfile.mkdtemp(prefix="study-", dir="/tmp")
    B.merit_order_study(spark, root, target, groups=1)
    again = B.merit_order_study(spark, changed, target, groups=1).toPandas()
    assert_same_rows(again, B.merit_order_study(spark, changed, groups=2).toPandas(), ["case_id", "year"])


def test_a_study_goes_on_from_the_written_tables(spark, tmp_path):
    m = CaseModel(spark, sf_dir("sf0.001"))
    B.write_model(m, str(tmp_path))
    m = B.written_model(m, str(tmp_path))
    for table in (m.violations, m.zones, m.load, m.availability, m.hydro_hours):
        assert table.inputFiles() and all(str(tmp_path) in name for name in table.inputFiles())
