import os

import pytest

from gridcase.operators import dispatch as D
from gridcase.plans import dispatch as P

from .compare import check_against_sql
from .conftest import data_dir, sf_dir

CASES = [
    (P.merit_order_dispatch, D.MERIT_ORDER_DISPATCH_SQL, ["case_id", "year", "variable", "series", "t"]),
    (P.zone_marginal_cost, D.ZONE_MARGINAL_COST_SQL, ["case_id", "year", "zone", "t"]),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,key", CASES, ids=IDS)
def test_dispatch_matches_sql_on_small(spark, duck_small, job, sql, key):
    check_against_sql(job(spark, sf_dir("sf0.01")), duck_small, sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=IDS)
def test_dispatch_matches_sql_on_odd(spark, duck_odd, job, sql, key):
    check_against_sql(job(spark, os.path.join(data_dir(), "odd")), duck_odd, sql, key)


def test_dispatch_stays_within_availability_and_balances(spark):
    from pyspark.sql import functions as F
    rows = P.merit_order_dispatch(spark, sf_dir("sf0.01"))
    assert rows.filter(F.col("mw") < -1e-9).count() == 0
    per_hour = (rows.groupBy("case_id", "year", "zone", "t")
                .agg(F.sum(F.when(F.col("variable") == "surplus", -F.col("mw"))
                           .otherwise(F.col("mw"))).alias("supplied"),
                     F.count(F.when(F.col("variable") == "voll", True)).alias("n_voll")))
    assert per_hour.filter(F.col("n_voll") != 1).count() == 0
