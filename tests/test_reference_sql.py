"""Every job against its independently written DuckDB SQL, on clean and odd data."""

import pytest
from conftest import data_dir
from oracle import diff

from shopmarts.plans import jobs
from shopmarts.plans.reference_sql import REFERENCE_SQL

JOBS = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    result = getattr(jobs, name)(spark, folder)
    problem = diff(result, folder, REFERENCE_SQL[name])
    assert problem is None, problem


@pytest.mark.parametrize("name", ["customer_analytics", "product_performance",
                                  "marketing_attribution", "orders_daily", "fact_order_items"])
def test_core_marts_match_at_larger_scale(spark, name):
    folder = data_dir("sf0.01")
    problem = diff(getattr(jobs, name)(spark, folder), folder, REFERENCE_SQL[name])
    assert problem is None, problem
