"""Plan shape: built-in expressions only, no Cartesian products, pushdown reaches the scan."""

import pytest
from conftest import data_dir

from shopmarts.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("name", ["customer_mart", "product_mart", "daily", "weekly", "monthly",
                                  "campaign_mart", "fact_items", "fact_orders"])
def test_no_python_udf_or_cartesian(wh, name):
    plan = _plan(getattr(wh, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


def test_calendar_filter_reaches_order_scan(wh):
    plan = _plan(wh.fact_orders)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_order_scan_reads_only_needed_columns(wh):
    plan = _plan(wh.customer_totals)
    scans = [line for line in plan.splitlines() if "shop_orders" in line and "ReadSchema" in line]
    assert scans and all("updated_at" not in s and "campaign_id" not in s for s in scans)
