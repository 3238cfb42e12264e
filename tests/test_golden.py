"""Hand-computed edge cases on a tiny made-up shop (all rows invented for the test).

Calendar [2022-12-26, 2024-03-31), as_of 2024-03-31, the default band table.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopmarts.operators import aggregates, marts, quality, reports, staging, star
from shopmarts.sources import schemas

AS_OF = dt.date(2024, 3, 31)
START, END = dt.date(2022, 12, 26), dt.date(2024, 3, 31)
T0 = dt.datetime(2022, 1, 1)


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame(
        [(i, f"c{i}@example.com", f"Customer {i}", dt.date(2022, 1, 1), "active", "CA", "USA", T0)
         for i in range(1, 6)], schemas.CUSTOMERS)
    products = spark.createDataFrame(
        [(1, "Pan", "P1", "Kitchen", None, D("60.00"), D("100.00"), True, T0),
         (2, "Free sample", "P2", "Kitchen", None, D("10.00"), D("0.00"), True, T0),
         (3, "Spoon", "P3", "Kitchen", None, D("5.00"), D("8.00"), True, T0)], schemas.PRODUCTS)
    rows = [(10, 1, dt.date(2023, 1, 1), "delivered", D("1.00"), None),
            (11, 1, dt.date(2023, 3, 2), "delivered", D("300.00"), 2),
            (12, 2, dt.date(2024, 3, 1), "shipped", D("600.00"), 2),
            (13, 2, dt.date(2024, 3, 1), "cancelled", D("100.00"), 3),
            (14, 3, dt.date(2023, 6, 1), "returned", D("100.00"), 2),
            (15, 4, dt.date(2024, 3, 31), "pending", D("100.00"), 1)]
    orders = spark.createDataFrame(
        [r + (dt.datetime.combine(r[2], dt.time()), dt.datetime.combine(r[2], dt.time()))
         for r in rows], schemas.ORDERS)
    items = spark.createDataFrame(
        [(100, 10, 1, 2, D("100.00"), D("0.50"), D("199.50")),
         (110, 11, 1, 3, D("100.00"), D("0.00"), D("300.00")),
         (130, 13, 1, 1, D("100.00"), D("0.00"), D("100.00")),
         (140, 14, 1, 1, D("100.00"), D("0.00"), D("100.00")),
         (150, 15, 1, 1, D("100.00"), D("0.00"), D("100.00"))], schemas.ORDER_ITEMS)
    campaigns = spark.createDataFrame(
        [(1, "One", "email", dt.date(2023, 1, 1), None, D("500.00")),
         (2, "Two", "social", dt.date(2023, 1, 1), dt.date(2023, 12, 31), D("500.00")),
         (3, "Three", "search", dt.date(2023, 1, 1), dt.date(2024, 12, 31), D("0.00"))],
        schemas.CAMPAIGNS)
    bands = spark.createDataFrame(
        [(m, s, D(lo), D(hi), f"{m} {s}") for m, s, lo, hi in [
            ("recency", 5, "0", "30"), ("recency", 4, "31", "90"), ("recency", 3, "91", "180"),
            ("recency", 2, "181", "365"), ("recency", 1, "366", "999999"),
            ("frequency", 5, "20", "999999"), ("frequency", 4, "10", "19"),
            ("frequency", 3, "5", "9"), ("frequency", 2, "2", "4"), ("frequency", 1, "1", "1"),
            ("monetary", 5, "5000", "999999999"), ("monetary", 4, "1000", "4999"),
            ("monetary", 3, "500", "999"), ("monetary", 2, "100", "499"),
            ("monetary", 1, "0", "99")]], schemas.RFM_BANDS)
    staged = staging.staged_orders(orders, items)
    counted = staged.filter(F.col("order_status").isNotNull()
                            & ~F.col("order_status").isin("cancelled", "returned"))
    totals = aggregates.customer_order_totals(counted, AS_OF)
    cust = marts.customer_analytics(customers, totals, bands)
    facts = star.fact_orders(staged, customers, START, END)
    camp = marts.marketing_attribution(campaigns, facts,
                                       cust.select("customer_id", "lifetime_value"), AS_OF)
    return dict(customers=customers, products=products, orders=orders, items=items,
                staged=staged, counted=counted, cust=cust, facts=facts, camp=camp, spark=spark)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_list_margins(shop):
    m = by_key(staging.stage_products(shop["products"]), "product_id")
    assert [m[i]["profit_margin_pct"] for i in (1, 2, 3)] == [D("40.00"), D("0"), D("37.50")]


def test_staged_totals_prefer_lines(shop):
    s = by_key(shop["staged"], "order_id")
    assert s[10]["order_total"] == D("199.50")
    assert s[12]["order_total"] == D("600.00") and s[12]["total_units"] == 0


def test_fact_orders_respect_half_open_calendar(shop):
    assert sorted(r.order_id for r in shop["facts"].collect()) == [10, 11, 12, 13, 14]


def test_customer_mart_scores(shop):
    c = by_key(shop["cust"], "customer_id")
    assert (c[1]["lifetime_value"], c[1]["days_since_last_order"]) == (D("499.50"), 395)
    assert (c[1]["recency_score"], c[1]["frequency_score"], c[1]["monetary_score"]) == (1, 2, 1)
    assert c[1]["rfm_score"] == D("1.3")
    assert (c[2]["lifetime_value"], c[2]["days_since_last_order"], c[2]["rfm_score"]) == \
        (D("600.00"), 30, D("3.0"))
    assert (c[4]["lifetime_value"], c[4]["days_since_last_order"], c[4]["rfm_score"]) == \
        (D("100.00"), 0, D("2.7"))
    for i in (3, 5):
        assert c[i]["lifetime_value"] == 0 and c[i]["rfm_score"] == D("1.0")
        assert c[i]["average_order_value"] is None and not c[i]["is_active"]


def test_product_mart(shop):
    totals = aggregates.product_sales_totals(shop["items"], shop["orders"], shop["products"])
    p = by_key(marts.product_performance(marts.product_sales(shop["products"], totals)), "product_id")
    assert (p[1]["total_units_sold"], p[1]["total_orders"], p[1]["total_revenue"],
            p[1]["total_profit"], p[1]["profit_margin_pct"], p[1]["category_rank"]) == \
        (6, 3, D("599.50"), D("239.50"), D("39.95"), 1)
    assert p[2]["profit_margin_pct"] is None and p[2]["category_rank"] == 2
    assert p[3]["category_rank"] == 2


def test_daily_growth_and_weeks(shop):
    spine = star.date_spine(shop["spark"], START, END)
    daily = marts.orders_daily(spine, aggregates.daily_order_totals(shop["counted"]))
    d = by_key(daily, "date_key")
    assert d[dt.date(2024, 3, 1)]["yoy_growth_pct"] == D("100.00")
    w = by_key(marts.orders_weekly(daily), "week_start_date")[dt.date(2022, 12, 26)]
    assert (w["week_number"], w["year"], w["total_revenue"]) == (52, 2022, D("199.50"))


def test_first_touch_breaks_ties_by_lowest_campaign(shop):
    t = by_key(marts.first_touch(shop["facts"]), "customer_id")
    assert {k: v["campaign_id"] for k, v in t.items()} == {1: 2, 2: 2, 3: 2}


def test_campaign_mart_and_roi_classes(shop):
    c = by_key(shop["camp"], "campaign_id")
    two = c[2]
    assert (two["customers_acquired"], two["total_orders"], two["total_revenue"]) == \
        (3, 5, D("1299.50"))
    assert two["average_customer_ltv"] == D("439.800000")
    assert (two["cost_per_acquisition"], two["return_on_investment_pct"]) == \
        (D("166.67"), D("159.90"))
    assert c[1]["return_on_investment_pct"] == D("-100.00")
    assert c[3]["return_on_investment_pct"] is None
    r = by_key(reports.campaign_roi_analysis(shop["camp"]), "campaign_id")
    assert (r[2]["roi_classification"], r[2]["ltv_to_cac_ratio"]) == ("Profitable", D("2.64"))
    assert r[1]["roi_classification"] == "Severe Loss"
    assert r[3]["roi_classification"] == "No Conversions"


def test_order_total_check_on_raw_and_staged(shop):
    raw = quality.check_order_totals(shop["orders"], shop["items"])
    assert sorted(r.order_id for r in raw.collect()) == [10, 12]
    staged_headers = shop["staged"].select("order_id", "order_total", "order_status")
    staged = quality.check_order_totals(staged_headers, shop["items"])
    assert sorted(r.order_id for r in staged.collect()) == [12]


def test_rfm_gap_value_scores_one(shop):
    c = by_key(shop["cust"].filter(F.col("customer_id") == 1), "customer_id")
    assert c[1]["monetary_score"] == 1
