"""Hand-computed cases of single rules."""

import datetime as dt
from decimal import Decimal

from conftest import data_dir
from pyspark.sql import functions as F

from shopmarts.functions import mean_half_up
from shopmarts.operators import reports
from shopmarts.operators.rfm import score_against_bands
from shopmarts.plans import jobs
from shopmarts.plans.warehouse import Warehouse


def test_mean_of_a_sum_beyond_sixteen_digits(spark):
    row = spark.sql("select cast('123456789012345678901.01' as decimal(38,2)) t, 1000000000000L n, "
                    "cast(-1 as decimal(38,2)) m, 3L three, 0L none")
    got = row.select(mean_half_up(F.col("t"), F.col("n")).alias("a"), mean_half_up(F.col("m"), F.col("three")).alias("b"),
                     mean_half_up(F.col("m"), F.col("none")).alias("c")).first()
    assert got == (Decimal("123456789.012346"), Decimal("-0.333333"), None)


def test_a_sixth_band_scores(spark):
    bands = spark.createDataFrame([("frequency", k, 10 * k, 10 * k + 9) for k in range(1, 7)],
                                  "metric string, score int, min_value int, max_value int")
    got = score_against_bands(spark.createDataFrame([(5,), (35,), (65,)], "v int"), F.col("v"), "frequency", bands, "s")
    assert sorted((r.v, r.s) for r in got.collect()) == [(5, 1), (35, 3), (65, 6)]


def test_repeat_purchases_of_an_open_month(spark):
    day = dt.date
    orders = spark.createDataFrame([(1, day(2024, 1, 5)), (1, day(2024, 3, 1)), (2, day(2024, 1, 9)), (2, day(2024, 9, 9)),
                                    (3, day(2024, 11, 2)), (3, day(2024, 11, 2))], "customer_id long, order_date date")
    got = reports.repeat_purchase_rate(orders, day(2025, 1, 1), 90).orderBy("first_order_month").collect()
    assert [tuple(r) for r in got] == [(day(2024, 1, 1), 2, 1, Decimal("50.00"), True),
                                       (day(2024, 11, 1), 1, 1, Decimal("100.00"), False)]


def test_basket_affinity_counts_orders_not_lines(spark):
    counted = spark.createDataFrame([(k,) for k in (1, 2, 3, 4)], "order_id long")
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "product_id long, category string")
    items = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (3, 3), (4, 1), (4, 99), (9, 3)],
                                  "order_id long, product_id long")
    got = [tuple(r) for r in reports.basket_affinity(counted, items, products).collect()]
    assert got == [("A", "B", 3, 2, 2, 2 * 4 / 6)]


def test_faulty_campaigns_are_stored(spark):
    stored = jobs.stored_check_failures(spark, data_dir("sf0.001")).where("table_name = 'campaign_metadata'")
    assert {(r.column_name, r.test_name) for r in stored.collect()} == {
        ("channel", "accepted_values"), ("end_date", "expression")}


def test_orders_are_combined_per_customer_before_any_join(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    plan = wh.touches._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Aggregate [customer_id")
