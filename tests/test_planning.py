"""Predictions tested on days they could not know, and rows held back by rules."""

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from shopmarts.operators import reorder, repurchase
from shopmarts.plans import jobs
from shopmarts.sources.published import PublishedTables, warehouse_root
from shopmarts.sources.raw import RawTables

CUT = dt.date(2024, 10, 1)
END = dt.date(2024, 12, 30)


def counted(raw):
    return raw.orders.filter("order_status is not null and order_status not in ('cancelled', 'returned')").distinct()


def test_repurchase_scores_rank_the_following_days(spark):
    """Compared with what the customers did afterwards, scores rank at least as well as order counts."""
    folder = data_dir("sf0.1")
    scores = {r.customer_id: r.score for r in jobs.repurchase_scores(spark, folder).collect()}
    orders = counted(RawTables(spark, folder))
    again = {r.customer_id for r in orders.filter(F.col("order_date").between(CUT, END - dt.timedelta(1))).collect()}
    known = orders.filter((F.col("order_date") < F.lit(CUT)) & (F.col("created_at") < F.lit(CUT).cast("timestamp_ntz")))
    counts = {r.customer_id: r["count"] for r in known.groupBy("customer_id").count().collect()}
    rows = [(float(s), float(counts[c]), float(c in again)) for c, s in scores.items()]
    assert all(0 <= s <= 1 for s, _, _ in rows)
    df = spark.createDataFrame(rows, "score double, orders double, ordered_again double")
    quality, plain = repurchase.ranking_quality(df, "score"), repurchase.ranking_quality(df, "orders")
    print("ranking quality", quality, "order count", plain)
    assert quality >= plain - 0.01
    stored = PublishedTables(spark, warehouse_root(spark, folder))
    assert stored.table("repurchase_model").count() == len(repurchase.FEATURES) + 1
    assert stored.table("repurchase_model_quality").first().quality > 0.5


def test_customers_are_described_by_what_was_known(spark):
    day, at = dt.date, dt.datetime
    orders = spark.createDataFrame(
        [(1, day(2024, 9, 1), at(2024, 9, 1)), (1, day(2024, 9, 2), at(2024, 10, 5)), (1, day(2024, 10, 1), at(2024, 10, 1)),
         (2, day(2024, 9, 30), at(2024, 9, 30)), (3, day(2024, 10, 2), at(2024, 10, 2)), (2, day(2024, 12, 30), at(2025, 1, 1))],
        "customer_id long, order_date date, created_at timestamp_ntz")
    got = {r.customer_id: (r.order_count, r.ordered_again) for r in repurchase.customers_at(orders, [CUT]).collect()}
    assert got == {1: (1, 1.0), 2: (1, 0.0)}
    empty = repurchase.customers_at(orders.limit(0), [CUT])
    model = repurchase.train_repurchase_model(empty)
    assert empty.select(repurchase.repurchase_score(model)).collect() == []


def test_reorder_forecast_is_no_worse_than_the_yearly_pace(spark):
    folder = data_dir("sf0.1")
    raw = RawTables(spark, folder)
    plan = jobs.reorder_plan(spark, folder)
    items = raw.items.dropDuplicates(["order_item_id"]).join(counted(raw), "order_id")
    both = reorder.demand_at(items, raw.products, [CUT]).join(plan, "product_id")
    ours, plain, rows = both.agg(
        F.sum(F.abs(F.col("expected_units") - F.col("next_units"))), reorder.total_error(0.0, 1.0), F.count("*")).first()
    print("error", ours, "yearly pace", plain, "products", rows)
    assert rows == plan.count() > 500 and ours <= 1.02 * plain
    for r in plan.collect():
        assert r.reorder_units >= 0 and r.units_on_hand + r.reorder_units >= r.expected_units
        assert r.reorder_units == 0 or r.units_on_hand + r.reorder_units - 1 < r.expected_units


def test_accepted_and_held_back_rows_are_all_rows(spark):
    folder = data_dir("odd")
    raw = RawTables(spark, folder)
    jobs.quarantine_bad_rows(spark, folder)
    stored = PublishedTables(spark, warehouse_root(spark, folder))
    for name, key in (("shop_customers", "customer_id"), ("shop_orders", "order_id"), ("order_items", "order_item_id")):
        kept, held = (stored.table(f"{part}_{name}").select(key) for part in ("accepted", "held_back"))
        assert kept.intersect(held).isEmpty()
        assert kept.count() + held.count() == raw.table(name).select(key).distinct().count()
    assert stored.table("accepted_fact_order_items").join(
        stored.table("held_back_shop_orders"), "order_id", "left_semi").isEmpty()
