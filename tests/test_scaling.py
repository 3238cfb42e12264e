"""What keeps shuffles, files and state small when the tables grow."""

import datetime as dt
import re

from conftest import data_dir

from shopmarts.functions import counted_order
from shopmarts.operators import aggregates, quarantine, staging
from shopmarts.plans import jobs
from shopmarts.sources.raw import RawTables
from shopmarts.sources.schemas import ORDER_ITEMS
from shopmarts.sources.sinks import run_folder, table_sink
from shopmarts.streaming import read_history, start_history_stream


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_are_compared_as_whole_rows(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    assert "first(" not in _plan(staging.stage_order_items(raw.items, raw.products))
    assert "first(" not in _plan(jobs.product_sales_totals(spark, data_dir("sf0.001")))


def test_rows_are_judged_without_sorting_them_first(spark):
    orders = RawTables(spark, data_dir("sf0.001")).orders
    assert "SortAggregate" not in _plan(quarantine.with_broken_rules(orders, "order_id", [], {}))


def test_cube_shuffles_cells_before_it_multiplies_them(spark):
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, \d+\)", _plan(jobs.sales_cube(spark, data_dir("sf0.001"))))


def test_stored_tables_are_well_compressed(spark):
    files = table_sink(spark.range(9), run_folder(spark, "compressed")).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_only_changed_customers_have_stream_state(spark):
    day = dt.datetime(2024, 1, 1)
    schema, out = "id long, name string, updated_at timestamp_ntz", run_folder(spark, "history_state")
    base = spark.createDataFrame([(k, "old", day) for k in range(30)], schema)
    changes = [(1, "new", day + dt.timedelta(1)), (2, "same time", day), (77, "unseen", day)]
    spark.createDataFrame(changes, schema).write.parquet(f"{out}/feed")
    query = start_history_stream(spark, base, spark.readStream.schema(schema).parquet(f"{out}/feed"), "id", "updated_at",
                                 ["id", "name", "updated_at"], f"{out}/log", f"{out}/checkpoint", state_partitions=2)
    query.processAllAvailable()
    kept = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    query.stop()
    assert kept == 2
    rows = read_history(spark, f"{out}/log", "id", "updated_at").filter("valid_to is not null or name != 'old'").collect()
    assert sorted((r.id, r.name, r.valid_to) for r in rows) == [
        (1, "new", None), (1, "old", day + dt.timedelta(1)), (77, "unseen", None)]


def test_copies_are_dropped_after_one_shuffle_by_order(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    plan = _plan(staging.order_line_totals(raw.items))
    assert len(re.findall(r"hashpartitioning\(", plan)) == 1 and "hashpartitioning(order_id#" in plan
    assert "Aggregate" not in _plan(staging.distinct_orders(raw.orders)) + _plan(staging.distinct_items(raw.items))


def test_copies_with_missing_values_are_one_row(spark):
    items = spark.createDataFrame([(1, 7, 2), (1, 7, 2), (2, 7, None), (2, 7, None), (3, None, 1), (3, None, 1), (4, 7, 2)],
                                  "order_item_id long, order_id long, quantity int")
    rows = [tuple(r) for r in staging.distinct_items(items).orderBy("order_item_id").collect()]
    assert rows == [(1, 7, 2), (2, 7, None), (3, None, 1), (4, 7, 2)]
    assert staging.distinct_items(items.drop("order_id")).count() == 4
    assert staging.distinct_orders(items.select("order_id", "quantity").filter("quantity = 2")).count() == 1


def test_product_sales_need_no_total_for_each_order(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    plan = _plan(aggregates.product_sales_totals(raw.items, raw.orders, raw.products))
    assert not re.search(r"Aggregate\(keys=\[[^\]]*order_id", plan)


def test_stored_lines_are_shuffled_once_for_product_sales(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    plan = _plan(aggregates.stored_sales_totals(raw.items, raw.orders, raw.products))
    assert "hashpartitioning(order_id#" in plan
    assert not re.search(r"hashpartitioning\(order_id#\d+L?, product_id", plan)
    lines = table_sink(staging.distinct_items(raw.items), run_folder(spark, "lines"))
    found = aggregates.stored_sales_totals(lines, raw.orders.filter(counted_order()), raw.products)
    expected = aggregates.product_sales_totals(raw.items, raw.orders, raw.products)
    assert sorted(found.collect()) == sorted(expected.collect())


def test_an_order_counts_once_for_each_product(spark):
    lines = spark.createDataFrame(
        [(1, 7, 1), (2, 7, 1), (3, 7, 2), (4, 8, 1), (4, 8, 1), (5, 9, 1), (6, None, 1), (7, 7, None), (8, 8, None)],
        "order_item_id long, order_id long, product_id long").selectExpr(
            "*", "1 as quantity", "cast(2 as decimal(10,2)) as unit_price", "cast(2 as decimal(10,2)) as line_total")
    orders = spark.createDataFrame([(7, "shipped"), (7, "shipped"), (8, "pending"), (9, "returned")],
                                   "order_id long, order_status string")
    products = spark.createDataFrame([(1, 1)], "product_id long, unit_cost int")
    rows = aggregates.product_sales_totals(lines, orders, products).collect()
    assert {r.product_id: (r.total_orders, r.total_units_sold) for r in rows} == {1: (2, 3), 2: (1, 1), None: (2, 2)}


def test_orders_can_stay_in_many_small_parts(spark):
    orders = RawTables(spark, data_dir("sf0.001")).orders
    few, many = staging.distinct_orders(orders), staging.distinct_orders(orders, 13)
    assert many.rdd.getNumPartitions() == 13 and many.count() == few.count()
