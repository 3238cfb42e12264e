"""Column profiles against exact figures, and stock turnover computed by hand."""

import datetime as dt
from decimal import Decimal

from conftest import data_dir

from shopmarts.operators.inventory import inventory_turnover
from shopmarts.operators.profile import table_profile
from shopmarts.sources.raw import RawTables


def test_profile_is_exact_but_for_distinct_values(spark):
    raw = RawTables(spark, data_dir("odd"))
    for name in ("shop_customers", "order_items"):
        df = raw.table(name)
        rows, got = df.collect(), {r.column_name: r for r in table_profile(df, name).collect()}
        assert list(got) == df.columns
        for c in df.columns:
            values = [r[c] for r in rows if r[c] is not None]
            p, exact = got[c], len(set(values))
            assert (p.total_rows, p.null_rows) == (len(rows), len(rows) - len(values))
            assert p.blank_rows == sum(isinstance(v, str) and not v.strip() for v in values)
            assert abs(p.distinct_values - exact) <= max(2, 0.05 * exact)
            assert p.min_value is None or str(min(values)) == p.min_value or not isinstance(min(values), str)
    empty = table_profile(raw.items.limit(0), "x").collect()
    assert len(empty) == 7 and {(r.total_rows, r.distinct_values, r.max_value) for r in empty} == {(0, 0, None)}


def test_turnover_with_missing_and_negative_counts(spark):
    day = dt.date
    stock = spark.createDataFrame(
        [(1, day(2023, 1, 31), 10), (1, day(2023, 2, 28), None), (1, day(2023, 3, 31), 20), (2, day(2023, 1, 31), -4),
         (2, day(2023, 2, 28), 2), (3, day(2023, 1, 31), 5), (4, day(2023, 1, 31), None), (9, day(2023, 1, 31), 5)],
        "product_id long, count_date date, units_on_hand int")
    products = spark.createDataFrame([(k, "c", Decimal(2)) for k in (1, 2, 3, 4)],
                                     "product_id long, category string, unit_cost decimal(10,2)")
    orders = spark.createDataFrame([(1, day(2023, 5, 1), "shipped"), (2, day(2023, 5, 1), "cancelled")] * 2,
                                   "order_id long, order_date date, order_status string")
    items = spark.createDataFrame([(1, 1, 1, 30), (1, 1, 1, 30), (2, 2, 1, 99), (3, 1, 2, 1)],
                                  "order_item_id long, order_id long, product_id long, quantity int")
    got = {r.product_id: r for r in inventory_turnover(stock, products, orders, items).collect()}
    assert {k: (r.units_sold, r.average_stock, r.turnover, r.slow_rank) for k, r in got.items()} == {
        1: (30, 15, 2, 2), 2: (1, -1, None, None), 3: (0, 5, 0, 1)}
    assert {round(r.category_turnover, 6) for r in got.values()} == {round(31 * 2 / ((15 - 1 + 5) * 2), 6)}
