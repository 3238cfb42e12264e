"""Building the whole warehouse, or bringing a published one up to date.

Both write every table once and derive later ones from what was stored: order
lines are read from the extracts a single time, then the staged lines and orders
feed the facts and marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions import counted_order
from shopmarts.operators import aggregates, history, marts, staging, star
from shopmarts.settings import AS_OF, CALENDAR_END, CALENDAR_START
from shopmarts.sources.published import Build
from shopmarts.sources.raw import RawTables
from shopmarts.sources.sinks import stored_step

FACT_ORDER_COLUMNS = ["order_id", "customer_key", "date_key", "order_date", "order_status",
                      "order_total", "campaign_id", "created_at"]
CUSTOMER_HISTORY_COLUMNS = ["customer_id", "email", "name", "signup_date", "segment", "state",
                            "country", "updated_at"]
PRODUCT_HISTORY_COLUMNS = ["product_id", "product_name", "sku", "category", "subcategory",
                           "unit_cost", "list_price", "is_active", "updated_at"]
#: The tables that analysts use.
READER_TABLES = ["dim_customers", "dim_products", "dim_date", "fact_orders", "fact_order_items",
                 "customer_analytics", "product_performance", "orders_daily", "orders_weekly",
                 "orders_monthly", "marketing_attribution"]


def by_date(fact: DataFrame) -> DataFrame:
    """Sort each file of a fact by date and order.

    The sort is local to each write task (no extra shuffle), and it makes the
    minimum and maximum of each Parquet row group tight, so readers that filter
    on a date range or on late order ids skip most of the file.
    """
    return fact.sortWithinPartitions("order_date", "order_id")


def fact_lines(raw: RawTables, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Fact rows of staged lines, given staged orders."""
    known = star.known_customer_orders(orders, raw.customers)
    return star.fact_line_rows(lines, known, raw.products, None)


def write_marts(build: Build, raw: RawTables, lines: DataFrame, orders: DataFrame,
                as_of: dt.date = AS_OF, start: dt.date = CALENDAR_START,
                end: dt.date = CALENDAR_END) -> None:
    """Dimensions, order fact and marts from the staged lines and orders."""
    counted = orders.filter(counted_order())
    spine = F.broadcast(star.date_spine(build.spark, start, end))
    build.write("dim_date", star.dim_date(spine), stamp=False)
    build.write("dim_customers", star.dim_customers(raw.customers, orders))
    build.write("dim_products", star.dim_products(raw.products))
    facts = star.fact_orders(orders, raw.customers, start, end)
    build.write("fact_orders", by_date(facts.select(*FACT_ORDER_COLUMNS)))
    customers = build.write("customer_analytics", marts.customer_analytics(
        raw.customers, aggregates.customer_order_totals(counted, as_of), raw.rfm_bands))
    sales = marts.product_sales(raw.products, aggregates.stored_sales_totals(lines, counted, raw.products))
    build.write("product_performance", marts.product_performance(stored_step(sales, "product_sales")))
    daily = build.write("orders_daily", marts.orders_daily(spine, aggregates.daily_order_totals(counted)))
    build.write("orders_weekly", marts.orders_weekly(daily))
    build.write("orders_monthly", marts.orders_monthly(daily))
    build.write("marketing_attribution", marts.marketing_attribution(
        raw.campaigns, facts, customers.select("customer_id", "lifetime_value"), as_of))


def build_warehouse(build: Build, raw: RawTables, as_of: dt.date = AS_OF) -> None:
    """Write all tables anew: lookups, staged tables, dimensions, facts and marts."""
    build.write("product_categories", raw.categories, stamp=False)
    build.write("campaign_metadata", raw.campaigns, stamp=False)
    build.write("rfm_thresholds", raw.rfm_bands, stamp=False)
    build.write("stg_customers", staging.stage_customers(raw.customers))
    build.write("stg_products", staging.stage_products(raw.products))
    lines = build.write("stg_order_items", staging.stage_order_items(raw.items, raw.products))
    orders = build.write("stg_orders", staging.value_orders(raw.orders, staging.line_totals(lines)))
    build.write("fact_order_items", by_date(fact_lines(raw, lines, orders)))
    write_marts(build, raw, lines, orders, as_of)


def load_new_orders(build: Build, raw: RawTables) -> DataFrame:
    """Add the lines of orders above the fact's highest order id to the stored line fact.

    The highest id is one number read from the fact.  It filters the scan of
    the order lines before they are deduplicated, and stored rows stay as they
    are.  Lines that arrive late for an older order are left out;
    :func:`refresh_warehouse` finds those, too.
    """
    items = raw.items
    if "fact_order_items" in build.folders:
        high = build.table("fact_order_items").agg(F.max("order_id")).first()[0]
        if high is not None:
            items = items.filter(F.col("order_id") > F.lit(high))
    facts = fact_lines(raw, staging.distinct_items(items), staging.distinct_orders(raw.orders))
    build.write("fact_order_items", by_date(facts), extend=True)
    return build.table("fact_order_items")


def continue_snapshot(build: Build, name: str, master: DataFrame, changes: DataFrame, key: str,
                      columns: list[str]) -> int:
    """Apply a change feed to the stored type-2 history ``name`` and return how many versions it opened.

    Closed versions never change, so they only gain files; the open ones, one
    for each key, are written anew if the feed changed any.  The first run
    opens a version for each row of ``master``.  A feed applied before changes
    nothing.
    """
    closed, still_open = f"{name}_closed", f"{name}_open"
    added = 0
    if still_open not in build.folders:
        first = build.write(still_open, history.changed_versions(None, master, key, "updated_at", columns),
                            stamp=False)
        added = first.count()
    current = build.table(still_open)
    changed = stored_step(history.changed_versions(current, changes, key, "updated_at", columns), name)
    ended = changed.filter(f"{history.VALID_TO} is not null")
    # Every change row but the one that closes a known key's version opens a version.
    opened = changed.join(current.select(key, history.VALID_FROM), [key, history.VALID_FROM], "left_anti").count()
    if opened:
        build.write(closed, ended, extend=True, stamp=False)
        build.write(still_open, current.join(changed.select(key), key, "left_anti").unionByName(
            changed.filter(f"{history.VALID_TO} is null")), stamp=False)
    build.combine(name, [closed, still_open])
    return added + opened


def arrived(items: DataFrame, loads: DataFrame, since: dt.datetime | None,
            until: dt.datetime | None) -> DataFrame:
    """Order lines loaded in ``[since, until)``; without ``until`` also those without a load time.

    Line ids grow with arrival, so the smallest id of the period becomes a
    filter of the scan, which then skips the files of earlier lines.
    """
    window = loads
    if since is not None:
        window = window.filter(F.col("loaded_at") >= F.lit(since))
    if until is not None:
        window = window.filter(F.col("loaded_at") < F.lit(until))
    low = window.agg(F.min("order_item_id")).first()[0]
    found = items.filter(F.col("order_item_id") >= F.lit(low).cast("bigint")).join(
        window.select("order_item_id"), "order_item_id", "left_semi")
    if until is None:
        never = items.join(loads.filter("loaded_at is not null").select("order_item_id"), "order_item_id", "left_anti")
        found = found.unionByName(never)
    return found


def not_stored(rows: DataFrame, build: Build, table: str, key: str) -> DataFrame:
    """The rows whose key the table lacks; only its key column is read."""
    if table not in build.folders:
        return rows
    known = build.table(table).select(key).join(rows.select(key), key, "left_semi")
    return rows.join(known, key, "left_anti")


def refresh_warehouse(build: Build, raw: RawTables, until: dt.datetime | None = None,
                      as_of: dt.date = AS_OF) -> dict[str, int]:
    """Continue the published warehouse with all that arrived before ``until`` (default: everything).

    Order lines are known from their ``loaded_at``, orders from ``created_at``
    and changes from ``updated_at``.  Lines that arrived since the last run are
    added to the staged lines, and to the fact together with earlier lines
    whose order came late; no stored line is written again.  Histories are
    continued, dimensions and marts follow from the staged tables.  Returns the
    rows added to the line fact and to both histories; a repeated run adds none.
    """
    since, loads = build.base.known_until, raw.table("order_item_loads")
    known = raw.orders if until is None else raw.orders.filter(F.col("created_at") < F.lit(until))
    known = staging.distinct_orders(known)

    fresh = not_stored(arrived(raw.items, loads, since, until), build, "stg_order_items", "order_item_id")
    earlier = build.table("stg_order_items") if "stg_order_items" in build.folders else None
    fresh = build.write("stg_order_items", staging.stage_order_items(fresh, raw.products), extend=True)
    lines = build.table("stg_order_items")
    orders = build.write("stg_orders", staging.value_orders(known, staging.line_totals(lines)))

    if earlier is not None:
        late = known.select("order_id", "created_at").filter(F.col("created_at") >= F.lit(since))
        waiting = earlier.join(late.select("order_id"), "order_id", "left_semi")
        fresh = fresh.unionByName(not_stored(waiting, build, "fact_order_items", "order_item_id"))
    added = {"fact_order_items": build.write("fact_order_items", by_date(fact_lines(raw, fresh, orders)),
                                             extend=True).count()}

    for name, master, changes, key, columns in (
            ("customer_snapshot", raw.customers, raw.customer_updates, "customer_id", CUSTOMER_HISTORY_COLUMNS),
            ("product_snapshot", raw.products, raw.product_updates, "product_id", PRODUCT_HISTORY_COLUMNS)):
        if until is not None:
            changes = changes.filter(F.col("updated_at") < F.lit(until))
        added[name] = continue_snapshot(build, name, master, changes, key, columns)

    write_marts(build, raw, lines, orders, as_of)
    build.known_until = until or min(filter(None, (
        loads.agg(F.max("loaded_at")).first()[0], raw.orders.agg(F.max("created_at")).first()[0])), default=None)
    return added
