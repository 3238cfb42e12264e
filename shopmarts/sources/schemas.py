"""Declared schemas of the raw extracts and lookups.

Money is USD ``decimal(10,2)``; timestamps carry no zone and are read as UTC
wall-clock values (``timestamp_ntz``).
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_MONEY = DecimalType(10, 2)

CUSTOMERS = StructType([
    StructField("customer_id", LongType()),
    StructField("email", StringType()),
    StructField("name", StringType()),
    StructField("signup_date", DateType()),
    StructField("segment", StringType()),
    StructField("state", StringType()),
    StructField("country", StringType()),
    StructField("updated_at", TimestampNTZType()),
])

PRODUCTS = StructType([
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("sku", StringType()),
    StructField("category", StringType()),
    StructField("subcategory", StringType()),
    StructField("unit_cost", _MONEY),
    StructField("list_price", _MONEY),
    StructField("is_active", BooleanType()),
    StructField("updated_at", TimestampNTZType()),
])

ORDERS = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("order_date", DateType()),
    StructField("order_status", StringType()),
    StructField("order_total", _MONEY),
    StructField("campaign_id", IntegerType()),
    StructField("created_at", TimestampNTZType()),
    StructField("updated_at", TimestampNTZType()),
])

ORDER_ITEMS = StructType([
    StructField("order_item_id", LongType()),
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", _MONEY),
    StructField("discount", _MONEY),
    StructField("line_total", _MONEY),
])

CAMPAIGNS = StructType([
    StructField("campaign_id", IntegerType()),
    StructField("campaign_name", StringType()),
    StructField("channel", StringType()),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
    StructField("budget", _MONEY),
])

CATEGORIES = StructType([
    StructField("category_id", IntegerType()),
    StructField("category_name", StringType()),
    StructField("category_description", StringType()),
])

RFM_BANDS = StructType([
    StructField("metric", StringType()),
    StructField("score", IntegerType()),
    StructField("min_value", DecimalType(18, 2)),
    StructField("max_value", DecimalType(18, 2)),
    StructField("description", StringType()),
])

STATUS_HISTORY = StructType([
    StructField("order_id", LongType()),
    StructField("order_status", StringType()),
    StructField("changed_at", TimestampNTZType()),
])

ITEM_LOADS = StructType([
    StructField("order_item_id", LongType()),
    StructField("loaded_at", TimestampNTZType()),
])

STOCK_COUNTS = StructType([
    StructField("product_id", LongType()),
    StructField("count_date", DateType()),
    StructField("units_on_hand", IntegerType()),
])

# Stored table name -> declared schema.
RAW_TABLES = {
    "shop_customers": CUSTOMERS,
    "customer_updates": CUSTOMERS,
    "shop_products": PRODUCTS,
    "product_updates": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_item_loads": ITEM_LOADS,
    "order_status_history": STATUS_HISTORY,
    "stock_counts": STOCK_COUNTS,
    "campaign_metadata": CAMPAIGNS,
    "product_categories": CATEGORIES,
    "rfm_thresholds": RFM_BANDS,
}

# The first column of each raw table is its row key.
ROW_KEYS = {name: schema.fields[0].name for name, schema in RAW_TABLES.items()}
