"""Declared schemas of the raw retail extracts.

Every column is nullable so that malformed rows reach the data-quality
audit instead of failing the read. Money is decimal(18,2), dates are
``date`` and feed timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

STORES = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("size_sqm", T.IntegerType()),
    T.StructField("opening_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("vendor_id", T.StringType()),
    T.StructField("cost", MONEY),
])

VENDOR_MASTER = T.StructType([
    T.StructField("vendor_id", T.StringType()),
    T.StructField("vendor_name", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("country", T.StringType()),
])

STORE_PROMOTIONS = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

COST_CHANGES = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("old_cost", MONEY),
    T.StructField("new_cost", MONEY),
    T.StructField("effective_date", T.DateType()),
    T.StructField("changed_at", T.TimestampType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("total_amount", MONEY),
    T.StructField("loyalty_card", T.BooleanType()),
    T.StructField("status", T.StringType()),
])

TRANSACTION_ITEMS = T.StructType([
    T.StructField("transaction_item_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("was_on_promo", T.BooleanType()),
])

SALE_EVENTS = T.StructType([
    T.StructField("transaction_item_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("loyalty_card", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("was_on_promo", T.BooleanType()),
    T.StructField("total_amount", MONEY),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

# Raw table name -> declared schema, in load order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "stores": STORES,
    "products": PRODUCTS,
    "vendor_master": VENDOR_MASTER,
    "store_promotions": STORE_PROMOTIONS,
    "cost_changes": COST_CHANGES,
    "transactions": TRANSACTIONS,
    "transaction_items": TRANSACTION_ITEMS,
    "sale_events": SALE_EVENTS,
}
