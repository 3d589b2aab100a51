"""Declared schemas of the raw snapshots, the staged datasets and the warehouse.

Raw snapshots keep ids and zip prefixes as text (a zip such as 01234 must not
turn into the integer 1234), timestamps as wall-clock ``timestamp_ntz`` and
money as ``decimal(10,2)`` so sums are exact in cents.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS, DT = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType(), DateType()

# ---------------------------------------------------------------- raw snapshots
RAW_ORDERS = struct(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)
RAW_ORDER_ITEMS = struct(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
)
RAW_PAYMENTS = struct(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", MONEY),
)
RAW_REVIEWS = struct(
    ("review_id", S), ("order_id", S), ("review_score", S), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
)
RAW_CUSTOMERS = struct(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S),
)
RAW_SELLERS = struct(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
)
# "lenght" is the snapshot's own spelling; the dimension renames it.
RAW_PRODUCTS = struct(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
    ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
    ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
)
RAW_CATEGORY_TRANSLATION = struct(
    ("product_category_name", S), ("product_category_name_english", S),
)
RAW_GEOLOCATION = struct(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S),
)

# Snapshot name -> declared schema.  The names are the file names the loader reads.
RAW = {
    "shop_orders": RAW_ORDERS,
    "order_items": RAW_ORDER_ITEMS,
    "order_payments": RAW_PAYMENTS,
    "order_reviews": RAW_REVIEWS,
    "shop_customers": RAW_CUSTOMERS,
    "shop_sellers": RAW_SELLERS,
    "shop_products": RAW_PRODUCTS,
    "category_translation": RAW_CATEGORY_TRANSLATION,
    "geolocation": RAW_GEOLOCATION,
}

PERIOD = (("order_year", I), ("order_month", I))

# ---------------------------------------------------------------- staged datasets
STAGED_ORDERS = struct(*[(f.name, f.dataType) for f in RAW_ORDERS], ("order_date", DT), *PERIOD)
STAGED_ORDER_ITEMS = struct(*[(f.name, f.dataType) for f in RAW_ORDER_ITEMS], *PERIOD)
STAGED_PAYMENTS = struct(
    *[(f.name, f.dataType) for f in RAW_PAYMENTS], ("order_purchase_timestamp", TS), *PERIOD
)
STAGED_REVIEWS = struct(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
    *PERIOD,
)
STAGED_FACT_SALES = struct(
    ("order_id", S), ("customer_id", S), ("order_date", DT),
    ("total_price", MONEY_SUM), ("total_freight_value", MONEY_SUM), ("item_count", L),
    ("total_payment_value", MONEY_SUM), ("payment_method_count", L), ("review_score", D),
    *PERIOD,
)

# ---------------------------------------------------------------- warehouse tables
DIM_CUSTOMERS = RAW_CUSTOMERS
DIM_SELLERS = RAW_SELLERS
DIM_PRODUCTS = struct(
    ("product_id", S), ("product_category", S), ("product_name_length", I),
    ("product_description_length", I), ("product_photos_qty", I), ("product_weight_g", I),
    ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
)
DIM_GEOGRAPHY = struct(
    ("zip_code_prefix", S), ("city", S), ("state", S), ("latitude", D), ("longitude", D),
)
FACT_ORDERS = RAW_ORDERS
FACT_ORDER_ITEMS = RAW_ORDER_ITEMS
FACT_PAYMENTS = struct(*[(f.name, f.dataType) for f in RAW_PAYMENTS], ("order_purchase_timestamp", TS))
FACT_REVIEWS = struct(*[(f.name, f.dataType) for f in STAGED_REVIEWS.fields[:7]])
FACT_SALES = struct(
    ("order_id", S), ("customer_id", S), ("order_date", DT),
    ("total_price", MONEY), ("total_freight_value", MONEY), ("item_count", I),
    ("total_payment_value", MONEY), ("payment_method_count", I), ("review_score", I),
)

# Warehouse table -> (schema, declared primary key).  An empty key means none.
WAREHOUSE = {
    "dim_customers": (DIM_CUSTOMERS, ("customer_id",)),
    "dim_sellers": (DIM_SELLERS, ("seller_id",)),
    "dim_products": (DIM_PRODUCTS, ("product_id",)),
    "dim_geography": (DIM_GEOGRAPHY, ()),
    "fact_orders": (FACT_ORDERS, ("order_id",)),
    "fact_order_items": (FACT_ORDER_ITEMS, ("order_id", "order_item_id")),
    "fact_payments": (FACT_PAYMENTS, ()),
    "fact_reviews": (FACT_REVIEWS, ("review_id",)),
    "fact_sales": (FACT_SALES, ("order_id",)),
}
DIMENSIONS = ("dim_customers", "dim_sellers", "dim_products", "dim_geography")
FACTS = ("fact_orders", "fact_order_items", "fact_payments", "fact_reviews", "fact_sales")

# Fact table -> (staging dataset name, staged schema).
STAGING = {
    "fact_orders": ("orders", STAGED_ORDERS),
    "fact_order_items": ("order_items_enriched", STAGED_ORDER_ITEMS),
    "fact_payments": ("payments_enriched", STAGED_PAYMENTS),
    "fact_reviews": ("reviews_enriched", STAGED_REVIEWS),
    "fact_sales": ("fact_sales", STAGED_FACT_SALES),
}


def same_shape(actual: StructType, declared: StructType) -> bool:
    """Column names and types agree, in order; nullability is not compared."""
    return [(f.name, f.dataType) for f in actual.fields] == [
        (f.name, f.dataType) for f in declared.fields
    ]
