"""Table builders: each turns snapshots (or staged data) into one warehouse table, with no I/O."""

from ordermart.plans.dimensions import dim_customers, dim_geography, dim_products, dim_sellers
from ordermart.plans.facts import (
    fact_order_items, fact_orders, fact_payments, fact_reviews, fact_sales, parse_reviews,
    surviving_orders,
)

__all__ = [
    "dim_customers", "dim_sellers", "dim_products", "dim_geography",
    "surviving_orders", "fact_orders", "fact_order_items", "fact_payments", "parse_reviews",
    "fact_reviews", "fact_sales",
]
