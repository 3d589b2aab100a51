"""Reusable DataFrame operators the table builders are composed from."""

from ordermart.operators.dedupe import Desc, dedupe, survivor_key
from ordermart.operators.relations import attach_parent, join_rollups, lookup
from ordermart.operators.rollups import centroids, item_totals, payment_totals, review_average
from ordermart.operators.conformance import conform, key_violations
from ordermart.operators.merge import latest_per_key, upsert

__all__ = [
    "Desc", "dedupe", "survivor_key", "attach_parent", "join_rollups", "lookup",
    "centroids", "item_totals", "payment_totals", "review_average",
    "conform", "key_violations", "latest_per_key", "upsert",
]
