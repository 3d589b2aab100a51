"""Marketplace order warehouse built on Spark DataFrames.

Raw order, item, payment, review, customer, seller, product, category and
geolocation snapshots are cleaned, deduplicated and shaped into a star schema:
four dimensions and five facts, loaded one purchase year at a time.  Every
step is a DataFrame-to-DataFrame function, so Catalyst plans the whole job.
"""

__all__ = ["schemas"]
