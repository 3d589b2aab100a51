"""Dimensions, rebuilt in full from the current snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import normalize_text, trim_spaces
from ordermart.operators.dedupe import dedupe
from ordermart.operators.relations import lookup


def dim_customers(customers: DataFrame) -> DataFrame:
    """Trim U+0020 around city and state, then keep one row per ``customer_id``.

    The survivor sorts first by the other columns after trimming.  The person
    key ``customer_unique_id`` is kept but not deduplicated.
    """
    trimmed = customers.withColumns({
        "customer_city": trim_spaces("customer_city"),
        "customer_state": trim_spaces("customer_state"),
    })
    return dedupe(trimmed, ["customer_id"])


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Trim U+0020 around city and state, then keep one row per ``seller_id``."""
    trimmed = sellers.withColumns({
        "seller_city": trim_spaces("seller_city"),
        "seller_state": trim_spaces("seller_state"),
    })
    return dedupe(trimmed, ["seller_id"])


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product, category swapped for its English name, nine columns.

    An untranslated or NULL category gives NULL and the product stays.  The
    translation table is used as it is, so a category listed twice yields its
    products twice (the key check reports them).
    """
    survivors = dedupe(products, ["product_id"])
    named = lookup(survivors, translation, "product_category_name",
                   "product_category_name_english", "product_category")
    return named.select(
        "product_id", "product_category",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm",
    )


def dim_geography(points: DataFrame) -> DataFrame:
    """Normalise city spellings and average the coordinates per (zip, city, state).

    Points are first reduced to coordinate sums and counts per raw spelling
    (a combinable aggregate), so the Python normaliser sees one row per
    (zip, spelling, state) instead of one per point.  The groups are then merged
    under their canonical city.  Repeated points count each time.
    """
    per_spelling = points.groupBy(
        "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"
    ).agg(
        F.sum("geolocation_lat").alias("lat_sum"),
        F.sum("geolocation_lng").alias("lng_sum"),
        F.count(F.lit(1)).alias("n"),
    )
    canonical = per_spelling.withColumn("city", normalize_text(F.col("geolocation_city")))
    merged = canonical.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        "city",
        F.col("geolocation_state").alias("state"),
    ).agg(F.sum("lat_sum").alias("lat_sum"), F.sum("lng_sum").alias("lng_sum"), F.sum("n").alias("n"))
    return merged.select(
        "zip_code_prefix", "city", "state",
        (F.col("lat_sum") / F.col("n")).alias("latitude"),
        (F.col("lng_sum") / F.col("n")).alias("longitude"),
    )
