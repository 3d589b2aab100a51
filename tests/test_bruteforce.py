"""Jobs without a SQL statement, checked against plain-Python brute force on small inputs."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.jobs import quality, reports, sketches
from ordermart.jobs.inputs import Inputs
from ordermart.operators.clipping import sigma_clip
from ordermart.operators.merge import upsert
from ordermart.sources.snapshots import Snapshots, with_arrival_index


@pytest.fixture(scope="module")
def sf01(data_root):
    return str(data_root / "sf0.01")


def test_category_pairs_match_brute_force(spark, sf01):
    items = Inputs(spark, sf01).categorized_items.where(F.col("category").isNotNull()).select(
        "order_id", "category").collect()
    baskets = defaultdict(set)
    for r in items:
        baskets[r.order_id].add(r.category)
    holding = Counter(c for b in baskets.values() for c in b)
    pairs = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    n = len(baskets)
    for min_orders in (1, 2):
        expected = {(a, b): (k, k / n, k / holding[a], k / holding[b]) for (a, b), k in pairs.items() if k >= min_orders}
        got = {(r.category_a, r.category_b): (r.orders, r.support, r.confidence_ab, r.confidence_ba)
               for r in reports.category_pairs_in_orders(spark, sf01, min_orders).collect()}
        assert got.keys() == expected.keys()
        for key, vals in expected.items():
            assert got[key][0] == vals[0] and all(math.isclose(x, y) for x, y in zip(got[key][1:], vals[1:]))


def _clip_brute(points, k=3.0):
    pts = np.array(points, dtype=float)
    rounds = 0
    while True:
        mean, sd = pts.mean(axis=0), pts.std(axis=0)
        far = np.zeros(len(pts), dtype=bool)
        for j in range(2):
            if sd[j] > 0:
                far |= np.abs(pts[:, j] - mean[j]) > k * sd[j]
        if not far.any():
            return pts, rounds
        pts, rounds = pts[~far], rounds + 1


def test_sigma_clip_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for z in range(6):
        n = 40 + 30 * z
        lat = rng.normal(-20, 0.3, n).tolist() + ([10.0, -60.0] if z % 2 else [])
        lng = rng.normal(-45, 0.3, n).tolist() + ([-45.0, 80.0] if z % 2 else [])
        rows += [(f"z{z}", a, b) for a, b in zip(lat, lng)]
    rows += [("same", 1.0, 2.0)] * 5  # zero deviation removes nothing
    df = spark.createDataFrame(rows, "zip string, lat double, lng double")
    kept, rounds = sigma_clip(df, "zip", ["lat", "lng"])
    got_kept = Counter(r.zip for r in kept.collect())
    got_rounds = {r.zip: r.rounds for r in rounds.collect()}
    by_zip = defaultdict(list)
    for z, a, b in rows:
        by_zip[z].append((a, b))
    for z, pts in by_zip.items():
        left, r = _clip_brute(pts)
        assert got_kept[z] == len(left), z
        assert got_rounds.get(z, 0) == r, z


def test_upsert_matches_brute_force(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "k string, v int")
    batch = spark.createDataFrame([("b", 5, 1), ("b", 2, 2), ("c", None, 0), ("d", 4, 3), ("d", 7, 1)],
                                  "k string, v int, seq int")
    got = {tuple(r) for r in upsert(target, batch, ["k"], sequence="seq").collect()}
    assert got == {("a", 1, "kept"), ("b", 2, "unchanged"), ("c", None, "unchanged"), ("d", 4, "inserted")}
    merged = upsert(target, batch, ["k"], sequence="seq").drop("action")
    again = {tuple(r) for r in upsert(merged, batch, ["k"], sequence="seq").collect()}
    assert {r[2] for r in again} <= {"kept", "unchanged"}


VERSION_COLUMNS = ["customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                   "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]


def _version_history_brute(rows):
    versions = defaultdict(list)
    for r in rows:
        row = tuple(r[c] for c in ["order_id"] + VERSION_COLUMNS)
        if row not in versions[r.order_id]:
            versions[r.order_id].append(row)
    expected = set()
    for oid, vs in versions.items():
        if len(vs) < 2:
            continue
        for i, v in enumerate(vs):
            changed = "" if i == 0 else ",".join(
                c for j, c in enumerate(VERSION_COLUMNS) if v[j + 1] != vs[i - 1][j + 1])
            expected.add((oid, i + 1, *v[1:], len(vs), changed))
    return expected


def test_order_version_history_matches_brute_force(spark, sf01):
    orders = with_arrival_index(Snapshots(spark, sf01).orders()).orderBy("arrival").collect()
    got = {tuple(r) for r in quality.order_version_history(spark, sf01).collect()}
    assert got == _version_history_brute(orders)


def test_order_version_history_splits_a_huge_order(spark, tmp_path):
    import datetime as dt

    from ordermart import schemas

    # Made-up orders for the test: "hot" arrives in 300 versions (with exact repeats and NULLs),
    # so its versions span several range partitions.
    base = dt.datetime(2017, 1, 1)
    rows = []
    for i in range(300):
        status = ["created", "approved", "shipped"][i % 3]
        ts = None if i % 17 == 0 else base + dt.timedelta(hours=i)
        rows.append(("hot", f"c{i % 5}", status, ts, None, None, None, base))
        if i % 50 == 0:
            rows.append(rows[-1])
    rows += [("cold", "c1", "delivered", base, None, None, None, base),
             ("cold", "c1", "canceled", base, None, None, None, base),
             ("single", "c2", "delivered", base, None, None, None, base)]
    spark.createDataFrame(rows, schemas.RAW_ORDERS).coalesce(1).write.parquet(str(tmp_path / "shop_orders.parquet"))
    # Keep the small range partitions apart so the huge order really spans several slices.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {tuple(r) for r in quality.order_version_history(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    indexed = with_arrival_index(Snapshots(spark, str(tmp_path)).orders()).orderBy("arrival").collect()
    assert got == _version_history_brute(indexed)
    # 300 rows, the 50-row repeats collapse, and three NULL-time rows repeat an earlier (customer, status)
    assert max(r[1] for r in got if r[0] == "hot") == 297


def test_approximate_counts_within_bounds(spark, sf01):
    inp = Inputs(spark, sf01)
    exact = {(r.order_year, r.order_month): r.n for r in inp.person_orders.groupBy("order_year", "order_month").agg(
        F.countDistinct("customer_unique_id").alias("n")).collect()}
    for r in sketches.approx_distinct_buyers_by_month(spark, sf01).collect():
        assert abs(r.buyers - exact[(r.order_year, r.order_month)]) <= 0.05 * exact[(r.order_year, r.order_month)]
    units = {r.product_id: r.n for r in inp.items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(units.values())
    got = {r.product_id: r.units for r in sketches.approx_top_products(spark, sf01).collect()}
    assert {p for p, n in units.items() if n / total >= 0.002} <= set(got)
    assert all(units[p] / total >= 0.001 and abs(got[p] - units[p]) <= 0.001 * total for p in got)


def test_sample_is_reproducible_and_id_based(spark, sf01):
    a = {r.order_id for r in sketches.stratified_order_sample(spark, sf01, seed=11).collect()}
    b = {r.order_id for r in sketches.stratified_order_sample(spark, sf01, seed=11).collect()}
    c = {r.order_id for r in sketches.stratified_order_sample(spark, sf01, seed=12).collect()}
    assert a == b and a != c
    n = Inputs(spark, sf01).dated_orders.count()
    assert 0 < len(a) < 0.05 * n


def test_distinct_buyers_per_seller_within_bounds(spark, sf01):
    inp = Inputs(spark, sf01)
    buyers = inp.dated_orders.select("order_id", "customer_id").join(
        inp.customers.select("customer_id", "customer_unique_id"), "customer_id")
    exact = {r.seller_id: r.n for r in inp.items.join(buyers, "order_id").groupBy("seller_id").agg(
        F.countDistinct("customer_unique_id").alias("n")).collect()}
    items = {r.seller_id: r.n for r in inp.items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in sketches.approx_distinct_customers_per_seller(spark, sf01).collect():
        n = exact.get(r.seller_id, 0)
        assert r.items == items[r.seller_id]
        assert abs(r.buyers - n) <= (1 if n < 20 else 0.05 * n)


def test_geo_outlier_trim_matches_brute_force_on_snapshot(spark, sf01):
    pts = defaultdict(list)
    for r in Snapshots(spark, sf01).geolocation().select(
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng").collect():
        pts[r[0]].append((r[1], r[2]))
    got = {r.zip_code_prefix: r for r in sketches.geo_outlier_trim(spark, sf01).collect()}
    assert set(got) == set(pts)
    for z, p in pts.items():
        left, rounds = _clip_brute(p)
        r = got[z]
        assert (r.kept, r.dropped, r.rounds) == (len(left), len(p) - len(left), rounds), z
        assert math.isclose(r.latitude, left[:, 0].mean(), abs_tol=1e-9)
        assert math.isclose(r.longitude, left[:, 1].mean(), abs_tol=1e-9)


def _canonical(text):
    import unicodedata
    if text is None:
        return None
    kept = "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.combining(c) == 0)
    return kept.lower().strip()


def test_normalized_cities_match_python(spark, sf01):
    from ordermart.jobs import etl

    raw = Counter(r[0] for r in Snapshots(spark, sf01).geolocation().select("geolocation_city").collect())
    got = {r.city: (r.normalized, r.rows) for r in etl.normalize_geo_cities(spark, sf01).collect()}
    assert got == {c: (_canonical(c), n) for c, n in raw.items()}


def test_geography_rollup_levels_add_up(spark, sf01):
    rows = reports.sales_rollup_geography(spark, sf01).collect()
    total = [r for r in rows if r.level == "total"]
    assert len(total) == 1
    assert sum(r.orders for r in rows if r.level == "city") == total[0].orders
    assert sum(r.orders for r in rows if r.level == "state") == total[0].orders
    cities = {r.city for r in rows if r.level == "city" and r.city is not None}
    assert all(c == _canonical(c) for c in cities)
