"""Hand-made edge cases for the cleaning rules and the sales fact."""

import datetime as dt
from decimal import Decimal

import pytest

from ordermart import schemas
from ordermart.functions.parse import parse_int, parse_timestamp
from ordermart.functions.text import normalize_text, trim_spaces
from ordermart.operators.conformance import conform
from ordermart.operators.dedupe import Desc, dedupe
from ordermart.plans import dimensions, facts

TS = dt.datetime.fromisoformat


def test_normalize_text_cases(spark):
    values = [" SÃO Paulo ", "1º ﬁm", "d´Oeste", "Øß", None, "São Paulo", "का"]
    df = spark.createDataFrame([(v,) for v in values], "city string")
    out = [r[0] for r in df.select(normalize_text("city")).collect()]
    assert out == ["sao paulo", "1o fim", "d oeste", "øß", None, "sao paulo", "का"]


def test_normalizer_is_idempotent(spark):
    df = spark.createDataFrame([(" SÃO Paulo ",), ("Brasília",)], "c string")
    once = df.select(normalize_text("c").alias("c"))
    twice = once.select(normalize_text("c").alias("c"))
    assert once.collect() == twice.collect()


def test_trim_spaces_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  a b  ",), ("\ta ",), (None,)], "c string")
    assert [r[0] for r in df.select(trim_spaces("c")).collect()] == ["a b", "\ta ", None]


@pytest.mark.parametrize("text,expected", [
    ("2017-03-05 10:00:00", TS("2017-03-05 10:00:00")),
    ("2020-02-30 00:00:00", None), ("2020-01-05", None), ("2020-1-5 01:02:03", None),
    (" 2020-01-05 01:02:03", None), ("2020-01-05 01:02:60", None), ("n/a", None), ("", None), (None, None),
])
def test_parse_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_timestamp("t")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("4", 4), (" 4", 4), ("4 ", 4), ("10", 10), ("x", None), ("4.0", None), ("", None), (None, None),
])
def test_parse_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_int("t")).first()[0] == expected


def test_dedupe_prefers_sorted_first_with_nulls_last(spark):
    # Text compares by code point, so a leading space sorts before any letter.
    rows = [("k", "b", 1), ("k", "a", None), ("k", "a", 2), ("n", None, 5), ("n", "z", 9), ("s", " b", 1), ("s", "a", 0)]
    df = spark.createDataFrame(rows, "id string, city string, v int")
    out = {r.id: (r.city, r.v, r.copies) for r in dedupe(df, ["id"], copies="copies").collect()}
    assert out == {"k": ("a", 2, 3), "n": ("z", 9, 2), "s": (" b", 1, 2)}


def test_dedupe_descending_preference(spark):
    rows = [("r", "o2", TS("2018-01-01 00:00:00")), ("r", "o1", None), ("r", "o3", TS("2018-01-01 00:00:00"))]
    df = spark.createDataFrame(rows, "id string, order_id string, ts timestamp_ntz")
    out = dedupe(df, ["id"], prefer=[Desc("ts"), "order_id"]).first()
    assert out.order_id == "o2"


def test_dedupe_does_not_depend_on_partitioning(spark):
    rows = [(f"k{i % 7}", f"v{(i * 37) % 11}", i % 5 if i % 3 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, a string, b int")
    one = sorted(dedupe(df.coalesce(1), ["id"]).collect())
    many = sorted(dedupe(df.repartition(13), ["id"]).collect())
    assert one == many


def test_customer_dimension_trims_then_dedupes(spark):
    rows = [("c1", "u1", "01234", " b ", " s1 "), ("c1", "u1", "01234", "a", "s1")]
    df = spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)
    out = dimensions.dim_customers(df).collect()
    assert [(r.customer_city, r.customer_state, r.customer_zip_code_prefix) for r in out] == [("a", "s1", "01234")]


def test_product_dimension_translation_rules(spark):
    products = spark.createDataFrame([
        ("p1", "cama", 10, 20, 1, 100, 10, 10, 10),
        ("p2", "nope", 10, 20, 1, 100, 10, 10, 10),
        ("p3", None, None, None, None, 100, 10, 10, 10),
        ("p4", "dup", 1, 2, 3, 4, 5, 6, 7),
    ], schemas.RAW_PRODUCTS)
    translation = spark.createDataFrame([("cama", "bed"), ("dup", "twice"), ("dup", "twice")],
                                        schemas.RAW_CATEGORY_TRANSLATION)
    out = sorted((r.product_id, r.product_category) for r in dimensions.dim_products(products, translation).collect())
    assert out == [("p1", "bed"), ("p2", None), ("p3", None), ("p4", "twice"), ("p4", "twice")]


def test_geography_groups_spellings(spark):
    pts = spark.createDataFrame([
        ("01000", -23.0, -46.0, "São Paulo", "SP"), ("01000", -23.0, -46.0, "São Paulo", "SP"),
        ("01000", -26.0, -49.0, "sao paulo", "SP"), ("01000", -20.0, -40.0, "Osasco", "SP"),
    ], schemas.RAW_GEOLOCATION)
    out = sorted(tuple(r) for r in dimensions.dim_geography(pts).collect())
    assert out == [("01000", "osasco", "SP", -20.0, -40.0), ("01000", "sao paulo", "SP", -24.0, -47.0)]


def _golden_inputs(spark):
    def orders_row(oid, cid, ts):
        return (oid, cid, None, TS(ts) if ts else None, None, None, None, None)

    orders = spark.createDataFrame([
        orders_row("o1", "c1", "2017-03-05 10:00:00"), orders_row("o1", "c1", "2017-03-05 10:00:00"),
        orders_row("o2", "c2", "2017-12-31 23:59:59"), orders_row("o3", "c1", "2017-06-01 08:00:00"),
        orders_row("o4", "c3", "2018-01-01 00:00:00"), orders_row("o5", "c3", None),
    ], schemas.RAW_ORDERS)

    def item(oid, n, price, freight):
        return (oid, n, None, None, None, Decimal(price), Decimal(freight) if freight else None)

    items = spark.createDataFrame([
        item("o1", 1, "10.00", "1.50"), item("o1", 2, "20.10", "2.25"), item("o2", 1, "5.00", None),
        item("o4", 1, "7.00", "0.70"), item("o5", 1, "3.00", "0.30"), item("o9", 1, "99.00", "9.00"),
    ], schemas.RAW_ORDER_ITEMS)
    payments = spark.createDataFrame([
        ("o1", 1, "voucher", None, Decimal("13.85")), ("o1", 2, "voucher", None, Decimal("20.00")),
        ("o4", 1, "card", None, Decimal("7.70")),
    ], schemas.RAW_PAYMENTS)
    reviews = spark.createDataFrame([
        ("r1", "o1", "2", None, None, None, "2017-07-10 09:00:00"),
        ("r1", "o3", "1", None, None, None, "2017-06-09 09:00:00"),
        ("r2", "o1", "3", None, None, None, "n/a"),
        ("r3", "o2", "5", None, None, None, "2018-01-04 12:00:00"),
        ("r3", "o4", "5", None, None, None, "2018-01-04 12:00:00"),
        ("r4", "o2", "x", None, None, None, "2018-01-05 12:00:00"),
    ], schemas.RAW_REVIEWS)
    return orders, items, payments, reviews


def test_golden_sales_fact(spark):
    orders, items, payments, reviews = _golden_inputs(spark)
    out = facts.sales_all_years(orders, items, payments, reviews, [2017, 2018]).drop("order_year", "order_month")
    D = Decimal
    expected = {
        ("o1", "c1", dt.date(2017, 3, 5), D("30.10"), D("3.75"), 2, D("33.85"), 2, 2.5),
        ("o2", "c2", dt.date(2017, 12, 31), D("5.00"), None, 1, None, None, 5.0),
        ("o3", "c1", dt.date(2017, 6, 1), None, None, None, None, None, None),
        ("o4", "c3", dt.date(2018, 1, 1), D("7.00"), D("0.70"), 1, D("7.70"), 1, 5.0),
    }
    assert {tuple(r) for r in out.collect()} == expected
    conformed = {r.order_id: r.review_score for r in conform(out, schemas.FACT_SALES).collect()}
    assert conformed["o1"] == 2


def test_yearly_builds_equal_the_multi_year_build(spark):
    orders, items, payments, reviews = _golden_inputs(spark)
    both = facts.sales_all_years(orders, items, payments, reviews, [2017, 2018])
    each = facts.sales_all_years(orders, items, payments, reviews, [2017]).unionByName(
        facts.sales_all_years(orders, items, payments, reviews, [2018]))
    assert sorted(both.collect()) == sorted(each.collect())


def test_conform_rounds_half_even_and_fails_on_overflow(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (4.5,), (None,)], "review_score double")
    schema = schemas.struct(("review_score", schemas.I))
    assert [r[0] for r in conform(df, schema).collect()] == [2, 4, 4, None]
    big = spark.createDataFrame([(Decimal("123456789.00"),)], "total_price decimal(20,2)")
    with pytest.raises(Exception, match="does not fit"):
        conform(big, schemas.struct(("total_price", schemas.MONEY))).collect()


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from ordermart.jobs import etl

    source = str(data_root / "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(etl.build_fact_sales_year(spark, source).collect())
        reviews_utc = sorted(etl.parse_review_fields(spark, source).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert sorted(etl.build_fact_sales_year(spark, source).collect()) == utc
        assert sorted(etl.parse_review_fields(spark, source).collect()) == reviews_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_timestamp_followed_by_a_line_break_is_malformed(spark):
    from pyspark.sql import functions as F

    from ordermart.functions.parse import parse_timestamp

    texts = ["2017-01-05 10:00:00", "2017-01-05 10:00:00\n", "2017-01-05 10:00:00\r\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.isnull(parse_timestamp("t")).alias("bad")).collect()
    assert [r.bad for r in rows] == [False, True, True]
