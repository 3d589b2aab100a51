"""Erasing personal data of inactive buyers, and keeping it erased."""

import datetime as dt

import pytest

from ordermart.jobs import accounting, erasure, loads

CUTOFF = "2017-10-01 00:00:00"


@pytest.fixture(scope="module")
def loaded(spark, data_root, tmp_path_factory):
    source, target = str(data_root / "sf0.001"), str(tmp_path_factory.mktemp("erasure"))
    loads.load_years(spark, source, target, range(2016, 2019), "report")
    return source, target


def stored(wh, table):
    return sorted((r.asDict() for r in wh.read_table(table).collect()), key=lambda r: repr((r.get("review_id"), r.get("order_id"), r.get("customer_id"))))


def expected_rows(customers, orders, reviews):
    """What must be stored after the erasure, in plain Python."""
    person = {c["customer_id"]: c["customer_unique_id"] for c in customers}
    last = {}
    for o in orders:
        who = person.get(o["customer_id"])
        if who is not None:
            last[who] = max(last.get(who, dt.datetime.min), o["order_purchase_timestamp"])
    gone = {who for who, at in last.items() if at < dt.datetime.fromisoformat(CUTOFF)}
    theirs = {o["order_id"] for o in orders if person.get(o["customer_id"]) in gone}
    hide = lambda row, columns, erased: row | dict.fromkeys(columns) if erased else row
    return ([hide(c, loads.ERASABLE["dim_customers"][1], c["customer_unique_id"] in gone) for c in customers],
            [hide(r, loads.ERASABLE["fact_reviews"][1], r["order_id"] in theirs) for r in reviews])


def test_missing_stored_rows_are_reported(spark, loaded, tmp_path):
    source, _ = loaded
    loads.load_years(spark, source, str(tmp_path), [2016, 2018], "report")
    with pytest.raises(accounting.UnaccountedRowsError, match="order_items 2017: [0-9]+ rows to load, 0 stored"):
        accounting.account_for_raw_rows(spark, source, target=str(tmp_path))
