"""Forecasts against naive ones, and words of poor reviews against plain Python."""

import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.jobs.forecasts import forecast_category_sales, forecast_months
from ordermart.jobs.inputs import Inputs
from ordermart.jobs.review_text import poor_review_words, words_of
from ordermart.plans import facts


@pytest.mark.parametrize("scale, most", [("sf0.01", 0.95), ("sf0.1", 0.6)])
def test_forecasts_beat_the_mean(spark, data_root, scale, most):
    source = str(data_root / scale)
    found = forecast_category_sales(spark, source).toPandas()
    items = Inputs(spark, source).categorized_items.groupBy("category", "order_year", "order_month").count().toPandas()
    known = items[items.order_year * 100 + items.order_month <= 201809]
    means = (known.groupby("category", dropna=False)["count"].sum() / 33).rename("mean").reset_index()
    both = found.merge(means, on="category")
    assert len(both) == len(found) == 3 * len(means)
    sold = items.set_index(["category", "order_year", "order_month"])["count"].to_dict()
    assert all(r.actual == sold.get((r.category, r.order_year, r.order_month), 0) for r in found.dropna().itertuples())
    assert (found.predicted >= 0).all()
    assert (both.predicted - both.actual).abs().sum() <= most * (both["mean"] - both.actual).abs().sum()


def test_forecast_of_small_series(spark):
    line = [("a", m, 2 * m) for m in range(1, 11)] + [(None, m, m) for m in range(1, 11)] + [("late", 11, 5), ("a", 12, 7)]
    found = forecast_months(spark.createDataFrame(line, "kind string, month int, n long"), "kind", 10, 2).collect()
    assert {(r.kind, r.month): (r.actual, round(r.predicted, 6)) for r in found} == {
        ("a", 11): (0, 22.0), ("a", 12): (7, 24.0), (None, 11): (0, 11.0), (None, 12): (0, 12.0)}
    falling = spark.createDataFrame([("a", 1, 9), ("a", 2, 1)], "kind string, month int, n long")
    assert [r.predicted for r in forecast_months(falling, "kind", 2).collect()] == [0.0] * 3
    single = spark.createDataFrame([("a", 1, 4)], "kind string, month int, n long")
    assert [r.predicted for r in forecast_months(single, "kind", 1).collect()] == [4.0] * 3
    assert forecast_months(single.limit(0), "kind", 1).count() == 0


def words(text: str) -> set[str]:
    plain = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).lower().strip()
    return set("".join(c if unicodedata.category(c)[0] == "L" else " " for c in plain).split())


def test_words(spark):
    texts = ["Não gostei, NÃO!", "Não", "péssimo2ruim\r\nruim 😀", "", "12 !", "ﬁm do ÀÉÎ", "日本 語"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", words_of(F.col("t")).alias("w")).collect()
    assert all(set(r.w) == words(r.t) and len(r.w) == len(set(r.w)) for r in found)


def test_words_of_poor_reviews(spark, data_root):
    source = str(data_root / "sf0.01")
    inp = Inputs(spark, source)
    reviews = [r for r in facts.fact_reviews(inp.snap.reviews(), inp.dated_orders).collect()
               if r.review_score is not None and r.review_comment_message is not None]
    every, low = Counter(), Counter()
    for r in reviews:
        every.update(words(r.review_comment_message))
        low.update(words(r.review_comment_message) if r.review_score < 3 else ())
    overall = sum(r.review_score < 3 for r in reviews) / len(reviews)
    found = {r.word: r for r in poor_review_words(spark, source).collect()}
    assert found.keys() == every.keys()
    for word, r in found.items():
        assert (r.reviews, r.low_reviews) == (every[word], low[word])
        assert r.lift == pytest.approx(low[word] / every[word] / overall)
        assert re.fullmatch(r"\w+", word)
