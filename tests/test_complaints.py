"""Complaints are told from review texts alone."""

import pytest

from ordermart.jobs import review_text


def area_under_curve(rows):
    """Share of pairs of a poor and a good review in which the poor one has the higher probability."""
    poor, good = ([r.p_low for r in rows if r.low is low] for low in (True, False))
    return sum((p > g) + (p == g) / 2 for p in poor for g in good) / (len(poor) * len(good))


def test_complaints_rank_first(spark, data_root):
    rows = review_text.complaints_from_text(spark, str(data_root / "sf0.01")).collect()
    assert len({r.review_id for r in rows}) == len(rows)
    assert all(0 <= r.p_low <= 1 for r in rows)
    assert area_under_curve(rows) >= 0.9


@pytest.mark.parametrize("years", [(), (1999,)])
def test_no_reviews_to_learn_from(spark, data_root, years):
    scored = review_text.complaints_from_text(spark, str(data_root / "sf0.001"), train_years=years)
    assert [r.p_low for r in scored.select("p_low").distinct().collect()] == [0.5]
