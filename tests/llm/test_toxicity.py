"""Toxic words must count whatever their length and however common they are; the words are made up for the test."""

import random

from ordermart.llm import toxicity


def test_short_and_most_common_toxic_words_count(spark):
    pick = random.Random(3)
    letters = "abcdefghijklmnop"
    plain = ["".join(pick.choice(letters) for _ in range(pick.randint(3, 9))) for _ in range(3_000)]
    bad, common = ["zuxy", "wyzzu", "quyzt", "vuxwyz"], "zyxuw"

    def text(toxic: list[str]) -> str:
        words = [pick.choice(plain) for _ in range(80)] + toxic
        pick.shuffle(words)
        return " ".join(words)

    rows = [(text([common, *pick.sample(bad, 2)] if i % 4 == 0 else []), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    single = [(text([word, word]), word) for word in [common, *bad]]
    scores = spark.createDataFrame(single, "text string, word string").select("word", model.score("text").alias("score")).collect()
    assert {r.word for r in scores if r.score >= 0.5} == {common, *bad}
    others = spark.createDataFrame([(text([]),) for _ in range(200)], "text string").select(model.score("text").alias("score")).collect()
    assert sum(r.score >= 0.5 for r in others) <= 4
