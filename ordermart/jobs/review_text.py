"""What review messages say."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import normalize_text
from ordermart.jobs.inputs import Inputs, strip_white
from ordermart.plans import facts
from ordermart.sources.workspace import materialize

#: Reviews with a lower score are poor.
GOOD_SCORE = 3


def words_of(text: Column) -> Column:
    """The distinct words of a text: its longest runs of letters, without accents and in lower case."""
    return F.array_distinct(F.regexp_extract_all(normalize_text(text), F.lit(r"\p{L}+"), F.lit(0)))


def poor_review_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every word in review messages, how many reviews hold it and how much likelier these are to be poor.

    lift compares the share of poor reviews among those with the word to the share among all reviews that have a score and a
    message.  It is above 1 for what unhappy buyers write about, and NULL when no review is poor.
    """
    inp = Inputs(spark, source_dir)
    reviews = facts.fact_reviews(inp.snap.reviews(), inp.dated_orders).where("review_score is not null and review_comment_message is not null")
    rated = reviews.select("review_comment_message", (F.col("review_score") < GOOD_SCORE).cast("int").alias("low"))
    overall = rated.agg(F.avg("low")).scalar()  # one row
    words = rated.select("low", F.explode(words_of(F.col("review_comment_message"))).alias("word"))
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews"))
    share = F.col("low_reviews") / F.col("reviews")
    return counted.withColumns({"low_share": share, "lift": F.try_divide(share, overall)})


def complaints_from_text(spark: SparkSession, source_dir: str, train_years=(2016, 2017), score_year: int = 2018) -> DataFrame:
    """How likely each review with a message is a complaint, told from its title and message alone.

    Learns which words go with poor scores from the reviews of orders bought in `train_years`, and scores those of
    `score_year`, also where the buyer gave no score (low is NULL there).  Where the earlier reviews are all poor or all
    good, or there are none, every review gets the same probability.
    """
    inp = Inputs(spark, source_dir)
    written = facts.fact_reviews(inp.snap.reviews(), inp.dated_orders).where(strip_white("review_comment_message") != "")
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    reviews = materialize(written.where(F.col("order_year").isin(*train_years, score_year)).select(
        "review_id", "order_year", (F.col("review_score") < GOOD_SCORE).alias("low"), words_of(text).alias("words")), "review-words")
    reviews = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 18, binary=True).transform(reviews)
    train = reviews.where(F.col("order_year").isin(*train_years) & F.col("low").isNotNull()).select(
        "features", F.col("low").cast("double").alias("label"))
    scored = reviews.where(F.col("order_year") == score_year)
    rated, poor = train.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < poor < rated:
        model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
        scored = model.transform(scored).withColumn("p_low", vector_to_array("probability")[1])
    else:
        scored = scored.withColumn("p_low", F.lit((poor + 1) / (rated + 2)))
    return scored.select("review_id", "low", "p_low")
