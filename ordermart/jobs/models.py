"""Models trained with Spark ML on features built by DataFrame plans.

Feature tables hold one row per order or person; fitting and scoring are
distributed Spark ML stages, so nothing is collected to the driver but the
fitted coefficients and cluster centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.geo import haversine_km
from ordermart.functions.time import days_between, hours_between
from ordermart.jobs.inputs import Inputs, state_code
from ordermart.jobs.reports import customer_rfm
from ordermart.sources.workspace import CODEC, materialize

TRAIN_YEARS = (2016, 2017)
SCORE_YEAR = 2018
SEED = 7


# ---------------------------------------------------------------- clustering
def kmeans_geo_clusters(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """Cluster customers by the centre of their zip prefix into ``k`` delivery regions.

    Customers whose zip has no geolocation point get no cluster and are left
    out.  Output: customer_id, zip prefix, coordinates, cluster and the
    distance in km to the cluster centre.
    """
    inp = Inputs(spark, source_dir)
    located = inp.customers.select("customer_id", "customer_zip_code_prefix").join(
        inp.zip_centres.select(F.col("zip").alias("customer_zip_code_prefix"),
                               F.col("lat").alias("latitude"), F.col("lng").alias("longitude")),
        "customer_zip_code_prefix")
    assembled = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(located)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(assembled)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre_lat double, centre_lng double")
    scored = model.transform(assembled).join(centres, "cluster")
    return scored.select(
        "customer_id", "customer_zip_code_prefix", "latitude", "longitude", "cluster",
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("centre_lat"), F.col("centre_lng")).alias("km_to_centre"))


def customer_segments_kmeans(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Segment buyers on log-scaled, standardised recency, frequency and spend."""
    rfm = customer_rfm(spark, source_dir).withColumn(
        "spend", F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)))
    feats = rfm.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.col("spend")).alias("m"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
    ])
    scored = pipeline.fit(feats).transform(feats)
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary", "avg_review", "segment")


# ---------------------------------------------------------------- poor review classifier
def _order_features(inp: Inputs) -> DataFrame:
    """Order and delivery facts per dated order (never review data); times on a logarithmic scale, however long."""
    scaled = lambda time: F.signum(time) * F.log1p(F.abs(time))
    o = inp.dated_orders
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    delay = days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    took = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    promised = days_between("order_purchase_timestamp", "order_estimated_delivery_date")
    approval = hours_between("order_purchase_timestamp", "order_approved_at")
    sales = inp.sales.select("order_id", "total_price", "total_freight_value", "item_count",
                             "total_payment_value", "payment_method_count")
    sellers = inp.items.groupBy("order_id").agg(F.countDistinct("seller_id").alias("sellers"))
    base = o.join(sales, "order_id", "left").join(sellers, "order_id", "left")
    return base.select(
        "order_id", "order_year", "order_status",
        F.when(delivered, 0.0).otherwise(1.0).alias("undelivered"),
        F.when(delivered, scaled(delay)).otherwise(0.0).alias("delay_days"),
        F.when(delivered & (delay > 0), 1.0).otherwise(0.0).alias("late"),
        F.when(delivered, scaled(took)).otherwise(0.0).alias("delivery_days"),
        F.coalesce(promised, F.lit(0.0)).alias("promised_days"),
        F.coalesce(scaled(approval), F.lit(-1.0)).alias("approval_hours"),
        F.log1p(F.coalesce(F.col("total_price").cast("double"), F.lit(0.0))).alias("log_price"),
        F.log1p(F.coalesce(F.col("total_freight_value").cast("double"), F.lit(0.0))).alias("log_freight"),
        F.coalesce(F.col("item_count").cast("double"), F.lit(0.0)).alias("items"),
        F.coalesce(F.col("sellers").cast("double"), F.lit(0.0)).alias("sellers"),
        F.coalesce(F.col("payment_method_count").cast("double"), F.lit(0.0)).alias("payments"),
        (F.coalesce(F.col("total_payment_value"), F.lit(0)) - F.coalesce(F.col("total_price"), F.lit(0))
         - F.coalesce(F.col("total_freight_value"), F.lit(0))).cast("double").alias("paid_gap"),
    )


CLASSIFIER_NUMERIC = ["undelivered", "delay_days", "late", "delivery_days", "promised_days",
                      "approval_hours", "log_price", "log_freight", "items", "sellers", "payments", "paid_gap"]


def review_score_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that an order gets a score below 3, trained on 2016-2017, scored on 2018.

    Labels come from the sales fact's mean review score; features come only
    from order, delivery, item and payment facts.
    """
    inp = Inputs(spark, source_dir)
    labels = inp.sales.where(F.col("review_score").isNotNull()).select(
        "order_id", (F.col("review_score") < 3).alias("low"))
    data = _order_features(inp).join(labels, "order_id").withColumn("label", F.col("low").cast("double"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="order_status", outputCol="status_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["status_ix"], outputCols=["status_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=CLASSIFIER_NUMERIC + ["status_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(data.where(F.col("order_year").isin(list(TRAIN_YEARS))))
    scored = model.transform(data.where(F.col("order_year") == SCORE_YEAR))
    return scored.select("order_id", "low", vector_to_array("probability")[1].alias("p_low"))


# ---------------------------------------------------------------- delivery time regressor
def _purchase_time_features(inp: Inputs) -> DataFrame:
    """What is known when an order is placed: places, distance, goods, money, payment and time."""
    z = inp.zip_centres
    customers = inp.customers.select("customer_id", "customer_zip_code_prefix",
                                     state_code("customer_state").alias("customer_state")).join(
        z.select(F.col("zip").alias("customer_zip_code_prefix"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")),
        "customer_zip_code_prefix", "left")
    sellers = inp.sellers.select("seller_id", "seller_zip_code_prefix",
                                 state_code("seller_state").alias("seller_state")).join(
        z.select(F.col("zip").alias("seller_zip_code_prefix"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")),
        "seller_zip_code_prefix", "left")
    products = inp.snap.products().groupBy("product_id").agg(
        F.max("product_weight_g").alias("weight"),
        F.max(F.col("product_length_cm").cast("double") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume"))
    orders = inp.dated_orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_year")
    lines = (inp.items.select("order_id", "seller_id", "product_id", "price", "freight_value")
             .join(orders.select("order_id", "customer_id"), "order_id")
             .join(customers, "customer_id", "left").join(sellers, "seller_id", "left")
             .join(products, "product_id", "left")
             .withColumn("km", haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))))
    per_order = lines.groupBy("order_id").agg(
        F.max("km").alias("km"), F.avg("km").alias("avg_km"),
        F.count(F.lit(1)).alias("items"), F.countDistinct("seller_id").alias("sellers"),
        F.sum(F.col("price").cast("double")).alias("price"),
        F.sum(F.coalesce(F.col("freight_value"), F.lit(0)).cast("double")).alias("freight"),
        F.sum(F.coalesce(F.col("weight"), F.lit(0))).cast("double").alias("weight"),
        F.sum(F.coalesce(F.col("volume"), F.lit(0))).cast("double").alias("volume"),
        F.min("seller_state").alias("seller_state"),
        F.max(F.when(F.col("seller_state") == F.col("customer_state"), 1.0).otherwise(0.0)).alias("same_state"),
    )
    pay = inp.snap.payments().groupBy("order_id").agg(
        F.max(F.when(F.col("payment_type") == "boleto", 1.0).otherwise(0.0)).alias("boleto"),
        F.max("payment_installments").cast("double").alias("installments"))
    ts = F.col("order_purchase_timestamp")
    base = orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left").join(
        per_order, "order_id", "left").join(pay, "order_id", "left")
    return base.select(
        "order_id", "order_year", F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
        F.coalesce("km", F.lit(-1.0)).alias("km"), F.coalesce("avg_km", F.lit(-1.0)).alias("avg_km"),
        *[F.coalesce(c, F.lit(0.0)).cast("double").alias(c) for c in
          ("items", "sellers", "price", "freight", "weight", "volume", "same_state", "boleto", "installments")],
        F.month(ts).cast("double").alias("month"), F.dayofweek(ts).cast("double").alias("weekday"),
        F.hour(ts).cast("double").alias("hour"),
    )


REGRESSOR_NUMERIC = ["km", "avg_km", "items", "sellers", "price", "freight", "weight", "volume",
                     "same_state", "boleto", "installments", "month", "weekday", "hour"]


def delivery_days_regressor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted days from purchase to delivery, trained on 2016-2017, scored on 2018's delivered orders."""
    inp = Inputs(spark, source_dir)
    target = inp.delivered_orders.where(
        F.col("order_delivered_customer_date") >= F.col("order_purchase_timestamp")).select(
        "order_id", days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("actual"))
    # stored, since fitting passes over the features several times
    data = materialize(_purchase_time_features(inp).join(target, "order_id"), "delivery-features", ["order_year"], CODEC)
    train = data.where(F.col("order_year").isin(list(TRAIN_YEARS)))
    states = StringIndexer(inputCols=["customer_state", "seller_state"], outputCols=["c_state_ix", "s_state_ix"],
                           handleInvalid="keep").fit(train)
    most = max(len(labels) for labels in states.labelsArray) + 1  # unseen states share one more
    pipeline = Pipeline(stages=[
        states,
        VectorAssembler(inputCols=REGRESSOR_NUMERIC + ["c_state_ix", "s_state_ix"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="actual", lossType="absolute", maxIter=40, maxDepth=5,
                     maxBins=max(64, most), seed=SEED),
    ])
    model = pipeline.fit(train)
    scored = model.transform(data.where(F.col("order_year") == SCORE_YEAR))
    return scored.select("order_id", "actual", F.col("prediction").alias("predicted"))
