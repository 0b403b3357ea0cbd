"""How likely a new cart is to be checked out, learned from past carts and known at the cart's first action."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.common import ts_lit
from shoplens.operators.carts import replay_cart_segments

FEATURES = ["signed_in", "in_catalog", "log_price", "log_adds"]


def first_checkouts(actions: DataFrame, products: DataFrame) -> DataFrame:
    """``cart_id, checkout_time`` of carts that an order has cleared, by the rules of :func:`carts.cart_state`."""
    cleared = replay_cart_segments(actions, products).where("segment_end is not null and is_product").select("cart_id", "segment_end").distinct()
    orders = actions.where("action = 'place_order'").select(
        "cart_id", F.struct(F.col("action_time").alias("t"), F.col("action_id").alias("i")).alias("segment_end"))
    return cleared.join(orders, ["cart_id", "segment_end"]).groupBy("cart_id").agg(F.min("segment_end.t").alias("checkout_time"))


def cart_starts(actions: DataFrame, products: DataFrame, learned_until) -> DataFrame:
    """One row per cart with what its first action tells: ``cart_id, start`` and the ``FEATURES``.

    ``log_adds`` is how often the product was put into carts before ``learned_until``; later rows aren't used.
    """
    row = F.struct("action_time", "action_id", "product_slug", "user_id")
    starts = actions.where("cart_id is not null").groupBy("cart_id").agg(F.min_by(row, F.struct("action_time", "action_id")).alias("first"))
    adds = actions.where((F.col("action") == "add_to_cart") & (F.col("action_time") < ts_lit(learned_until))).groupBy("product_slug").agg(
        F.count(F.lit(1)).alias("adds"))
    known = products.select(F.col("slug").alias("product_slug"), F.col("price").cast("double").alias("price"))
    return starts.select("cart_id", "first.*").join(known, "product_slug", "left").join(adds, "product_slug", "left").select(
        "cart_id", F.col("action_time").alias("start"), F.col("user_id").isNotNull().cast("double").alias("signed_in"),
        F.col("price").isNotNull().cast("double").alias("in_catalog"), F.log1p(F.coalesce("price", F.lit(0.0))).alias("log_price"),
        F.log1p(F.coalesce("adds", F.lit(0)).cast("double")).alias("log_adds"))


def fit_checkout_model(starts: DataFrame, checkouts: DataFrame, split_time) -> PipelineModel:
    """Learn from carts that started before ``split_time``; one counts as checked out if that happened before it, too."""
    before = checkouts.where(F.col("checkout_time") < ts_lit(split_time)).select("cart_id", F.lit(1.0).alias("label"))
    rows = starts.where(F.col("start") < ts_lit(split_time)).join(before, "cart_id", "left").fillna(0.0, ["label"])
    # Without a past cart the model knows nothing and gives every cart the same score.
    rows = rows.select(*FEATURES, "label").union(
        starts.sparkSession.createDataFrame([(0.0,) * 5, (0.0,) * 4 + (1.0,)], rows.select(*FEATURES, "label").schema))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.01)]).fit(rows)


def checkout_scores(starts: DataFrame, model: PipelineModel) -> DataFrame:
    """``cart_id, score``: the probability of a checkout."""
    return model.transform(starts).select("cart_id", vector_to_array("probability")[1].alias("score"))
