"""Cart jobs over the cookie snapshots, the server action log and the catalog."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.common import ts_lit
from shoplens.functions.numbering import number_rows
from shoplens.operators import baskets, carts, checkout_scores, outbox
from shoplens.plans.settings import CART_SPLIT_TIME
from shoplens.session import apply_defaults, materialize, new_work_dir
from shoplens.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, data_dir, name)


def parse_cart_cookies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.parse_cart_cookies(_read(spark, data_dir, "cart_cookies"))


def cart_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = carts.parse_cart_cookies(_read(spark, data_dir, "cart_cookies"))
    return carts.cart_details(
        lines, _read(spark, data_dir, "products"), _read(spark, data_dir, "subcategories"),
        _read(spark, data_dir, "subcollections"),
    )


def cart_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = _read(spark, data_dir, "cart_cookies")
    lines = carts.parse_cart_cookies(snapshots)
    details = carts.cart_details(
        lines, _read(spark, data_dir, "products"), _read(spark, data_dir, "subcategories"),
        _read(spark, data_dir, "subcollections"),
    )
    return carts.cart_totals(snapshots, lines, details)


def cart_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.cart_state(_read(spark, data_dir, "server_actions"), _read(spark, data_dir, "products"))


def checkout_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay checkouts, queue one unsent purchase row per line in a new outbox folder, return the lines."""
    orders = materialize(carts.checkout_orders(
        _read(spark, data_dir, "server_actions"), _read(spark, data_dir, "products"),
        _read(spark, data_dir, "subcategories"), _read(spark, data_dir, "subcollections"),
    ))
    queued = outbox.checkout_to_outbox(orders)
    number_rows(queued, [F.asc("created_at"), F.asc("event_id")], "id").select(
        "id", "event_id", "created_at", "event_type", "payload", "sent", "sent_at"
    ).write.parquet(f"{new_work_dir(spark, 'checkout-outbox')}/outbox")
    return orders


def score_new_carts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from carts before the split time, store the model, and score the carts that start later with the stored copy."""
    apply_defaults(spark)
    actions, products = read_table(spark, data_dir, "server_actions"), read_table(spark, data_dir, "products")
    checkouts = materialize(checkout_scores.first_checkouts(actions, products))
    starts = checkout_scores.cart_starts(actions, products, CART_SPLIT_TIME)
    path = f"{new_work_dir(spark, 'checkout-model')}/model"
    checkout_scores.fit_checkout_model(starts, checkouts, CART_SPLIT_TIME).write().save(path)
    scores = checkout_scores.checkout_scores(starts.where(F.col("start") >= ts_lit(CART_SPLIT_TIME)), PipelineModel.load(path))
    return scores.join(checkouts, "cart_id", "left").select("cart_id", "score", F.col("checkout_time").isNotNull().alias("checked_out"))


def cart_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to suggest for a cart, learned from all orders."""
    tables = [_read(spark, data_dir, name) for name in ("server_actions", "products", "subcategories", "subcollections")]
    return baskets.cart_suggestions(carts.checkout_orders(*tables, with_order_id=True))
