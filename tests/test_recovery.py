"""Recovery of lost events and checkout scores of new carts. All rows are made up for the tests, unless read from a data folder."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import checkout_scores
from shoplens.plans import carts as cart_jobs
from shoplens.plans.settings import CART_SPLIT_TIME
from shoplens.sources.tables import read_table
from tests.events_fixture import event, events_df

AT = dt.datetime(2026, 4, 1, 10)


@pytest.fixture
def tables(spark):
    """Events in the log, lost ones in both queues, copies that differ, an id of '' and an unreadable time."""
    def body(*events):
        return json.dumps({"events": [{"event_id": i, "event_type": kind, "event_time": time} for i, kind, time in events]})

    bodies = [
        (2, AT, None, body(("lost", "second", "2026-04-01T09:00:00Z"), ("logged", "x", None))),
        (1, AT, None, body(("lost", "bad time", "soon"), ("lost", "first", "2026-04-01T09:00:00Z"), ("", "x", None), ("both", "client", None))),
        (3, AT, None, "{}"),
    ]
    outbox = [(k, i, AT, "purchase", payload, sent, None) for k, (i, payload, sent) in enumerate([
        ("both", "{}", True), ("relayed", "no json", True), ("row", json.dumps({"event_id": "relayed", "price": 5}), True), ("pending", "{}", False),
        ("unknown", "{}", None)])]
    log = events_df(spark, [event(0, "page_view", event_id="logged"), event(1, "page_view", event_id="logged")])
    return spark.createDataFrame(bodies, schemas.TRACK_BATCHES), spark.createDataFrame(outbox, schemas.OUTBOX), log


def test_new_carts_are_scored_by_what_was_known(spark, data_root):
    data = f"{data_root}/sf0.1"
    rows = cart_jobs.score_new_carts_job(spark, data).collect()
    yes, no = ([r.score for r in rows if r.checked_out == out] for out in (True, False))
    pairs = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    assert len(rows) >= 300 and pairs >= 0.65, pairs

    # Rows after the split time must not change a score, except for the first row of a new cart.
    actions, products = read_table(spark, data, "server_actions"), read_table(spark, data, "products")
    split = F.lit(dt.datetime.fromisoformat(CART_SPLIT_TIME))
    starts = checkout_scores.cart_starts(actions, products, CART_SPLIT_TIME)
    firsts = actions.join(starts.select("cart_id", "start"), "cart_id").where("action_time = start").select(*actions.columns)
    known = actions.where(F.col("action_time") < split).union(firsts.where(F.col("action_time") >= split))
    starts = checkout_scores.cart_starts(known, products, CART_SPLIT_TIME)
    model = checkout_scores.fit_checkout_model(starts, checkout_scores.first_checkouts(known, products), CART_SPLIT_TIME)
    again = {r.cart_id: r.score for r in checkout_scores.checkout_scores(starts, model).collect()}
    assert all(again[r.cart_id] == pytest.approx(r.score, abs=1e-9) for r in rows)
