import json

import pytest
from shoplens.plans import carts as jobs
from shoplens.sources.tables import read_table
from tests.oracle import assert_same_rows, spark_rows


def fold_carts(actions, product_slugs):
    """Straightforward sequential replay of the cart action log: the expected answer."""
    state, orders = {}, []
    for a in sorted(actions, key=lambda r: (r["action_time"], r["action_id"])):
        cart, act, slug = a["cart_id"], a["action"], a["product_slug"]
        if cart is None:
            continue
        lines = state.setdefault(cart, [])
        if act == "add_to_cart" and slug is not None:
            for line in lines:
                if line[0] == slug:
                    line[1] += 1
                    break
            else:
                lines.append([slug, 1])
        elif act == "remove_from_cart" and slug is not None:
            state[cart] = [l for l in lines if l[0] != slug]
        elif act == "sign_out":
            state[cart] = []
        elif act == "place_order" and a["user_id"] is not None:
            matched = [(i + 1, l) for i, l in enumerate(lines) if l[0] in product_slugs]
            if matched:
                orders.extend((cart, a["action_time"], l[0], l[1], pos) for pos, l in matched)
                state[cart] = []
    final = [(c, i + 1, l[0], l[1]) for c, ls in state.items() for i, l in enumerate(ls)]
    return final, orders


@pytest.fixture(scope="module")
def replayed(spark, data_root):
    out = {}
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        actions = [r.asDict() for r in read_table(spark, d, "server_actions").collect()]
        slugs = {r.slug for r in read_table(spark, d, "products").select("slug").collect()}
        out[folder] = fold_carts(actions, slugs)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cart_state_matches_fold(spark, data_root, replayed, folder):
    got = spark_rows(jobs.cart_state_job(spark, f"{data_root}/{folder}"))
    assert_same_rows(got, replayed[folder][0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_checkout_orders_match_fold(spark, data_root, replayed, folder):
    df = jobs.checkout_orders_job(spark, f"{data_root}/{folder}")
    got = spark_rows(df.select("cart_id", "order_time", "product_slug", "quantity", "line_position"))
    assert_same_rows(got, [tuple(o) for o in replayed[folder][1]])
    ids = df.select("event_id").distinct().count()
    assert ids == df.count()
