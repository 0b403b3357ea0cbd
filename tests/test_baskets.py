"""Cart suggestions against all subsets of made-up orders."""

import random
from itertools import combinations

import pytest

from shoplens.operators.baskets import cart_suggestions


@pytest.mark.parametrize("one_in", [1000, 10])
def test_suggestions_equal_counts_of_all_subsets(spark, one_in):
    draw = random.Random(2)
    orders = [set(draw.sample("abcdefgh", draw.randint(1, 5))) for _ in range(45)] + [{"É", "a"}] * 2
    lines = [(f"o{k}", slug) for k, items in enumerate(orders) for slug in items]
    found = cart_suggestions(spark.createDataFrame(lines + lines[:9], "order_id string, product_slug string"), one_in=one_in).collect()
    bought = lambda items: sum(set(items) <= order for order in orders)
    expected = {}
    for size in range(2, 9):
        for items in combinations(sorted(set().union(*orders)), size):
            if (n := bought(items)) >= max(2, len(orders) / one_in):
                for item in items:
                    rest = tuple(x for x in items if x != item)
                    expected[rest, item] = (n, n / bought(rest), n / bought(rest) / (bought([item]) / len(orders)))
    assert len(found) == len(expected) > 0
    for r in found:
        assert (r.orders, r.confidence, r.lift) == pytest.approx(expected[tuple(r.in_cart), r.suggested])


def test_no_orders_give_no_suggestions(spark):
    assert cart_suggestions(spark.createDataFrame([], "order_id string, product_slug string")).count() == 0
