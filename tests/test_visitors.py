"""Visitors, traffic sources and stitched purchases against union-find, nested loops and SQL. All ids are made up."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from shoplens.functions.graphs import connected_components
from shoplens.operators import attribution
from shoplens.operators.identities import visitor_identities
from shoplens.plans import pipelines
from tests.events_fixture import event, events_df
from tests.oracle import check, duck

ACTIONS = "cart_id string, user_id bigint"


def components(links):
    """Union-find."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("links", [
    [(k, k + 1) for k in range(40)], [(k, 99) for k in range(60)], [(1, 1), (2, 3), (3, 2), (2, 3)],
    [tuple(random.Random(k).choices(range(80), k=2)) for k in range(60)], []])
def test_components_equal_union_find(spark, links):
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    expected = {k: v for k, v in components(links).items() if any(k in pair and pair[0] != pair[1] for pair in links)}
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


def test_a_chain_of_sessions_and_carts_is_one_visitor(spark):
    """Users 1-2-3 share sessions, 3-4 a cart; a session that 50 users share; members without a partner; no members."""
    rows = [event(k, "page_view", s, user=u) for k, (s, u) in enumerate(
        [("s1", "1"), ("s1", "2"), ("s2", "2"), ("s2", "3"), ("alone", ""), ("unknown", "1"), ("unknown", "9"), ("", "8"), ("S1", "7")])]
    rows += [event(k, "page_view", "kiosk", user=f"k{k}") for k in range(50)]
    actions = spark.createDataFrame([("c1", 3), ("c1", 4), (None, 5), ("", 6), ("c2", None)], ACTIONS)
    found = visitor_identities(events_df(spark, rows + rows), actions, spark.createDataFrame([("c1", 3), ("c2", None)], ACTIONS)).collect()
    visitors = {}
    for r in found:
        visitors.setdefault(r.visitor_id, set()).add(f"{r.kind}:{r.member}")
        assert r.visitor_id == min(visitors[r.visitor_id] | {r.visitor_id})
    assert all(r.visitor_size == len(visitors[r.visitor_id]) for r in found)
    assert visitors["cart:c1"] == {"cart:c1", "session:s1", "session:s2", "user:1", "user:2", "user:3", "user:4"}
    assert len(visitors["session:kiosk"]) == 51 and {"session:alone"} in visitors.values() and {"cart:c2"} in visitors.values()
    assert {"user:5"} in visitors.values() and {"user:9"} in visitors.values() and {"session:S1", "user:7"} in visitors.values()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (pipelines.stitch_purchase_sessions_job, attribution.STITCH_PURCHASE_SESSIONS_SQL),
    (pipelines.purchase_attribution_job, attribution.PURCHASE_ATTRIBUTION_SQL)])
def test_purchases_are_credited_like_in_sql(spark, data_root, folder, job, sql):
    data = os.path.join(data_root, folder)
    check(job(spark, data), duck(data), sql)


def test_hosts_are_told_without_case_port_and_login(spark):
    referrers = ["HTTPS://User@Shop.Example:8080/x?y=http://b", "http://a.b#c", "organic", "http://", "ftp://A", "http://[::1]:80/"]
    rows = spark.createDataFrame([(r,) for r in referrers], "r string").select(attribution.traffic_source(F.col("r")).alias("s"))
    assert [r.s for r in rows.collect()] == ["shop.example", "a.b", "organic", "http://", "ftp://A", "[::1]"]
