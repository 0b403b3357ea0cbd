import json

import pytest
from pyspark.sql import functions as F
from shoplens.operators import maintenance
from shoplens.plans import maintenance as jobs
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_rate_limit_hot_address_buckets(spark):
    import datetime as dt

    base = dt.datetime(2026, 4, 1, 0, 50)
    # Seven sign-ins from one address around an hour boundary, plus one from another address.
    rows = [(i, base + dt.timedelta(minutes=3 * i), "sign_in", None, None, None, "u", "1.2.3.4") for i in range(7)]
    rows.append((99, base, "sign_in", None, None, None, "u", None))
    df = spark.createDataFrame(rows, "action_id long, action_time timestamp, action string, cart_id string, product_slug string, user_id long, username string, ip string")
    got = {r.action_id: (r.attempts_in_window, r.breach) for r in maintenance.rate_limit_breaches(df).collect()}
    assert got[4] == (5, False) and got[5] == (5, False) and got[6] == (5, False)
    assert got[99] == (1, False)
    small = {r.action_id: r.attempts_in_window for r in maintenance.rate_limit_breaches(df, window_minutes=60).collect()}
    assert small[6] == 7


def test_round_robin_is_even_and_from_pool(spark, sf001):
    cat = jobs.catalog_tables(spark, sf001)
    fills, tables = maintenance.backfill_missing_images(cat, 42)
    products_pool = {r.image_url for r in maintenance.image_pool(cat, distinct=False).collect()}
    prod = fills.where(F.col("table_name") == "products")
    m = cat["products"].where(F.col("image_url").isNull()).count()
    assert prod.count() == m
    assert {r.image_url for r in prod.select("image_url").distinct().collect()} <= products_pool
    n = maintenance.image_pool(cat, distinct=False).count()
    # Each pool entry (with repeats) is used floor or ceil of m/n times: per-URL use counts are
    # multiples bounded by the entry count of that URL.
    uses = {r.image_url: r["count"] for r in prod.groupBy("image_url").count().collect()}
    entries = {r.image_url: r.uses for r in maintenance.image_pool(cat).collect()}
    for url, k in uses.items():
        assert entries[url] * (m // n) <= k <= entries[url] * (-(-m // n))
    assert tables["products"].where(F.col("image_url").isNull()).count() == 0


def test_random_images_come_from_pool_and_repeat(spark, sf001):
    cat = jobs.catalog_tables(spark, sf001)
    pool = maintenance.image_pool(cat)
    a = maintenance.backfill_images_random(cat["products"], pool, 7)
    b = maintenance.backfill_images_random(cat["products"].repartition(3), pool, 7)
    assert a.exceptAll(b).count() == 0
    assert a.join(pool, "image_url", "left_anti").count() == 0
    assert a.count() == cat["products"].where(F.col("image_url").isNull()).count()


def test_constraint_violations_finds_planted_rows(spark, sf001):
    cat = jobs.catalog_tables(spark, sf001)
    tables = dict(cat)
    tables["products"] = cat["products"].unionByName(cat["products"].limit(1)).unionByName(
        cat["products"].limit(1).withColumn("slug", F.lit("orphan")).withColumn("subcategory_slug", F.lit("nowhere"))
    )
    out = maintenance.constraint_violations(tables).collect()
    rules = {(r.table_name, r.rule) for r in out}
    assert ("products", "primary_key") in rules and ("products", "foreign_key") in rules
    assert maintenance.constraint_violations(cat).count() == 0


def test_insert_if_absent(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    incoming = spark.createDataFrame([("a", 9, 1), ("b", 2, 2), ("b", 3, 1), ("c", 4, 5)], "k string, v int, o int")
    got = sorted(tuple(r) for r in maintenance.insert_if_absent(target, incoming, "k", [F.col("o")]).collect())
    assert got == [("b", 3, 1), ("c", 4, 5)]
    again = maintenance.insert_if_absent(target.unionByName(incoming.select("k", "v").limit(0)), incoming, "k", [F.col("o")])
    assert again.count() == 2
