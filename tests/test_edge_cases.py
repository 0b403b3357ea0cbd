import pytest

from shoplens.operators import insights, recommend
from tests.events_fixture import AS_OF, event, events_df
from tests.oracle import check, duck


def test_adjacent_pairs_and_affinities(spark):
    rows = [event(0, "product_view", product="A"), event(1, "product_view", product="A"),
            event(2, "product_view", product="B")]
    ev = events_df(spark, rows)
    pairs = {(r.product_a, r.product_b): r.co_views for r in insights.adjacent_view_pairs(ev, AS_OF).collect()}
    assert pairs == {("A", "A"): 1, ("A", "B"): 1}
    aff = {(r.anchor_product, r.product_id): r.co_occurrences
           for r in recommend.product_affinities(ev, AS_OF).collect()}
    assert aff == {("A", "B"): 1, ("B", "A"): 2}


def test_adjacent_pairs_across_hour_buckets(spark):
    rows = [event(s, "product_view", product=p) for s, p in
            [(0, "A"), (3599, "B"), (3600, "C"), (7300, "D"), (20000, "E")]]
    got = sorted((r.product_a, r.product_b) for r in insights.adjacent_view_pairs(events_df(spark, rows), AS_OF, limit=None).collect())
    assert got == [("A", "B"), ("B", "C"), ("C", "D"), ("D", "E")]


def test_forecast(spark):
    daily = spark.createDataFrame(
        [("2026-04-27", 1, 10.0), ("2026-04-28", 1, 20.0), ("2026-04-29", 1, 30.0), ("2026-04-30", 1, 70.0)],
        "date string, daily_purchases long, daily_revenue double",
    ).selectExpr("to_date(date) AS date", "daily_purchases", "daily_revenue")
    assert insights.revenue_forecast(daily).collect()[0].expected_daily_revenue == pytest.approx(40.0)
    two = daily.limit(2)
    assert tuple(insights.revenue_forecast(two).collect()[0]) == (None, 0)


def test_affinities_heavy_path_matches_pairs(spark, sf001):
    """Forcing every session onto the heavy path must not change the answer."""
    from shoplens.plans.dashboard import events

    con = duck(sf001)
    ev = events(spark, sf001)
    for threshold in (1, 3):
        check(recommend.product_affinities(ev, AS_OF, heavy_session_products=threshold), con,
              recommend.PRODUCT_AFFINITIES_SQL)


def test_recommendations_fallback(spark):
    import datetime as dt

    rows = [event(0, "product_view", product="P1", user="1", category="c1"),
            event(1, "product_view", product="P2", user="2", category="c2")]
    ev = events_df(spark, rows)
    users = spark.createDataFrame([(1, "a", None, None), (3, "c", None, None)], "id long, username string, created_at timestamp, updated_at timestamp")
    out = recommend.personalized_recommendations(ev, users, AS_OF).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r.user_id, []).append((r.rank, r.product_id, r.reason))
    assert by_user["1"] == [(1, "P1", "Based on your interest in c1")]
    assert [p for _, p, _ in sorted(by_user["3"])] == ["P1", "P2"]
    assert "2" not in by_user
