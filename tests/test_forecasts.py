"""Sales forecasts against a naive one and against hand-worked means. Events are made up, unless read from a data folder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import forecasts
from shoplens.plans import dashboard
from shoplens.sources.tables import read_table
from tests.events_fixture import event, events_df


def test_forecast_is_better_than_last_week(spark, data_root):
    data = f"{data_root}/sf0.1"
    rows = dashboard.forecast_category_sales_job(spark, data).collect()
    before = read_table(spark, data, "shop_events").where("event_type = 'purchase'").groupBy(
        "category", F.to_date("event_time").alias("date")).count().where("date between '2026-04-10' and '2026-04-16'").collect()
    last_week = {(r.category, r.date.weekday()): r["count"] for r in before}
    naive = sum(abs(last_week.get((r.category, r.date.weekday()), 0) - r.actual) for r in rows)
    assert len(rows) == 14 * len({r.category for r in rows}) and sum(r.actual for r in rows) >= 500
    assert sum(abs(r.forecast - r.actual) for r in rows) <= 0.85 * naive


def test_only_sales_before_the_split_time_are_learned(spark):
    day = lambda n, **more: event(n * 86400, "purchase", **more)
    rows = [day(-k, category="a") for k in range(1, 29)] * 2 + [day(-40, category="old"), day(1, category="new"), day(1, category="a"), event(-5, "page_view", category="b")]
    learned = forecasts.learn_category_sales(events_df(spark, rows), "2026-04-30T00:00:00+00:00")
    assert {r.category: r.level for r in learned.collect()} == {"a": pytest.approx(2.0), "old": 0.0}
    found = forecasts.with_actual_sales(forecasts.forecast_category_sales(learned, "2026-04-30", "2026-05-01"), events_df(spark, rows)).collect()
    assert {(r.category, r.date.day): (round(r.forecast, 9), r.actual) for r in found} == {("a", 30): (2, 0), ("a", 1): (2, 1), ("old", 30): (0, 0), ("old", 1): (0, 0)}
    assert found[0].date.year == dt.date(2026, 4, 30).year
