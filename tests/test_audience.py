"""Audience and catalog sales against SQL and hand-worked cases. All events are made up, unless read from a data folder."""

import datetime as dt
import os

import pytest

from shoplens.operators import audience
from shoplens.plans import dashboard
from tests.events_fixture import event, events_df
from tests.oracle import check, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (dashboard.active_users_job, audience.ACTIVE_USERS_SQL), (dashboard.landing_page_visits_job, audience.LANDING_PAGE_VISITS_SQL),
    ])
def test_reports_equal_sql(spark, data_root, folder, job, sql):
    data = os.path.join(data_root, folder)
    check(job(spark, data), duck(data), sql)


def test_a_visit_ends_after_a_pause_of_more_than_half_an_hour(spark):
    rows = [event(0, "page_view", event_id="b"), event(1800, "add_to_cart", event_id="a"), event(3601, "page_view", event_id="c"), event(0, "page_view", "unknown")]
    (row,) = audience.landing_page_visits(events_df(spark, rows + rows)).collect()
    assert tuple(row) == ("", 2, 1, 50.0, 1, 900.0)


def test_users_count_for_the_days_after_a_visit(spark):
    days = {"u": [0, 6, 7, 40], "v": [7], "w": [13, 14]}
    rows = [event(day * 86400, "page_view", user=user) for user, found in days.items() for day in found]
    found = {(r.date - dt.date(2026, 4, 30)).days: (r.daily, r.weekly, r.monthly) for r in audience.active_users(events_df(spark, rows)).collect()}
    assert found == {0: (1, 1, 1), 6: (1, 1, 1), 7: (2, 2, 2), 13: (1, 3, 3), 14: (1, 1, 3), 40: (1, 1, 2)}
