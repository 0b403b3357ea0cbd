"""Build small event-log DataFrames for hand-worked cases."""

import datetime as dt

from shoplens import schemas

BASE = dt.datetime(2026, 4, 30, 12, 0, 0, tzinfo=dt.timezone.utc)
AS_OF = "2026-05-01T00:00:00+00:00"


def event(seconds, event_type, session="s1", product="", user="u1", price=0.0, event_id=None, category=""):
    t = BASE + dt.timedelta(seconds=seconds)
    return (
        event_id or f"e{seconds}-{event_type}-{product}", t, t.date(), user, session, event_type, product, category,
        float(price), "", "", "", "", "{}",
    )


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.EVENTS)
