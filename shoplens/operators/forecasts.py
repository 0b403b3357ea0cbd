"""Forecasts of daily purchases by category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.common import ts_lit, utc_instant

#: Purchases that each weekday is given beforehand, so that a small shop's weekdays don't differ by chance alone.
PRIOR = 50


def learn_category_sales(ev: DataFrame, until, weeks: int = 4) -> DataFrame:
    """What sales before ``until`` say about later days: ``category, level, weekdays``, a table to keep.

    ``level`` is the category's mean of purchases a day over the last ``weeks``; ``weekdays`` says for Sunday to Saturday how the
    whole shop's purchases compare with their mean. Categories that last sold before that time have a level of 0.
    """
    past = ev.where((F.col("event_type") == "purchase") & (F.col("event_time") < ts_lit(until)))
    recent = F.col("event_time") >= ts_lit(utc_instant(until) - dt.timedelta(weeks=weeks))
    counts = past.where(recent).agg(*[F.count_if(F.dayofweek("event_time") == day) for day in range(1, 8)]).first()
    mean = sum(counts) / 7
    weekdays = [(count + PRIOR) / (mean + PRIOR) for count in counts]
    return past.groupBy("category").agg((F.count_if(recent) / (7 * weeks)).alias("level")).withColumn("weekdays", F.array(*map(F.lit, weekdays)))


def forecast_category_sales(learned: DataFrame, first: str, last: str) -> DataFrame:
    """``category, date, forecast``: expected purchases for every day from ``first`` to ``last``."""
    dates = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return learned.withColumn("date", F.explode(dates)).select(
        "category", "date", (F.col("level") * F.get("weekdays", F.dayofweek("date") - 1)).alias("forecast"))


def with_actual_sales(forecast: DataFrame, ev: DataFrame) -> DataFrame:
    """``forecast`` with ``actual``, the purchases of that category and day."""
    sold = ev.where("event_type = 'purchase'").groupBy("category", F.to_date("event_time").alias("date")).agg(F.count(F.lit(1)).alias("actual"))
    return forecast.join(sold, ["category", "date"], "left").select("category", "date", "forecast", F.coalesce("actual", F.lit(0)).alias("actual"))
