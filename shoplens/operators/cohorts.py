"""Retention of users by the week of their first activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(ev: DataFrame) -> DataFrame:
    """For each cohort of users and each later week with activity, the share of the cohort that was active.

    Weeks start on Monday. Events of anonymous visitors do not count, and repeated rows change nothing. Events are
    reduced to one row for each user and week first, so a very active user is as small as any other.
    """
    week = F.to_date(F.date_trunc("week", "event_time"))
    active = ev.where("user_id <> ''").select("user_id", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    counts = (
        active.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = counts.where("week_number = 0").select("cohort_week", F.col("active_users").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_number", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size") * 100).alias("retention"))


COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week
  FROM shop_events WHERE user_id <> ''),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, cohort_size, count(*) AS active_users,
  count(*) / cohort_size * 100 AS retention
FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
"""
