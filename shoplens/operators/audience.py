"""Who uses the shop and where they enter: active users over time and visits by landing page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.identities import NO_SESSION


def active_users(ev: DataFrame, weekly_days: int = 7, monthly_days: int = 30) -> DataFrame:
    """Distinct users of each day with events, and of the 7 and 30 days that end with it: ``date, daily, weekly, monthly``.

    A user who is active on a day counts for the days that follow until the span ends or the user's next active day
    takes over. So a user enters a count at one day and leaves it at another, and running sums of both give
    exact numbers; no user is repeated for every day of a span.
    """
    days = ev.where("user_id <> ''").select("user_id", F.to_date("event_time").alias("date")).distinct()
    following = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    spans = days.withColumn("until", F.coalesce(F.date_diff(following, "date"), F.lit(monthly_days)))

    def change(days: Column, daily: int, weekly: int, monthly: int) -> Column:
        return F.struct(F.date_add("date", days).alias("date"), *[F.lit(n).alias(c) for n, c in zip((daily, weekly, monthly), ("daily", "weekly", "monthly"))])

    changes = spans.select(F.inline(F.array(
        change(F.lit(0), 1, 1, 1), change(F.least("until", F.lit(weekly_days)), 0, -1, 0), change(F.least("until", F.lit(monthly_days)), 0, 0, -1))))
    # From here on there is one row per day of the calendar, so one task may add them up.
    by_date = changes.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly")])
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_date.select("date", "daily", F.sum("weekly").over(so_far).alias("weekly"), F.sum("monthly").over(so_far).alias("monthly")).where("daily > 0")


def landing_page_visits(ev: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits by the page they begin on: ``page, visits, bounces, bounce_rate, cart_visits, mean_seconds``.

    A browser session can last for days; it is cut into visits where more than ``pause_minutes`` lie between two events. A visit of
    one event is a bounce. Redelivered events count once. Of events at one time the one with the smallest id comes first.
    """
    rows = ev.where(~F.col("session_id").isin(*NO_SESSION)).distinct()
    # Session windows end before the pause is over, so the pause itself still belongs to the visit.
    visit = F.session_window("event_time", f"{pause_minutes} minutes 1 microsecond")
    first = F.min(F.struct("event_time", "event_id", "page"))
    visits = rows.groupBy("session_id", visit).agg(
        first["page"].alias("page"), F.count(F.lit(1)).alias("events"), F.max(F.col("event_type") == "add_to_cart").alias("cart"),
        ((F.unix_micros(F.max("event_time")) - F.unix_micros(F.min("event_time"))) / 1e6).alias("seconds"))
    return visits.groupBy("page").agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("events") == 1).alias("bounces"),
                                      F.count_if("cart").alias("cart_visits"), F.avg("seconds").alias("mean_seconds")).select(
        "page", "visits", "bounces", (F.col("bounces") / F.col("visits") * 100).alias("bounce_rate"), "cart_visits", "mean_seconds")


ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS date FROM shop_events WHERE user_id <> ''),
t AS (SELECT DISTINCT date FROM d)
SELECT t.date, count(DISTINCT user_id) FILTER (WHERE d.date = t.date) AS daily,
       count(DISTINCT user_id) FILTER (WHERE d.date > t.date - 7) AS weekly, count(DISTINCT user_id) AS monthly
FROM t JOIN d ON d.date BETWEEN t.date - 29 AND t.date GROUP BY t.date
"""

LANDING_PAGE_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM shop_events WHERE session_id NOT IN ('', 'unknown')),
c AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM e
      WINDOW w AS (PARTITION BY session_id ORDER BY event_time, event_id, page)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY session_id ORDER BY event_time, event_id, page ROWS UNBOUNDED PRECEDING) AS visit FROM c),
v AS (SELECT arg_min(page, (event_time, event_id, page)) AS page, count(*) AS events, bool_or(event_type = 'add_to_cart') AS cart,
             (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds FROM n GROUP BY session_id, visit)
SELECT page, count(*) AS visits, count(*) FILTER (WHERE events = 1) AS bounces, count(*) FILTER (WHERE events = 1) * 100.0 / count(*) AS bounce_rate,
       count(*) FILTER (WHERE cart) AS cart_visits, avg(seconds) AS mean_seconds
FROM v GROUP BY page
"""
