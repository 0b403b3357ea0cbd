"""What led to a purchase. Purchases are recorded on the server and name neither the session nor the traffic source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.sequences import latest_before
from shoplens.operators.identities import NO_SESSION

#: How long a cart lives, and so how far back a visit can have led to a purchase.
CART_DAYS = 7


def stitch_purchase_sessions(ev: DataFrame, within_days: int = CART_DAYS) -> DataFrame:
    """The event log with purchases put into the buyer's latest browser session.

    A purchase with a user but no session takes the session of the same user's latest event that has one, up to
    ``within_days`` earlier; of several at one time the smallest id. All other rows and columns stay as they are.
    """
    to_fill = (F.col("event_type") == "purchase") & (F.col("session_id") == "") & (F.col("user_id") != "")
    browsing = ev.where(~F.col("session_id").isin(*NO_SESSION) & (F.col("user_id") != "")).select(
        "user_id", "event_time", F.col("session_id").alias("session"))
    found = latest_before(ev.where(to_fill), browsing, "user_id", "event_time", ["session"], within_days)
    filled = found.withColumn("session_id", F.coalesce("found.session", "session_id")).select(*ev.columns)
    return ev.where(~to_fill).union(filled)


def traffic_source(referrer: Column) -> Column:
    """The lower-case host of a web address, without its port; any other referrer as it is."""
    host = F.regexp_extract(referrer, r"(?i)^https?://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)", 1)
    return F.coalesce(F.nullif(F.lower(host), F.lit("")), referrer)


def purchase_attribution(ev: DataFrame, within_days: int = CART_DAYS) -> DataFrame:
    """Purchases, revenue and buyers by the source and country of the buyer's last visit that names a referrer.

    The last touch gets all the credit if it is at most ``within_days`` old. Purchases without one, or without a
    user, count under the source '' and country ''.
    """
    purchases = ev.where("event_type = 'purchase'").select("user_id", "event_time", "price")
    touches = ev.where("event_type <> 'purchase' and referrer <> '' and user_id <> ''").select("user_id", "event_time", "referrer", "country")
    found = latest_before(purchases.where("user_id <> ''"), touches, "user_id", "event_time", ["referrer", "country"], within_days)
    credited = found.select("user_id", "price", traffic_source(F.col("found.referrer")).alias("source"), F.upper("found.country").alias("country"))
    rest = purchases.where("user_id = ''").select("user_id", "price", F.lit("").alias("source"), F.lit("").alias("country"))
    return credited.union(rest).groupBy(F.coalesce("source", F.lit("")).alias("source"), F.coalesce("country", F.lit("")).alias("country")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"), F.countDistinct(F.nullif("user_id", F.lit(""))).alias("buyers"))


STITCH_PURCHASE_SESSIONS_SQL = """
WITH e AS (SELECT row_number() OVER () AS n, * FROM shop_events),
p AS (SELECT n, user_id, event_time FROM e WHERE event_type = 'purchase' AND session_id = '' AND user_id <> ''),
b AS (SELECT DISTINCT user_id, event_time, session_id FROM e WHERE session_id NOT IN ('', 'unknown')),
f AS (SELECT p.n, b.session_id FROM p JOIN b ON b.user_id = p.user_id AND b.event_time BETWEEN p.event_time - INTERVAL 7 DAY AND p.event_time
      QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY b.event_time DESC, b.session_id) = 1)
SELECT e.* EXCLUDE (n) REPLACE (coalesce(f.session_id, e.session_id) AS session_id) FROM e LEFT JOIN f USING (n)
"""

PURCHASE_ATTRIBUTION_SQL = """
WITH p AS (SELECT row_number() OVER () AS n, user_id, event_time, price FROM shop_events WHERE event_type = 'purchase'),
t AS (SELECT DISTINCT user_id, event_time, referrer, country FROM shop_events WHERE event_type <> 'purchase' AND referrer <> '' AND user_id <> ''),
f AS (SELECT p.n, t.referrer, t.country FROM p JOIN t ON t.user_id = p.user_id AND t.event_time BETWEEN p.event_time - INTERVAL 7 DAY AND p.event_time
      QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY t.event_time DESC, t.referrer, t.country) = 1),
c AS (SELECT p.*, upper(coalesce(f.country, '')) AS c,
             CASE WHEN regexp_matches(f.referrer, '^https?://[^/?#:]', 'i')
                  THEN lower(regexp_extract(f.referrer, '^[a-zA-Z]+://([^/?#@]*@)?([^/?#:]+)', 2)) ELSE coalesce(f.referrer, '') END AS s
      FROM p LEFT JOIN f USING (n))
SELECT s AS source, c AS country, count(*) AS purchases, sum(price) AS revenue, count(DISTINCT nullif(user_id, '')) AS buyers FROM c GROUP BY s, c
"""
