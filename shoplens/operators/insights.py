"""Day-over-day comparison, rule-based alerts, view sequences and daily sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.common import in_window, percent, relative_change, top_k, utc_instant
from shoplens.functions.sequences import consecutive_pairs

PERIOD_FIGURES = ["add_to_carts", "purchases", "product_views", "unique_users", "revenue", "avg_price", "conversion_rate"]


def _period_aggregates(in_period: Column, suffix: str) -> list[Column]:
    def of(event_type: str) -> Column:
        return F.count_if(in_period & (F.col("event_type") == event_type))

    return [
        of("add_to_cart").alias(f"add_to_carts_{suffix}"),
        of("purchase").alias(f"purchases_{suffix}"),
        of("product_view").alias(f"product_views_{suffix}"),
        F.countDistinct(F.when(in_period, F.col("user_id"))).alias(f"unique_users_{suffix}"),
        F.coalesce(F.sum(F.when(in_period, F.col("price"))), F.lit(0.0)).alias(f"revenue_{suffix}"),
        F.coalesce(F.avg(F.when(in_period, F.col("price"))), F.lit(0.0)).alias(f"avg_price_{suffix}"),
    ]


def period_figures(ev: DataFrame, as_of=None) -> DataFrame:
    """One wide row with each figure for ``cur`` (last day) and ``prev`` (the day before).

    One 48-hour scan with conditional aggregates; an empty period gives zeros.
    """
    end = utc_instant(as_of)
    current = F.col("event_time") >= F.lit(end - dt.timedelta(days=1))
    wide = ev.where(in_window("event_time", end, days=2)).agg(
        *_period_aggregates(current, "cur"), *_period_aggregates(~current, "prev")
    )
    for s in ("cur", "prev"):
        wide = wide.withColumn(
            f"conversion_rate_{s}", percent(F.col(f"purchases_{s}"), F.col(f"product_views_{s}"))
        )
    return wide


def period_comparison(ev: DataFrame, as_of=None) -> DataFrame:
    """Rows ``current`` and ``previous`` with cart adds, purchases, views, users, revenue and conversion."""
    wide = period_figures(ev, as_of)
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("period"), *[F.col(f"{c}_{s}").alias(c) for c in PERIOD_FIGURES])
            for label, s in (("current", "cur"), ("previous", "prev"))
        ]
    )
    return wide.select(F.inline(rows))


def adjacent_view_pairs(ev: DataFrame, as_of=None, days: float = 7, limit: int | None = 5) -> DataFrame:
    """Most frequent directed pairs of consecutive product views within a session.

    Sessions are taken as stored ('' and 'unknown' are one session each); self
    pairs count. The pairs are built by the hot-key-safe sequence helper.
    """
    views = ev.where(
        in_window("event_time", as_of, days=days)
        & (F.col("event_type") == "product_view")
        & (F.col("product_id") != "")
    )
    pairs = consecutive_pairs(views, "session_id", "event_time", "event_id", "product_id")
    counted = pairs.groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("co_views")
    )
    order = [F.desc("co_views"), F.asc("product_a"), F.asc("product_b")]
    return top_k(counted, order, limit).select("rank", "product_a", "product_b", "co_views")


def insight_alerts(ev: DataFrame, as_of=None, days: float = 7) -> DataFrame:
    """Up to four alerts in fixed order: cart abandonment, revenue drop, top view pair, conversion drop."""
    wide = period_figures(ev, as_of)
    cart = relative_change(F.col("add_to_carts_cur"), F.col("add_to_carts_prev"))
    buys = relative_change(F.col("purchases_cur"), F.col("purchases_prev"))
    revenue = relative_change(F.col("revenue_cur"), F.col("revenue_prev"))
    prev_conv = F.col("conversion_rate_prev")
    conv = F.when(prev_conv > 0, (F.col("conversion_rate_cur") - prev_conv) / prev_conv * 100.0).otherwise(0.0)

    def alert(order: int, fired: Column, kind: str, severity: str, metric: str, change: Column, message: Column):
        return F.struct(
            F.lit(order).alias("_order"), fired.alias("_fired"), F.lit(kind).alias("type"),
            F.lit(severity).alias("severity"), F.lit(metric).alias("metric"),
            change.cast("double").alias("change"), message.alias("message"),
        )

    with_changes = wide.select(cart.alias("cart"), buys.alias("buys"), revenue.alias("revenue"), conv.alias("conv"))
    rules = with_changes.select(
        F.inline(
            F.array(
                alert(
                    1, (F.col("cart") > 15) & (F.col("buys") < 5), "anomaly", "high", "cart_abandonment",
                    F.col("cart"),
                    F.format_string(
                        "Cart additions rose %.1f%% day over day while purchases did not follow: "
                        "possible cart abandonment", F.abs("cart"),
                    ),
                ),
                alert(
                    2, F.col("revenue") < -10, "trend", "high", "revenue", F.col("revenue"),
                    F.format_string("Revenue fell %.1f%% compared with the previous day", F.abs("revenue")),
                ),
                alert(
                    4, F.col("conv") < -2, "anomaly", "medium", "conversion_rate", F.col("conv"),
                    F.format_string("Conversion rate fell %.1f%% compared with the previous day", F.abs("conv")),
                ),
            )
        )
    )
    top_pair = adjacent_view_pairs(ev, as_of, days=days, limit=1)
    pair_alert = top_pair.select(
        F.inline(
            F.array(
                alert(
                    3, F.lit(True), "recommendation", "medium", "product_affinity", F.lit(None),
                    F.format_string(
                        "Shoppers often view %s right after %s (%d times): consider bundling them",
                        F.col("product_b"), F.col("product_a"), F.col("co_views"),
                    ),
                )
            )
        )
    )
    fired = rules.unionByName(pair_alert).where("_fired")
    return fired.select(
        F.row_number().over(Window.orderBy("_order")).cast("int").alias("position"),
        "type", "severity", "metric", "change", "message",
    )


def daily_sales(ev: DataFrame, as_of=None, days: float = 7) -> DataFrame:
    """Purchases and purchase revenue per UTC date that had purchases, ascending."""
    return (
        ev.where(in_window("event_time", as_of, days=days) & (F.col("event_type") == "purchase"))
        .groupBy(F.to_date("event_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("daily_purchases"), F.sum("price").alias("daily_revenue"))
        .orderBy("date")
    )


def revenue_forecast(daily: DataFrame, days_used: int = 3) -> DataFrame:
    """Mean revenue of the latest ``days_used`` dates that had sales; null with fewer dates."""
    latest = daily.orderBy(F.desc("date")).limit(days_used)
    agg = latest.agg(F.count(F.lit(1)).alias("_n"), F.avg("daily_revenue").alias("_avg"))
    full = F.col("_n") == days_used
    return agg.select(
        F.when(full, F.col("_avg")).alias("expected_daily_revenue"),
        F.when(full, F.lit(days_used)).otherwise(F.lit(0)).cast("int").alias("days_used"),
    )


# DuckDB statements at the default parameters (as of 2026-05-01), used by the tests.
PERIOD_COMPARISON_SQL = """
WITH w AS (SELECT *, CASE WHEN event_time >= TIMESTAMPTZ '2026-04-30 00:00:00+00' THEN 'current' ELSE 'previous' END AS period
           FROM shop_events
           WHERE event_time >= TIMESTAMPTZ '2026-04-29 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-05-01 00:00:00+00'),
p AS (SELECT * FROM (VALUES ('current'), ('previous')) t(period)),
g AS (SELECT period, count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
             count(DISTINCT user_id) AS unique_users, sum(price) AS revenue, avg(price) AS avg_price
      FROM w GROUP BY period)
SELECT p.period, coalesce(add_to_carts, 0) AS add_to_carts, coalesce(purchases, 0) AS purchases,
       coalesce(product_views, 0) AS product_views, coalesce(unique_users, 0) AS unique_users,
       coalesce(revenue, 0.0) AS revenue, coalesce(avg_price, 0.0) AS avg_price,
       CASE WHEN coalesce(product_views, 0) > 0 THEN purchases * 100.0 / product_views ELSE 0.0 END AS conversion_rate
FROM p LEFT JOIN g USING (period)
"""

ADJACENT_VIEW_PAIRS_SQL = """
WITH v AS (SELECT session_id, product_id AS product_a,
                  lead(product_id) OVER (PARTITION BY session_id ORDER BY event_time, event_id, product_id) AS product_b
           FROM shop_events
           WHERE event_type = 'product_view' AND product_id <> ''
             AND event_time >= TIMESTAMPTZ '2026-04-24 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-05-01 00:00:00+00'),
g AS (SELECT product_a, product_b, count(*) AS co_views FROM v WHERE product_b IS NOT NULL GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY co_views DESC, product_a, product_b)::INTEGER AS rank, product_a, product_b, co_views
FROM g QUALIFY rank <= 5
"""

DAILY_SALES_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS date, count(*) AS daily_purchases, sum(price) AS daily_revenue
FROM shop_events
WHERE event_type = 'purchase'
  AND event_time >= TIMESTAMPTZ '2026-04-24 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
GROUP BY 1 ORDER BY 1
"""

REVENUE_FORECAST_SQL = """
WITH d AS (""" + DAILY_SALES_SQL + """),
l AS (SELECT * FROM d ORDER BY date DESC LIMIT 3)
SELECT CASE WHEN count(*) = 3 THEN avg(daily_revenue) END AS expected_daily_revenue,
       (CASE WHEN count(*) = 3 THEN 3 ELSE 0 END)::INTEGER AS days_used
FROM l
"""
