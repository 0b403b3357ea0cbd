"""Session journeys: ordered step sequences, their most frequent forms and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.common import in_window, percent, top_k

ARROW = " → "
# Step labels of a journey summary, by event type.
PURCHASE_LABEL = "💰 Purchase"
CART_LABEL = "🛒 Add to Cart"
VIEW_LABEL = "👁️ View "
PAGE_LABEL = "📄 "


def session_journeys(ev: DataFrame, as_of=None, days: float = 1, min_steps: int = 3) -> DataFrame:
    """Per non-empty session with at least ``min_steps`` rows: its ordered steps and flags.

    Steps are ordered by (event_time, event_id) by sorting the collected structs,
    which compare field by field; the id is then dropped from the step.
    """
    rows = ev.where(in_window("event_time", as_of, days=days) & (F.col("session_id") != ""))
    step = F.struct(
        F.col("event_time").alias("timestamp"), "event_id", "event_type", "product_id", "page"
    )
    grouped = (
        rows.groupBy("session_id")
        .agg(
            F.array_sort(F.collect_list(step)).alias("_steps"),
            F.count(F.lit(1)).cast("int").alias("journey_length"),
            F.count_if(F.col("product_id") != "").cast("int").alias("products_viewed"),
            F.bool_or(F.col("event_type") == "purchase").alias("converted"),
        )
        .where(F.col("journey_length") >= min_steps)
    )
    journey = F.transform(
        "_steps",
        lambda x: F.struct(
            x["timestamp"].alias("timestamp"), x["event_type"].alias("event_type"),
            x["product_id"].alias("product_id"), x["page"].alias("page"),
        ),
    )
    return grouped.select("session_id", journey.alias("journey"), "journey_length", "products_viewed", "converted")


def step_label(x: Column) -> Column:
    return (
        F.when(x["event_type"] == "purchase", F.lit(PURCHASE_LABEL))
        .when(x["event_type"] == "add_to_cart", F.lit(CART_LABEL))
        .when(x["event_type"] == "product_view", F.concat(F.lit(VIEW_LABEL), F.substring(x["product_id"], 1, 20)))
        .otherwise(
            F.concat(F.lit(PAGE_LABEL), F.when(x["page"] != "", x["page"]).otherwise(x["event_type"]))
        )
    )


def summary_of(steps: Column) -> Column:
    return F.array_join(F.transform(steps, step_label), ARROW)


def top_journeys(journeys: DataFrame, limit: int | None = 20, by: str = "exact") -> DataFrame:
    """Groups sessions with equal step arrays (timestamps included) into ``frequency``.

    Ordered by frequency, then converted (both descending), then summary and
    first timestamp. ``limit=None`` keeps every distinct journey. ``by="shape"``
    groups on the steps without timestamps instead (see :func:`top_journey_shapes`).
    """
    if by == "shape":
        return top_journey_shapes(journeys, limit)
    grouped = journeys.groupBy("journey").agg(
        F.count(F.lit(1)).alias("frequency"), F.bool_or("converted").alias("converted")
    )
    shaped = grouped.select(
        F.transform(
            "journey",
            lambda x: F.struct(
                x["timestamp"].alias("timestamp"), x["event_type"].alias("event_type"),
                F.nullif(x["product_id"], F.lit("")).alias("product_id"),
                F.nullif(x["page"], F.lit("")).alias("page"),
            ),
        ).alias("path"),
        summary_of(F.col("journey")).alias("path_summary"),
        "frequency",
        "converted",
        F.col("journey")[0]["timestamp"].alias("_first"),
    )
    order = [F.desc("frequency"), F.desc("converted"), F.asc("path_summary"), F.asc("_first")]
    return top_k(shaped, order, limit).select("rank", "path", "path_summary", "frequency", "converted")


def top_journey_shapes(journeys: DataFrame, limit: int | None = 20) -> DataFrame:
    """Like :func:`top_journeys` but grouping on (type, product, page) steps without timestamps."""
    shapes = journeys.select(
        F.transform(
            "journey",
            lambda x: F.struct(
                x["event_type"].alias("event_type"), x["product_id"].alias("product_id"), x["page"].alias("page")
            ),
        ).alias("shape"),
        "converted",
    )
    grouped = shapes.groupBy("shape").agg(
        F.count(F.lit(1)).alias("frequency"), F.bool_or("converted").alias("converted")
    )
    shaped = grouped.select(
        "shape",
        summary_of(F.col("shape")).alias("shape_summary"),
        F.size("shape").cast("int").alias("shape_length"),
        "frequency",
        "converted",
    )
    order = [F.desc("frequency"), F.desc("converted"), F.asc("shape_summary"), F.asc("shape")]
    return top_k(shaped, order, limit).select("rank", "shape_summary", "shape_length", "frequency", "converted")


def common_paths(top: DataFrame, limit: int = 10) -> DataFrame:
    """Event-type patterns of the listed journeys without page views, by summed frequency."""
    pattern = F.array_join(
        F.filter(F.transform("path", lambda x: x["event_type"]), lambda t: t != F.lit("page_view")), ARROW
    )
    grouped = (
        top.select(pattern.alias("pattern"), "frequency")
        .where(F.col("pattern") != "")
        .groupBy("pattern")
        .agg(F.sum("frequency").alias("count"))
    )
    return top_k(grouped, [F.desc("count"), F.asc("pattern")], limit).select("rank", "pattern", "count")


def journey_summary(top: DataFrame) -> DataFrame:
    """Sessions covered by the listed journeys and the unweighted share of them that converted."""
    agg = top.agg(
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("total_journeys"),
        F.count_if("converted").alias("_conv"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select("total_journeys", percent(F.col("_conv"), F.col("_n")).alias("conversion_rate"))


# DuckDB statements at the default parameters (1 day to 2026-05-01, at least 3 steps),
# used by the tests as an independent check.
_JOURNEYS_CTE = """
WITH w AS (SELECT * FROM shop_events
           WHERE event_time >= TIMESTAMPTZ '2026-04-30 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
             AND session_id <> ''),
j AS (SELECT session_id,
             list({'timestamp': event_time, 'event_type': event_type, 'product_id': product_id, 'page': page}
                  ORDER BY event_time, event_id, event_type, product_id, page) AS journey,
             count(*)::INTEGER AS journey_length,
             (count(*) FILTER (WHERE product_id <> ''))::INTEGER AS products_viewed,
             bool_or(event_type = 'purchase') AS converted
      FROM w GROUP BY session_id HAVING count(*) >= 3)
"""

SESSION_JOURNEYS_SQL = _JOURNEYS_CTE + "SELECT session_id, journey, journey_length, products_viewed, converted FROM j\n"

_LABEL_SQL = """list_aggregate(list_transform({col}, lambda x: CASE
      WHEN x.event_type = 'purchase' THEN '💰 Purchase'
      WHEN x.event_type = 'add_to_cart' THEN '🛒 Add to Cart'
      WHEN x.event_type = 'product_view' THEN '👁️ View ' || substring(x.product_id, 1, 20)
      ELSE '📄 ' || CASE WHEN x.page <> '' THEN x.page ELSE x.event_type END END), 'string_agg', ' → ')"""

TOP_JOURNEYS_SQL = _JOURNEYS_CTE + """,
g AS (SELECT journey, count(*) AS frequency, bool_or(converted) AS converted FROM j GROUP BY journey),
t AS (SELECT list_transform(journey, lambda x: {'timestamp': x.timestamp, 'event_type': x.event_type,
              'product_id': nullif(x.product_id, ''), 'page': nullif(x.page, '')}) AS path,
             """ + _LABEL_SQL.format(col="journey") + """ AS path_summary, frequency, converted,
             journey[1].timestamp AS first_ts FROM g)
SELECT row_number() OVER (ORDER BY frequency DESC, converted DESC, path_summary, first_ts)::INTEGER AS rank,
       path, path_summary, frequency, converted
FROM t QUALIFY rank <= 20
"""

TOP_JOURNEY_SHAPES_SQL = _JOURNEYS_CTE + """,
s AS (SELECT list_transform(journey, lambda x: {'event_type': x.event_type, 'product_id': x.product_id, 'page': x.page})
             AS shape, converted FROM j),
g AS (SELECT shape, count(*) AS frequency, bool_or(converted) AS converted FROM s GROUP BY shape),
t AS (SELECT shape, """ + _LABEL_SQL.format(col="shape") + """ AS shape_summary, len(shape)::INTEGER AS shape_length,
             frequency, converted FROM g)
SELECT row_number() OVER (ORDER BY frequency DESC, converted DESC, shape_summary, shape)::INTEGER AS rank,
       shape_summary, shape_length, frequency, converted
FROM t QUALIFY rank <= 20
"""

COMMON_PATHS_SQL = """
WITH top AS (""" + TOP_JOURNEYS_SQL + """),
p AS (SELECT array_to_string(list_filter(list_transform(path, lambda x: x.event_type), lambda t: t <> 'page_view'), ' → ')
             AS pattern, frequency FROM top),
g AS (SELECT pattern, sum(frequency)::BIGINT AS count FROM p WHERE pattern <> '' GROUP BY pattern)
SELECT row_number() OVER (ORDER BY count DESC, pattern)::INTEGER AS rank, pattern, count FROM g QUALIFY rank <= 10
"""

JOURNEY_SUMMARY_SQL = """
WITH top AS (""" + TOP_JOURNEYS_SQL + """)
SELECT coalesce(sum(frequency), 0)::BIGINT AS total_journeys,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE converted)) * 100.0 / count(*) ELSE 0.0 END
         AS conversion_rate
FROM top
"""
