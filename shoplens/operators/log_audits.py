"""Event-log upkeep and audits: compaction, smoke-test purges, delivery reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.outbox import effective_event_id, json_number, payload_text
from shoplens.schemas import EVENT_COLUMNS

REFERENCE_KEY = ("event_date", "event_type", "product_id")


def compact_events(ev: DataFrame, keys=("event_id",)) -> DataFrame:
    """One row per key: the latest ``event_time``; ties go to the smallest remaining columns in table order.

    Spark applies the limit of one row per key in each task before the shuffle too, so
    a hot key (such as '' ids) never gathers in one task. A null time counts as the latest.
    Idempotent: compacting the output again changes nothing.
    """
    rest = [c for c in EVENT_COLUMNS if c not in keys and c != "event_time"]
    best_first = Window.partitionBy(*keys).orderBy(F.desc_nulls_first("event_time"), *rest)
    ranked = ev.select(*EVENT_COLUMNS, F.row_number().over(best_first).alias("_rank"))
    return ranked.where("_rank = 1").select(*EVENT_COLUMNS)


def _starts_with_any(col: Column, prefixes) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col.startswith(p)
    return cond


def purge_tagged_events(ev: DataFrame, prefixes=("test-", "TEST-")) -> DataFrame:
    """Event rows kept after removing smoke-test traffic (user or product id with a test prefix)."""
    tagged = _starts_with_any(F.col("user_id"), prefixes) | _starts_with_any(F.col("product_id"), prefixes)
    return ev.where(~F.coalesce(tagged, F.lit(False)))


def purge_tagged_outbox(outbox: DataFrame, prefixes=("test-", "TEST-")) -> DataFrame:
    """Outbox rows kept: the same rule on the payload's user and product ids; no ids keeps the row."""
    tagged = _starts_with_any(payload_text("user_id"), prefixes) | _starts_with_any(payload_text("product_id"), prefixes)
    return outbox.where(~F.coalesce(tagged, F.lit(False)))


def tagged_event_counts(ev: DataFrame, prefixes=("test-", "TEST-")) -> DataFrame:
    """Smoke-test rows per event type, matched on the user id prefix only (case-sensitive)."""
    return (
        ev.where(_starts_with_any(F.col("user_id"), prefixes))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def _log_counts(ev: DataFrame) -> DataFrame:
    return ev.groupBy(F.col("event_id").alias("effective_id")).agg(
        F.count(F.lit(1)).alias("log_rows"), F.min("price").alias("_log_price")
    )


def _with_log_rows(outbox: DataFrame, ev: DataFrame) -> DataFrame:
    return outbox.withColumn("effective_id", effective_event_id()).join(_log_counts(ev), "effective_id", "left").withColumn(
        "log_rows", F.coalesce("log_rows", F.lit(0)).cast("long")
    )


def delivery_status(log_rows: Column, sent: Column) -> Column:
    return (
        F.when(log_rows > 1, F.lit("duplicated"))
        .when(log_rows == 1, F.lit("delivered"))
        .when(F.coalesce(sent, F.lit(False)), F.lit("missing"))
        .otherwise(F.lit("pending"))
    )


def delivery_audit(outbox: DataFrame, ev: DataFrame) -> DataFrame:
    """Each outbox row labelled pending, delivered, missing or duplicated by log rows of its effective id.

    Log rows are first counted per event id (a partial aggregate), so the join
    carries one row per id however often an id repeats.
    """
    joined = _with_log_rows(outbox, ev)
    return joined.select("id", "effective_id", "log_rows", delivery_status(F.col("log_rows"), F.col("sent")).alias("status"))


def outbox_log_reconciliation(outbox: DataFrame, ev: DataFrame) -> DataFrame:
    """Per UTC date of ``created_at``: outbox rows and revenue against what reached the log."""
    joined = _with_log_rows(outbox, ev)
    payload_price = json_number(F.col("payload"), "$.price")
    matched = F.col("log_rows") > 0
    sent = F.coalesce(F.col("sent"), F.lit(False))
    return joined.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("outbox_rows"),
        F.sum(payload_price).alias("outbox_revenue"),
        F.count_if(matched).alias("delivered"),
        F.count_if(F.col("log_rows") > 1).alias("duplicated"),
        F.count_if(sent & ~matched).alias("missing"),
        F.count_if(~sent & ~matched).alias("pending"),
        F.coalesce(F.sum(F.when(matched, F.col("_log_price"))), F.lit(0.0)).alias("log_revenue"),
    )


def outbox_delivery_delay(outbox: DataFrame, targets=(2, 5)) -> DataFrame:
    """Per UTC date of ``created_at``: how fast sent outbox rows were relayed.

    ``sent_rows``, mean and largest delay in seconds between creation and
    ``sent_at``, and how many rows met each delivery target (seconds), for
    rows that are sent with both times known.
    """
    sent = outbox.where(F.coalesce(F.col("sent"), F.lit(False)) & F.col("created_at").isNotNull() & F.col("sent_at").isNotNull())
    delay = (F.unix_micros("sent_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return sent.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("sent_rows"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        *[F.count_if(delay <= t).alias(f"within_{t}s") for t in targets],
    )


OUTBOX_DELIVERY_DELAY_SQL = """
WITH s AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS date,
                  (epoch_us(sent_at) - epoch_us(created_at)) / 1000000.0 AS delay
           FROM outbox_events WHERE coalesce(sent, false) AND created_at IS NOT NULL AND sent_at IS NOT NULL)
SELECT date, count(*) AS sent_rows, avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay <= 2) AS within_2s, count(*) FILTER (WHERE delay <= 5) AS within_5s
FROM s GROUP BY date
"""

TAGGED_EVENT_COUNTS_SQL = """
SELECT event_type, count(*) AS events FROM shop_events
WHERE starts_with(user_id, 'test-') OR starts_with(user_id, 'TEST-') GROUP BY event_type
"""

PURGE_TEST_TRAFFIC_SQL = """
SELECT * FROM shop_events
WHERE NOT (starts_with(user_id, 'test-') OR starts_with(user_id, 'TEST-')
           OR starts_with(product_id, 'test-') OR starts_with(product_id, 'TEST-'))
"""

COMPACT_EVENT_LOG_SQL = """
SELECT event_id, event_time, event_date, user_id, session_id, event_type, product_id, category, price, page, referrer,
       device_family, country, properties
FROM shop_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time DESC, event_date, user_id, session_id, event_type,
                           product_id, category, price, page, referrer, device_family, country, properties) = 1
"""

COMPACT_EVENTS_REFERENCE_KEY_SQL = """
SELECT event_id, event_time, event_date, user_id, session_id, event_type, product_id, category, price, page, referrer,
       device_family, country, properties
FROM shop_events
QUALIFY row_number() OVER (PARTITION BY event_date, event_type, product_id
                           ORDER BY event_time DESC, event_id, user_id, session_id, category, price, page, referrer,
                                    device_family, country, properties) = 1
"""

DELIVERY_AUDIT_SQL = """
WITH o AS (SELECT id, sent, coalesce(nullif(try(json_extract_string(payload, '$.event_id')), ''), event_id) AS effective_id
           FROM outbox_events),
l AS (SELECT event_id, count(*) AS n FROM shop_events GROUP BY 1)
SELECT o.id, o.effective_id, coalesce(l.n, 0) AS log_rows,
       CASE WHEN coalesce(l.n, 0) > 1 THEN 'duplicated' WHEN coalesce(l.n, 0) = 1 THEN 'delivered'
            WHEN coalesce(o.sent, false) THEN 'missing' ELSE 'pending' END AS status
FROM o LEFT JOIN l ON l.event_id = o.effective_id
"""

EVENTS_SINCE_SQL = """
SELECT * FROM shop_events
WHERE event_time >= TIMESTAMPTZ '2026-04-24 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
"""

RECENT_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY event_time DESC, event_id)::INTEGER AS rank, *
FROM shop_events WHERE event_type = 'purchase' QUALIFY rank <= 5
"""

OUTBOX_LOG_RECONCILIATION_SQL = """
WITH o AS (SELECT id, sent, CAST(timezone('UTC', created_at) AS DATE) AS date,
                  coalesce(nullif(try(json_extract_string(payload, '$.event_id')), ''), event_id) AS effective_id,
                  CASE WHEN try(json_type(payload, '$.price')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                       THEN CAST(json_extract(payload, '$.price') AS DOUBLE) ELSE 0.0 END AS price
           FROM outbox_events),
l AS (SELECT event_id, count(*) AS n, min(price) AS log_price FROM shop_events GROUP BY 1),
j AS (SELECT o.*, coalesce(l.n, 0) AS n, l.log_price FROM o LEFT JOIN l ON l.event_id = o.effective_id)
SELECT date, count(*) AS outbox_rows, sum(price) AS outbox_revenue,
       count(*) FILTER (WHERE n > 0) AS delivered, count(*) FILTER (WHERE n > 1) AS duplicated,
       count(*) FILTER (WHERE coalesce(sent, false) AND n = 0) AS missing,
       count(*) FILTER (WHERE NOT coalesce(sent, false) AND n = 0) AS pending,
       coalesce(sum(log_price) FILTER (WHERE n > 0), 0.0) AS log_revenue
FROM j GROUP BY date
"""
