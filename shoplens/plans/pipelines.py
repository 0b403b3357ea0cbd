"""Data jobs that write: ingestion, outbox relay, compaction, exchange, purges and audits.

Every job writes to locations it is given (or fresh folders under the shared
checkpoint root when run from a data folder), never over a location it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from shoplens import schemas
from shoplens.functions.numbering import number_rows
from shoplens.operators import attribution, carts, identities, ingest, insights, log_audits, outbox, recovery
from shoplens.plans.settings import EVENTS_SINCE, RELAY_RUN_TIME, REPORT_AS_OF, TEST_PREFIXES
from shoplens.session import apply_defaults, new_work_dir
from shoplens.sources import event_log
from shoplens.sources.tables import read_if_present, read_table

RELAY_BATCH = "relay_batch"
# Layout of the relay's event folder: the outbox id, the event, its relay batch and month partition.
RELAY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + list(schemas.EVENTS.fields)
    + [T.StructField(RELAY_BATCH, T.LongType()), T.StructField(event_log.MONTH, T.IntegerType())]
)


def read_relayed(spark: SparkSession, relay_path: str) -> DataFrame:
    """Events written by the relay, with their outbox ids."""
    return spark.read.schema(RELAY_SCHEMA).parquet(relay_path)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, data_dir, name)


# Ingestion -----------------------------------------------------------------------------

def ingest_bodies(bodies: DataFrame, log_path: str, quarantine_path: str) -> None:
    """Append accepted events to the log and write both quarantines (bodies and bad times).

    Bodies are parsed once: the parsed rows are persisted for the three writes
    (a lost executor only recomputes its own partitions from the source).
    """
    parsed = ingest.parse_and_normalize(bodies).persist()
    try:
        events, rejected, bad_times = ingest.split_outcomes(parsed)
        event_log.write_events(events, log_path, mode="append")
        rejected.write.mode("append").parquet(f"{quarantine_path}/no_events")
        bad_times.write.mode("append").parquet(f"{quarantine_path}/bad_time")
    finally:
        parsed.unpersist()


def ingest_track_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "ingest")
    ingest_bodies(_read(spark, data_dir, "track_batches"), f"{work}/events", f"{work}/quarantine")
    return event_log.read_events(spark, f"{work}/events")


def parse_event_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_event_batches(_read(spark, data_dir, "track_batches"))


def enrich_batch_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.enrich_batch_events(_read(spark, data_dir, "track_batches"))


# Outbox relay --------------------------------------------------------------------------

def relay_outbox(outbox_rows: DataFrame, relay_path: str, snapshot_path: str | None, run_time, batch_size: int = 500) -> None:
    """Relay every unsent outbox row to the relay's event folder, then write the next outbox snapshot.

    The relay folder stores each event with its outbox ``id``: it is both the
    event log's relay partition and the acknowledgement record. A rerun (say
    after a crash between the two writes) skips ids already relayed, so each
    event is written once. Rows are numbered oldest first by (created_at, id)
    and tagged with their batch of ``batch_size``, in one distributed pass.
    ``snapshot_path=None`` skips the snapshot (a stream records acknowledgements instead).
    """
    spark = outbox_rows.sparkSession
    pending = outbox_rows.where(F.col("sent") == F.lit(False))
    done = read_if_present(spark, relay_path, RELAY_SCHEMA)
    if done is not None:
        pending = pending.join(done.select("id"), "id", "left_anti")
    numbered = number_rows(pending, [F.asc_nulls_last("created_at"), F.asc("id")], "_rn")
    relayed = outbox.outbox_to_events(numbered, run_time, "_rn").select(
        "id", *schemas.EVENT_COLUMNS,
        ((F.col("_rn") - 1) / batch_size).cast("long").alias(RELAY_BATCH),
        event_log.month_of("event_time").alias(event_log.MONTH),
    )
    relayed.write.mode("append").partitionBy(event_log.MONTH).parquet(relay_path)
    if snapshot_path is None:
        return
    acked = read_relayed(spark, relay_path).select("id")
    outbox.outbox_mark_sent(outbox_rows, acked, run_time).write.mode("errorifexists").parquet(snapshot_path)


def relay_outbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "relay")
    relay_outbox(_read(spark, data_dir, "outbox_events"), f"{work}/relay", f"{work}/outbox_1", RELAY_RUN_TIME)
    return read_relayed(spark, f"{work}/relay").select(*schemas.EVENT_COLUMNS)


def outbox_pending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outbox.outbox_pending(_read(spark, data_dir, "outbox_events"))


def outbox_to_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outbox.outbox_to_events(_read(spark, data_dir, "outbox_events"), RELAY_RUN_TIME)


def outbox_mark_sent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _read(spark, data_dir, "outbox_events")
    snapshot = outbox.outbox_mark_sent(rows, outbox.outbox_pending(rows), RELAY_RUN_TIME)
    path = f"{new_work_dir(spark, 'outbox')}/snapshot"
    snapshot.write.parquet(path)
    return spark.read.schema(schemas.OUTBOX).parquet(path)


def append_to_outbox(rows: DataFrame, outbox_rows: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Number new rows behind the ids of an outbox and write them to ``path``; returns them with ids and all their columns."""
    last = outbox_rows.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = number_rows(rows, [F.asc(c) for c in order], "id").withColumn("id", F.col("id") + last)
    numbered.select(*schemas.OUTBOX.names).write.mode("errorifexists").parquet(path)
    return numbered


def orders_to_outbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue one purchase event per placed order and return the rows as written to the outbox."""
    lines = carts.checkout_orders(
        _read(spark, data_dir, "server_actions"), _read(spark, data_dir, "products"),
        _read(spark, data_dir, "subcategories"), _read(spark, data_dir, "subcollections"), with_order_id=True,
    )
    path = f"{new_work_dir(spark, 'orders')}/outbox"
    append_to_outbox(outbox.orders_to_outbox(lines), _read(spark, data_dir, "outbox_events"), path, ["created_at", "event_id"])
    return spark.read.schema(schemas.OUTBOX).parquet(path)


def queue_server_events(events: DataFrame, outbox_rows: DataFrame, path: str) -> DataFrame:
    """Write events raised on the server to ``path`` as new outbox rows; returns them with ids and all their columns.

    Numbering goes through its rows twice: to sample the ranges, then to deal them out. Parsing the events costs
    far more than reading them, so the finished rows are kept on disk until they are numbered.
    """
    rows = outbox.server_events_to_outbox(events).persist(StorageLevel.DISK_ONLY)
    try:
        return append_to_outbox(rows, outbox_rows, path, ["batch_id", "position"])
    finally:
        rows.unpersist()


def server_events_to_outbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue every submitted event as one raised on the server; returns the queued payloads' fields."""
    events = ingest.split_batches(_read(spark, data_dir, "track_batches")).where("accepted")
    path = f"{new_work_dir(spark, 'server-events')}/outbox"
    queued = queue_server_events(events, _read(spark, data_dir, "outbox_events"), path)
    return queued.select("batch_id", "position", "event_id", "created_at", "sent", *outbox.queued_fields())


def complete_client_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.complete_client_events(_read(spark, data_dir, "track_batches"), _read(spark, data_dir, "products"))


def visitor_identities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return identities.visitor_identities(
        _read(spark, data_dir, "shop_events"), _read(spark, data_dir, "server_actions"), _read(spark, data_dir, "cart_cookies"))


def stitch_purchase_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log with stitched purchases to a new location and read it back."""
    path = f"{new_work_dir(spark, 'stitched')}/events"
    event_log.write_events(attribution.stitch_purchase_sessions(_read(spark, data_dir, "shop_events")), path, mode="errorifexists")
    return event_log.read_events(spark, path)


def purchase_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.purchase_attribution(_read(spark, data_dir, "shop_events"))


def recover_lost_events(bodies: DataFrame, outbox_rows: DataFrame, log: DataFrame, recovered_path: str, aside_path: str, run_time) -> None:
    """Append to the log's recovered runs every event that neither ``log`` nor an earlier run holds; write unusable ones to ``aside_path``."""
    candidates = recovery.event_candidates(bodies, outbox_rows, run_time)
    candidates.where("not usable").drop("usable").write.mode("overwrite").parquet(aside_path)
    known = log.select("event_id").union(event_log.read_runs(log.sparkSession, recovered_path).select("event_id"))
    event_log.append_run(recovery.lost_events(candidates, known), recovered_path)


def recover_lost_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover what never reached the event log and return it."""
    work = new_work_dir(spark, "recovery")
    recover_lost_events(_read(spark, data_dir, "track_batches"), _read(spark, data_dir, "outbox_events"), _read(spark, data_dir, "shop_events"),
                        f"{work}/recovered", f"{work}/unusable", RELAY_RUN_TIME)
    return event_log.read_runs(spark, f"{work}/recovered")


# Event log -----------------------------------------------------------------------------

def events_since_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the event table out as the month-partitioned log, then scan only the months needed."""
    path = f"{new_work_dir(spark, 'log')}/events"
    event_log.write_events(_read(spark, data_dir, "shop_events"), path, mode="errorifexists")
    return event_log.read_events(spark, path, since=EVENTS_SINCE, until=REPORT_AS_OF)


def export_events_jsonl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'jsonl')}/events"
    event_log.write_events_jsonl(_read(spark, data_dir, "shop_events"), path)
    return event_log.read_events_jsonl(spark, path)


def compact_event_log(ev: DataFrame, path: str, keys=("event_id",)) -> None:
    """Write the compacted log to a new, month-partitioned location."""
    event_log.write_events(log_audits.compact_events(ev, keys), path, mode="errorifexists")


def compact_event_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'compact')}/events"
    compact_event_log(_read(spark, data_dir, "shop_events"), path)
    return event_log.read_events(spark, path)


def compact_events_reference_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audits.compact_events(_read(spark, data_dir, "shop_events"), log_audits.REFERENCE_KEY)


def purge_test_traffic(ev: DataFrame, outbox_rows: DataFrame, events_path: str, outbox_path: str, prefixes) -> None:
    event_log.write_events(log_audits.purge_tagged_events(ev, prefixes), events_path, mode="errorifexists")
    log_audits.purge_tagged_outbox(outbox_rows, prefixes).write.mode("errorifexists").parquet(outbox_path)


def purge_test_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "purge")
    purge_test_traffic(_read(spark, data_dir, "shop_events"), _read(spark, data_dir, "outbox_events"),
                       f"{work}/events", f"{work}/outbox", TEST_PREFIXES)
    return event_log.read_events(spark, f"{work}/events")


def tagged_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audits.tagged_event_counts(_read(spark, data_dir, "shop_events"), TEST_PREFIXES)


def delivery_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audits.delivery_audit(_read(spark, data_dir, "outbox_events"), _read(spark, data_dir, "shop_events"))


def outbox_log_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audits.outbox_log_reconciliation(
        _read(spark, data_dir, "outbox_events"), _read(spark, data_dir, "shop_events")
    )


def outbox_delivery_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audits.outbox_delivery_delay(_read(spark, data_dir, "outbox_events"))


# End to end ----------------------------------------------------------------------------

def checkout_to_daily_sales(
    actions: DataFrame, products: DataFrame, subcategories: DataFrame, subcollections: DataFrame, ev: DataFrame,
    work: str, as_of, run_time,
) -> DataFrame:
    """Replay carts to checkouts, queue them in an outbox, relay them into the log, report daily sales.

    The outbox and relay folders make the run restartable: a rerun relays no
    line twice because relayed outbox ids are skipped.
    """
    orders = carts.checkout_orders(actions, products, subcategories, subcollections)
    outbox_path = f"{work}/outbox"
    spark = actions.sparkSession
    if read_if_present(spark, outbox_path, schemas.OUTBOX) is None:
        with_ids = outbox.checkout_to_outbox(orders)
        number_rows(with_ids, [F.asc("created_at"), F.asc("event_id")], "id").select(
            "id", "event_id", "created_at", "event_type", "payload", "sent", "sent_at"
        ).write.parquet(outbox_path)
    queued = spark.read.schema(schemas.OUTBOX).parquet(outbox_path)
    relay_outbox(queued, f"{work}/relay", f"{work}/outbox_sent_{os.urandom(4).hex()}", run_time)
    relayed = read_relayed(spark, f"{work}/relay").select(*schemas.EVENT_COLUMNS)
    return insights.daily_sales(ev.select(*schemas.EVENT_COLUMNS).unionByName(relayed), as_of)


def checkout_to_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkout_to_daily_sales(
        _read(spark, data_dir, "server_actions"), _read(spark, data_dir, "products"),
        _read(spark, data_dir, "subcategories"), _read(spark, data_dir, "subcollections"),
        _read(spark, data_dir, "shop_events"), new_work_dir(spark, "checkout"), REPORT_AS_OF, RELAY_RUN_TIME,
    )
