import pytest

from shoplens import schemas
from shoplens.operators import log_audits
from shoplens.plans import pipelines
from shoplens.plans.settings import RELAY_RUN_TIME
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table
from tests.events_fixture import event, events_df
from tests.oracle import check, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_recent_events_sql(spark, sf001, con):
    from shoplens.plans import dashboard

    check(dashboard.recent_events_job(spark, sf001), con, log_audits.RECENT_EVENTS_SQL)


def test_jsonl_round_trip_is_exact(spark, sf001):
    original = read_table(spark, sf001, "shop_events")
    back = pipelines.export_events_jsonl_job(spark, sf001)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_compaction_idempotent(spark, data_root):
    ev = read_table(spark, f"{data_root}/odd", "shop_events")
    once = log_audits.compact_events(ev)
    twice = log_audits.compact_events(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == ev.select("event_id").distinct().count()


def test_compaction_keeps_one_row_of_repeats_and_nulls(spark):
    """Of one id: the latest time, a missing one first; then the smallest columns, missing ones first. No id is an id too."""
    first = event(0, "page_view", event_id="a")
    changed = lambda row, **values: tuple(values.get(c, v) for c, v in zip(schemas.EVENT_COLUMNS, row, strict=True))
    late = changed(event(9, "page_view", event_id="a"), price=2.0)
    timeless = changed(event(5, "page_view", event_id="b"), event_time=None)
    unpriced = changed(event(3, "purchase"), event_id=None, price=None)
    rows = [first, first, late, changed(late, price=10.0), changed(late, user_id="u2", price=1.0), event(7, "page_view", event_id="b"), timeless,
            changed(unpriced, price=-1.0), unpriced, changed(first, event_id="A"), changed(first, event_id="")]
    found = log_audits.compact_events(events_df(spark, rows)).collect()
    kept = events_df(spark, [late, timeless, unpriced, changed(first, event_id="A"), changed(first, event_id="")]).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, kept))


def test_compaction_shuffles_one_row_per_key_and_task_with_each_column_once(spark, sf001):
    plan = log_audits.compact_events(read_table(spark, sf001, "shop_events"))._jdf.queryExecution().executedPlan().toString()
    above, shuffled = plan.split("Exchange hashpartitioning(event_id")
    assert "row_number(), 1, Final" in above and "row_number(), 1, Partial" in shuffled
    assert "struct(" not in shuffled


def test_events_since_prunes_months(spark, sf001):
    df = pipelines.events_since_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_month" in plan and "PushedFilters" in plan


def test_relay_is_idempotent_after_restart(spark, sf001):
    rows = read_table(spark, sf001, "outbox_events")
    work = new_work_dir(spark, "relay-test")
    pipelines.relay_outbox(rows, f"{work}/relay", f"{work}/s1", RELAY_RUN_TIME)
    first = pipelines.read_relayed(spark, f"{work}/relay").count()
    pipelines.relay_outbox(rows, f"{work}/relay", f"{work}/s2", RELAY_RUN_TIME)
    assert pipelines.read_relayed(spark, f"{work}/relay").count() == first == rows.where("sent = false").count()
    snap = spark.read.parquet(f"{work}/s2")
    assert snap.where("sent = false").count() == 0 or rows.where("sent = false").count() == 0
    batches = pipelines.read_relayed(spark, f"{work}/relay").groupBy("relay_batch").count().collect()
    assert all(r["count"] <= 500 for r in batches)


TRACKED = [
    {"event_type": "product_view", "product_id": "p1", "properties": {"product_name": "", "n": 1}},
    {"event_id": "e2", "event_type": "add_to_cart", "product_id": "p1", "session_id": "s2", "properties": {"product_name": "Own"}},
    {"event_type": "purchase", "event_time": "", "session_id": "s3", "product_id": "p1", "price": "2.5", "device_family": "tv",
     "properties": {"quantity": 2, "price": 7, "category": "c", "product_name": "P"}},
    {"event_type": "purchase", "session_id": None, "page": None, "properties": None},
]


@pytest.fixture(scope="module")
def tracked(spark):
    """One made-up body, sent twice under different batch ids, and one that is no JSON object."""
    import datetime as dt
    import json

    body, at = json.dumps({"events": TRACKED}), dt.datetime(2026, 4, 1, 10, 0, 0, 5000)
    return spark.createDataFrame([(1, at, "Phone Mobile", body), (2, at, "", body), (3, at, None, body + " x")], schemas.TRACK_BATCHES)


def _python_ingest(bodies):
    """Independent plain-Python reading of the tracking bodies into log rows (the expected answer)."""
    import datetime as dt
    import json

    text_fields = ["event_id", "user_id", "session_id", "event_type", "product_id", "category", "page", "referrer",
                   "device_family", "country"]

    def text(v):
        if v is None or v == "":
            return ""
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))

    out = []
    for batch_id, received_at, body in bodies:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("events"), list) or not doc["events"]:
            continue
        for e in doc["events"]:
            e = e if isinstance(e, dict) else {}
            raw_time = e.get("event_time")
            if raw_time in (None, ""):
                t = received_at.replace(microsecond=0)
            else:
                try:
                    parsed = dt.datetime.fromisoformat(str(raw_time).replace("Z", "+00:00"))
                except ValueError:
                    continue
                if parsed.tzinfo is not None:
                    parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
                t = parsed.replace(microsecond=parsed.microsecond // 1000 * 1000)
            price = e.get("price")
            try:
                price = float(price) if price is not None and not isinstance(price, bool) else 0.0
            except ValueError:
                price = 0.0
            props = e.get("properties")
            props = json.dumps(props, ensure_ascii=False) if isinstance(props, dict) else "{}"
            row = {f: text(e.get(f)) for f in text_fields}
            out.append((row["event_id"], t, t.date(), row["user_id"], row["session_id"], row["event_type"],
                        row["product_id"], row["category"], price, row["page"], row["referrer"],
                        row["device_family"], row["country"], props))
    return out


def _python_outbox_events(rows, received_at):
    """Independent plain-Python decoding of outbox payloads into log rows (the expected answer)."""
    import datetime as dt
    import json
    import re

    def instant(text):
        if not isinstance(text, str) or not text:
            return None
        text = text.replace("Z", "+00:00")
        if re.search(r"[+-]\d\d$", text):
            text += ":00"
        try:
            t = dt.datetime.fromisoformat(text)
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t.replace(microsecond=t.microsecond // 1000 * 1000)

    out = []
    for rid, event_id, event_type, payload in rows:
        try:
            p = json.loads(payload)
        except ValueError:
            p = {}
        p = p if isinstance(p, dict) else {}
        t = instant(p.get("event_time")) or instant(p.get("created_at")) or received_at
        price = p.get("price")
        price = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else 0.0
        props = p.get("properties")
        props = json.dumps(props, ensure_ascii=False) if isinstance(props, dict) else "{}"

        def text(k):
            v = p.get(k)
            return "" if v is None else (v if isinstance(v, str) else json.dumps(v))

        out.append((rid, p.get("event_id") or event_id, t, t.date(), text("user_id"), text("session_id"),
                    p.get("event_type") or event_type, text("product_id"), text("category"), price, text("page"),
                    text("referrer"), text("device_family"), text("country"), props))
    return out
