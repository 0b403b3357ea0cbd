"""Erasure of users against a plain search of all rows. Users and rows are read from a data folder or made up."""

import json

import pytest

from shoplens import schemas
from shoplens.operators.erasure import Erasure
from shoplens.plans.erasure import TABLES, erase_users
from shoplens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_second_run_finds_nothing_and_other_values_stay(spark, data_root, tmp_path, folder):
    data = f"{data_root}/{folder}"
    report = {(r.user_id, r.table_name): r.rows for r in erase_users(spark, data, f"{tmp_path}/once").collect()}
    gone = {str(user) for user, _ in report}
    before = {name: read_table(spark, data, name).collect() for name in TABLES}
    after = {name: read_table(spark, f"{tmp_path}/once", name).collect() for name in TABLES}
    assert gone and erase_users(spark, f"{tmp_path}/once", f"{tmp_path}/twice").count() == 0
    names = {r.username: str(r.id) for r in before["users"] if str(r.id) in gone}

    def json_users(text, objects):
        try:
            return {str(item.get("user_id")) for item in objects(json.loads(text)) if isinstance(item, dict)}
        except (ValueError, TypeError, KeyError, AttributeError):
            return set()

    named = {
        "users": lambda r: {str(r.id)}, "shop_events": lambda r: {r.user_id}, "cart_cookies": lambda r: {str(r.user_id)},
        "server_actions": lambda r: {str(r.user_id), names.get(r.username)}, "outbox_events": lambda r: json_users(r.payload, lambda v: [v]),
        "track_batches": lambda r: json_users(r.body, lambda v: v["events"]),
    }
    expected = {}
    for table, rows in before.items():
        for row in rows:
            for user in named[table](row) & gone:
                expected[int(user), table] = expected.get((int(user), table), 0) + 1
        assert not any(named[table](row) & gone for row in after[table])
        assert len(after[table]) == len(rows) - (len(gone) if table == "users" else 0)
    assert report == expected
    sales = lambda rows: sorted((r.event_id, r.price) for r in rows if r.event_type == "purchase")
    assert sales(before["shop_events"]) == sales(after["shop_events"])


def test_only_the_person_is_taken_out_of_json(spark):
    erasure = Erasure(spark.createDataFrame([(7, "ann")], "user_id bigint, username string"))
    payloads = ['{"user_id": 7, "price": 1.50, "properties": {"user_id": "7"}}', '{"user_id": "70"}', '{"user_id": "7"} x']
    rows = spark.createDataFrame([(k, f"e{k}", None, "purchase", p, True, None) for k, p in enumerate(payloads)], schemas.OUTBOX)
    kept, report = erasure.outbox(rows)
    found = [r.payload for r in kept.orderBy("id").collect()]
    assert json.loads(found[0]) == {"price": 1.5, "properties": {"user_id": "7"}} and found[1:] == payloads[1:]
    assert [tuple(r) for r in report.collect()] == [(7, "outbox_events", 1)]
    body = json.dumps({"events": [{"user_id": "7", "page": "/"}, {"user_id": 7}, {"user_id": "8"}, 5]})
    kept, report = erasure.bodies(spark.createDataFrame([(1, None, None, body)], schemas.TRACK_BATCHES))
    assert json.loads(kept.first().body) == {"events": [{"page": "/"}, {}, {"user_id": "8"}, 5]} and report.first().rows == 1
    action = spark.createDataFrame([(1, None, "sign_in", None, None, 8, "ann", "::1"), (2, None, "sign_in", None, None, 8, "Ann", "::1")], schemas.SERVER_ACTIONS)
    kept = erasure.actions(action)[0].orderBy("action_id").select("user_id", "username", "ip").collect()
    assert [tuple(r) for r in kept] == [(8, None, None), (8, "Ann", "::1")]
