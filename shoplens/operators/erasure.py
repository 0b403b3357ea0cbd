"""Erasing the personal data of users who ask for it, from every table and from the JSON texts in them."""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.jsontext import whole_json
from shoplens.operators.ingest import submitted_events

#: Fields of a JSON object that tell who a user is.
PERSONAL_FIELDS = ("user_id", "username", "ip")


def users_signed_out(users: DataFrame, actions: DataFrame) -> DataFrame:
    """``user_id, username`` of the users whose latest action is a sign-out."""
    latest = actions.where("user_id is not null").groupBy("user_id").agg(F.max_by("action", F.struct("action_time", "action_id")).alias("action"))
    return latest.where("action = 'sign_out'").join(users.select(F.col("id").alias("user_id"), "username"), "user_id").select("user_id", "username")


def _without_person(text: str, ids: set[str], objects: Callable[[dict], list]) -> str:
    """JSON ``text`` without the personal fields of those of its ``objects`` that name a user in ``ids``."""
    value = json.loads(text)
    for item in objects(value):
        if isinstance(item, dict) and str(item.get("user_id")) in ids:
            for field in PERSONAL_FIELDS:
                item.pop(field, None)
    return json.dumps(value, ensure_ascii=False)


def _erased_json(text: Column, ids: Column, objects: Callable[[dict], list]) -> Column:
    @F.arrow_udf("string")
    def erase(texts: pa.Array, ids: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), ids.to_pylist())
        return pa.array([_without_person(text, set(found), objects) if found else text for text, found in rows], pa.string())

    return erase(text, ids)


class Erasure:
    """Finds and erases what ``requests(user_id, username)`` ask for. Each table's rows keep their place and all other values."""

    def __init__(self, requests: DataFrame):
        self.requests = requests.select("user_id", F.col("user_id").cast("string").alias("_id"), "username")

    def _marked(self, table: DataFrame, key: str, named: Column) -> DataFrame:
        """``table`` with ``_found``: the requests' ids among the user ids ``named`` in each row; null without any."""
        hits = table.select(key, F.explode(F.array_distinct(named)).alias("_id")).join(self.requests.select("_id"), "_id")
        return table.join(hits.groupBy(key).agg(F.collect_set("_id").alias("_found")), key, "left")

    def users(self, users: DataFrame) -> tuple[DataFrame, DataFrame]:
        ids = self.requests.select(F.col("user_id").alias("id"))
        return users.join(ids, "id", "left_anti"), self._counts("users", users.join(ids, "id").select(F.col("id").cast("string").alias("_id")))

    def events(self, ev: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The event log has no nulls: an erased user is ''."""
        named = ev.where("user_id <> ''").join(self.requests.select(F.col("_id").alias("user_id"), F.lit(True).alias("_hit")), "user_id", "left")
        kept = named.withColumn("user_id", F.when(F.col("_hit"), "").otherwise(F.col("user_id"))).select(*ev.columns)
        return kept.union(ev.where("user_id = ''")), self._counts("shop_events", named.where("_hit").select(F.col("user_id").alias("_id")))

    def carts(self, cookies: DataFrame) -> tuple[DataFrame, DataFrame]:
        marked = self._marked(cookies, "snapshot_id", F.array(F.col("user_id").cast("string")))
        kept = marked.withColumn("user_id", F.when(F.col("_found").isNull(), F.col("user_id"))).select(*cookies.columns)
        return kept, self._counts("cart_cookies", marked.select(F.explode("_found").alias("_id")))

    def actions(self, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Actions name a user by id or, on sign-in, by exact username; either may belong to another user than the other."""
        by_name = self.requests.groupBy("username").agg(F.min("_id").alias("_named"))
        named = actions.where("username is not null").join(by_name, "username").select("action_id", "_named")
        marked = self._marked(actions.join(named, "action_id", "left"), "action_id", F.array(F.col("user_id").cast("string"), F.col("_named")))
        by_id = F.coalesce(F.array_contains("_found", F.col("user_id").cast("string")), F.lit(False))
        kept = marked.select(*[
            {"user_id": F.when(~by_id, F.col(c)), "username": F.when(F.col("_named").isNull(), F.col(c)),
             "ip": F.when(F.col("_found").isNull(), F.col(c))}.get(c, F.col(c)).alias(c) for c in actions.columns])
        return kept, self._counts("server_actions", marked.select(F.explode("_found").alias("_id")))

    def outbox(self, outbox: DataFrame) -> tuple[DataFrame, DataFrame]:
        marked = self._marked(outbox, "id", F.array(F.get_json_object(whole_json(F.col("payload")), "$.user_id")))
        kept = marked.withColumn("payload", _erased_json(F.col("payload"), F.col("_found"), lambda value: [value])).select(*outbox.columns)
        return kept, self._counts("outbox_events", marked.select(F.explode("_found").alias("_id")))

    def bodies(self, bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
        named = F.transform(submitted_events(F.col("body")), lambda event: F.get_json_object(event, "$.user_id"))
        marked = self._marked(bodies, "batch_id", named)
        kept = marked.withColumn("body", _erased_json(F.col("body"), F.col("_found"), lambda value: value["events"])).select(*bodies.columns)
        return kept, self._counts("track_batches", marked.select(F.explode("_found").alias("_id")))

    def _counts(self, table: str, hits: DataFrame) -> DataFrame:
        return hits.groupBy(F.col("_id").cast("bigint").alias("user_id")).agg(F.count(F.lit(1)).alias("rows")).select(
            "user_id", F.lit(table).alias("table_name"), "rows")


def unreadable_texts(outbox: DataFrame, bodies: DataFrame) -> DataFrame:
    """``table_name, id, text`` of payloads and bodies that are no JSON: what they hold about a user must be looked up by hand."""
    return (
        outbox.where(whole_json(F.col("payload")).isNull()).select(F.lit("outbox_events").alias("table_name"), "id", F.col("payload").alias("text"))
        .union(bodies.where(whole_json(F.col("body")).isNull()).select(F.lit("track_batches"), "batch_id", "body")))
