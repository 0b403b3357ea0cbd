"""Visitors: the sessions, carts and user ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.graphs import connected_components
from shoplens.session import materialize

#: Session ids that many browsers share, or that stand for none.
NO_SESSION = ("", "unknown")


def visitor_identities(ev: DataFrame, actions: DataFrame, cookies: DataFrame) -> DataFrame:
    """One row per session, cart and user id with the visitor it belongs to: ``kind, member, visitor_id, visitor_size``.

    A row that names a session or cart and a user links the two, and a chain of links makes one visitor. Its id is
    the smallest of its members, each written ``kind:member``.

    Most sessions and carts have one user and need no search: only those with several link users to each other, each user to
    the smallest one. Components are found among these users alone, a graph far smaller than the log.
    """
    def named(kind: str, table: DataFrame, member, user) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), member.alias("member"), F.nullif(user.cast("string"), F.lit("")).alias("user"))

    cart, user = F.nullif(F.col("cart_id"), F.lit("")), F.col("user_id")
    session = F.when(~F.col("session_id").isin(*NO_SESSION), F.col("session_id"))
    pairs = materialize(
        named("session", ev, session, user).union(named("cart", actions, cart, user)).union(named("cart", cookies, cart, user))
        .where("member is not null or user is not null").distinct())
    holders = pairs.where("member is not null").groupBy("kind", "member").agg(F.min("user").alias("lead"), F.max("user").alias("last"))
    shared = holders.where("lead < last").select("kind", "member", "lead")
    links = pairs.where("user is not null").join(shared, ["kind", "member"]).select(F.col("user").alias("a"), F.col("lead").alias("b"))
    roots = connected_components(links)
    users = pairs.where("user is not null").select("user").distinct().select(F.lit("user").alias("kind"), F.col("user").alias("member"), F.col("user").alias("lead"))
    members = materialize(
        holders.select("kind", "member", "lead").union(users).join(roots, F.col("lead") == F.col("node"), "left")
        .select("kind", "member", F.concat_ws(":", "kind", "member").alias("name"), F.coalesce("root", "lead").alias("root")))
    visitors = members.where("root is not null").groupBy("root").agg(F.min("name").alias("visitor_id"), F.count(F.lit(1)).alias("visitor_size"))
    alone = members.where("root is null").select("kind", "member", F.col("name").alias("visitor_id"), F.lit(1).cast("bigint").alias("visitor_size"))
    return members.join(visitors, "root").select("kind", "member", "visitor_id", "visitor_size").union(alone)
