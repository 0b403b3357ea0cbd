"""The job that carries out users' requests to be forgotten."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.erasure import Erasure, unreadable_texts, users_signed_out
from shoplens.session import apply_defaults, materialize, new_work_dir
from shoplens.sources.tables import read_table

#: The tables with personal data, and what erases it.
TABLES = {
    "users": Erasure.users, "server_actions": Erasure.actions, "cart_cookies": Erasure.carts, "shop_events": Erasure.events,
    "outbox_events": Erasure.outbox, "track_batches": Erasure.bodies,
}


def erase_users(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write new snapshots of all six tables to ``out``, without the users who signed out last, and texts to review by hand.

    Returns for each request and table how many rows named the user: ``user_id, table_name, rows``.
    """
    apply_defaults(spark)
    tables = {name: read_table(spark, data_dir, name) for name in TABLES}
    erasure = Erasure(materialize(users_signed_out(tables["users"], tables["server_actions"])))
    reports = []
    for name, erase in TABLES.items():
        kept, report = erase(erasure, tables[name])
        kept.write.parquet(f"{out}/{name}.parquet")
        reports.append(report)
    unreadable_texts(tables["outbox_events"], tables["track_batches"]).write.parquet(f"{out}/review.parquet")
    return reduce(DataFrame.union, reports)


def erase_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return erase_users(spark, data_dir, new_work_dir(spark, "erased"))
