"""Catalog upkeep and audits: slugs, childless nodes, constraint checks, cascades, images,
sign-ups and rate limits. Updates return new DataFrames; jobs write them to new locations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ids import seeded_hash
from shoplens.functions.numbering import number_rows
from shoplens.functions.slugs import slugify

IMAGE_TABLES = ("products", "categories", "subcategories")


def backfill_slugs(products: DataFrame) -> DataFrame:
    """Current slug, the slug recomputed from the name, and whether it changed."""
    new = slugify(F.col("name"))
    return products.select("slug", new.alias("new_slug"), (new != F.col("slug")).alias("changed"))


def with_new_slugs(products: DataFrame) -> DataFrame:
    """The products table with slugs recomputed from names."""
    return products.withColumn("slug", slugify(F.col("name")))


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str, order_by: list[Column]) -> DataFrame:
    """Rows of ``incoming`` to insert under "on conflict do nothing": keys already in ``target``
    are skipped and, among incoming rows sharing a key, the first by ``order_by`` wins.

    The winner per key comes from a grouped ``min`` over a struct of the order
    columns, so repeated keys are pre-reduced in each task before the shuffle.
    """
    order_cols = [f"_o{i}" for i in range(len(order_by))]
    ranked = incoming.select("*", *[c.alias(n) for c, n in zip(order_by, order_cols)])
    best = ranked.groupBy(key).agg(F.min(F.struct(*order_cols, *[F.col(c) for c in incoming.columns if c != key])).alias("_w"))
    fresh = best.join(target.select(key), key, "left_anti")
    return fresh.select(*[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in incoming.columns])


def childless_parents(subcollections: DataFrame, subcategories: DataFrame, products: DataFrame) -> DataFrame:
    """Subcategories no product references and subcollections no subcategory references."""
    subs = subcategories.join(products.select(F.col("subcategory_slug").alias("slug")), "slug", "left_anti")
    cols = subcollections.join(subcategories.select(F.col("subcollection_id").alias("id")), "id", "left_anti")
    return subs.select(F.lit("subcategory").alias("kind"), F.col("slug").alias("node_key")).unionByName(
        cols.select(F.lit("subcollection").alias("kind"), F.col("id").cast("string").alias("node_key"))
    )


# Declared rules: primary keys, unique columns, nullable columns and foreign keys.
PRIMARY_KEYS = {"collections": "id", "categories": "slug", "subcollections": "id", "subcategories": "slug",
                "products": "slug", "users": "id", "outbox_events": "id"}
UNIQUE = {"users": ["username"], "outbox_events": ["event_id"]}
NULLABLE = {"categories": {"image_url"}, "subcategories": {"image_url"}, "products": {"image_url"},
            "outbox_events": {"created_at", "sent", "sent_at"}}
FOREIGN_KEYS = [("categories", "collection_id", "collections", "id"),
                ("subcollections", "category_slug", "categories", "slug"),
                ("subcategories", "subcollection_id", "subcollections", "id"),
                ("products", "subcategory_slug", "subcategories", "slug")]


def _violation(df: DataFrame, table: str, rule: str, column: str, value: Column, rows: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                     value.cast("string").alias("value"), rows.cast("long").alias("rows"))


def _duplicates(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    """One row per row whose value repeats (counted per value first, then joined back)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    offenders = df.select(column).join(counts, column)
    return _violation(offenders, table, rule, column, F.col(column), F.col("_n"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the declared primary-key, unique, not-null and foreign-key rules.

    One row per offending row and rule; ``rows`` is how many rows share the
    offending value (for not-null, how many rows of the column are null).
    """
    parts = []
    for table, key in PRIMARY_KEYS.items():
        if table in tables:
            parts.append(_duplicates(tables[table], table, "primary_key", key))
    for table, cols in UNIQUE.items():
        if table in tables:
            parts.extend(_duplicates(tables[table], table, "unique", c) for c in cols)
    for table, df in tables.items():
        required = [c for c in df.columns if c not in NULLABLE.get(table, set())]
        # One scan per table: each row yields the names of its null required columns.
        nulls = df.select(
            F.explode(F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                               lambda x: x.isNotNull())).alias("_col")
        )
        counts = nulls.groupBy("_col").agg(F.count(F.lit(1)).alias("_n"))
        offenders = nulls.join(counts, "_col")
        parts.append(offenders.select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), F.col("_col").alias("column_name"),
            F.lit(None).cast("string").alias("value"), F.col("_n").cast("long").alias("rows"),
        ))
    for child, fk, parent, pk in FOREIGN_KEYS:
        if child in tables and parent in tables:
            orphans = tables[child].where(F.col(fk).isNotNull()).select(fk).join(
                tables[parent].select(F.col(pk).alias(fk)), fk, "left_anti"
            )
            counts = orphans.groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
            parts.append(_violation(orphans.join(counts, fk), child, "foreign_key", fk, F.col(fk), F.col("_n")))
    return reduce(DataFrame.unionByName, parts)


LEVELS = ["collections", "categories", "subcollections", "subcategories", "products"]
# (child table, its foreign key, parent table, parent key)
TREE = [("categories", "collection_id", "collections", "id"), ("subcollections", "category_slug", "categories", "slug"),
        ("subcategories", "subcollection_id", "subcollections", "id"), ("products", "subcategory_slug", "subcategories", "slug")]
KEY_OF = {"collections": "id", "categories": "slug", "subcollections": "id", "subcategories": "slug", "products": "slug"}


def cascade_deleted(cat: dict[str, DataFrame], level: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Per table, the rows removed by deleting ``keys`` (a one-column DataFrame) at ``level``
    and everything below them, following the cascading foreign keys with semi-joins."""
    key = KEY_OF[level]
    deleted = {level: cat[level].join(keys.toDF(key).distinct(), key, "left_semi")}
    for child, fk, parent, pk in TREE:
        if parent in deleted:
            deleted[child] = cat[child].join(deleted[parent].select(F.col(pk).alias(fk)).distinct(), fk, "left_semi")
    return deleted


def cascade_delete(cat: dict[str, DataFrame], level: str, keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(deleted nodes as ``table_name, node_key``; the five tables without them)."""
    deleted = cascade_deleted(cat, level, keys)
    report = reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), F.col(KEY_OF[t]).cast("string").alias("node_key"))
        for t, df in deleted.items()
    ])
    remaining = {
        t: (cat[t].join(deleted[t].select(KEY_OF[t]).distinct(), KEY_OF[t], "left_anti") if t in deleted else cat[t])
        for t in LEVELS
    }
    return report, remaining


def image_pool(cat: dict[str, DataFrame], distinct: bool = True) -> DataFrame:
    """Image URLs in use across categories, subcategories and products.

    ``distinct=True`` gives one row per URL with ``uses``; otherwise one row per
    use, with the table and slug it comes from.
    """
    urls = reduce(DataFrame.unionByName, [
        cat[t].select("image_url", F.lit(t).alias("source_table"), F.col("slug").alias("source_slug"))
        for t in IMAGE_TABLES
    ]).where(F.col("image_url").isNotNull())
    if distinct:
        return urls.groupBy("image_url").agg(F.count(F.lit(1)).alias("uses"))
    return urls


def backfill_images_random(products: DataFrame, pool: DataFrame, seed: int) -> DataFrame:
    """Each imageless product draws one pool URL uniformly, with replacement, seeded by its slug.

    The pool is numbered in a distributed way and the draw is an equi-join on
    the drawn position; the pool size enters as a scalar subquery.
    """
    numbered = number_rows(pool.select("image_url").distinct(), [F.asc("image_url")], "_pos")
    size = pool.select("image_url").distinct().agg(F.count(F.lit(1))).scalar()
    wanted = products.where(F.col("image_url").isNull()).select(
        "slug", (F.pmod(seeded_hash(seed, "slug"), F.greatest(size, F.lit(1))) + 1).alias("_pos")
    )
    return wanted.join(numbered, "_pos").select("slug", "image_url")


def round_robin_fill(table: DataFrame, key: str, pool: DataFrame, seed: int, table_name: str) -> DataFrame:
    """Imageless rows take pool entries round robin after a seeded shuffle of both sides.

    With n pool entries and m rows, each entry is used floor(m/n) or ceil(m/n)
    times. Both sides are numbered with the distributed numbering helper.
    """
    # Each entry's source row breaks ties, so a URL shared by many rows still spreads
    # over the range partitions of the numbering.
    pool_n = number_rows(
        pool.select("image_url", "source_table", "source_slug").withColumn(
            "_h", seeded_hash(seed, "source_table", "source_slug")
        ),
        [F.asc("_h"), F.asc("source_table"), F.asc("source_slug")], "_pos",
    )
    size = pool.agg(F.count(F.lit(1))).scalar()
    rows = table.where(F.col("image_url").isNull()).select(key).withColumn("_h", seeded_hash(seed + 1, key))
    rows_n = number_rows(rows, [F.asc("_h"), F.asc(key)], "_rn").withColumn("_pos", F.pmod(F.col("_rn") - 1, F.greatest(size, F.lit(1))) + 1)
    return rows_n.join(pool_n.select("_pos", "image_url"), "_pos").select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("key"), "image_url"
    )


def apply_updates(table: DataFrame, updates: DataFrame, key: str, column: str) -> DataFrame:
    """Write ``updates[column]`` onto rows with a matching ``key``; unmatched rows and updates stay aside.

    Idempotent: applying the same updates twice gives the same rows.
    """
    latest = updates.groupBy(key).agg(F.min(column).alias("_new"))
    joined = table.join(latest, key, "left")
    return joined.select(
        *[F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
          for c in table.columns]
    )


def fill_images_step(tables: dict[str, DataFrame], name: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """One step of the backfill: (assignments for table ``name``, that table updated).

    The pool is every image URL of the three tables as they are now, one entry per row.
    """
    step = IMAGE_TABLES.index(name)
    filled = round_robin_fill(tables[name], "slug", image_pool(tables, distinct=False), seed + 10 * step, name)
    updated = apply_updates(tables[name], filled.select(F.col("key").alias("slug"), "image_url"), "slug", "image_url")
    return filled, updated


def backfill_missing_images(cat: dict[str, DataFrame], seed: int) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fill products, then categories, then subcategories; each step's pool includes earlier fills.

    Returns the assignments (``table_name, key, image_url``) and the updated tables.
    A job should write each updated table before the next step (see the plans),
    so later pools read a snapshot instead of re-deriving earlier steps.
    """
    tables = dict(cat)
    fills = []
    for name in IMAGE_TABLES:
        filled, tables[name] = fill_images_step(tables, name, seed)
        fills.append(filled)
    return reduce(DataFrame.unionByName, fills), tables


def missing_image_worklist(cat: dict[str, DataFrame]) -> DataFrame:
    """Every imageless category, subcategory and product with its upload path."""
    parts = []
    for t in ("categories", "subcategories", "products"):
        df = cat[t].where(F.col("image_url").isNull())
        parts.append(df.select(
            F.lit(t).alias("table_name"), "slug", "name",
            (F.col("description") if t == "products" else F.lit(None).cast("string")).alias("description"),
            F.concat(F.lit(t + "/"), F.col("slug")).alias("target_path"),
        ))
    return reduce(DataFrame.unionByName, parts)


def sign_up_decisions(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Every sign-up with ``accepted``: the username is free in users and no earlier sign-up took it.

    The earliest sign-up per username is found with a grouped ``min`` (partial
    aggregation, so a username submitted many times stays cheap).
    """
    sign_ups = actions.where((F.col("action") == "sign_up") & F.col("username").isNotNull()).select(
        "username", "action_time", "action_id"
    )
    first = sign_ups.groupBy("username").agg(F.min(F.struct("action_time", "action_id")).alias("_first"))
    free = first.join(users.select("username"), "username", "left_anti").select(
        "username", F.col("_first.action_id").alias("_winner")
    )
    return sign_ups.join(free, "username", "left").select(
        "username", "action_time", "action_id", F.coalesce(F.col("_winner") == F.col("action_id"), F.lit(False)).alias("accepted")
    )


def register_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted sign-ups: ``username, created_at, action_id``."""
    d = sign_up_decisions(actions, users)
    return d.where("accepted").select("username", F.col("action_time").alias("created_at"), "action_id")


def users_after_sign_ups(actions: DataFrame, users: DataFrame) -> DataFrame:
    """The users table with accepted sign-ups appended under new ids above the current maximum."""
    accepted = register_users(actions, users)
    base = users.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = number_rows(accepted, [F.asc("created_at"), F.asc("action_id")], "_rn")
    new = numbered.select((F.col("_rn") + base).alias("id"), "username", "created_at", F.col("created_at").alias("updated_at"))
    return users.unionByName(new)


ATTEMPT_LIMITS = {"sign_in": 5, "sign_up": 1}


def rate_limit_breaches(actions: DataFrame, window_minutes: int = 15, limits=None, bucket_minutes: int = 60) -> DataFrame:
    """Exact trailing count of attempts per (action, address) over ``window_minutes``.

    For each attempt at t: attempts with the same action and ip in (t - window, t].
    A hot address would put all its attempts in one window partition, so rows
    are bucketed by time: each bucket also receives copies of the previous
    bucket's last ``window`` of rows as count-only rows. Every partition is then
    bounded by one bucket plus one window, and the count stays exact.
    """
    limits = limits or ATTEMPT_LIMITS
    width = window_minutes * 60 * 1_000_000
    bucket = bucket_minutes * 60 * 1_000_000
    attempts = actions.where(F.col("action").isin(*limits)).select(
        "action_id", "action", F.coalesce("ip", F.lit("local")).alias("ip"), F.unix_micros("action_time").alias("_us")
    )
    own = attempts.withColumn("_b", F.floor(F.col("_us") / bucket)).withColumn("_target", F.lit(True))
    spill = own.where(F.col("_us") - F.col("_b") * bucket >= bucket - width).withColumn("_b", F.col("_b") + 1).withColumn(
        "_target", F.lit(False)
    )
    frame = Window.partitionBy("action", "ip", "_b").orderBy("_us").rangeBetween(-(width - 1), 0)
    counted = own.unionByName(spill).withColumn("attempts_in_window", F.count(F.lit(1)).over(frame)).where("_target")
    limit = F.lit(None)
    for action, n in limits.items():
        limit = F.when(F.col("action") == action, F.lit(n)).otherwise(limit)
    return counted.select(
        "action_id", "action", "ip", "attempts_in_window", (F.col("attempts_in_window") > limit).alias("breach")
    )


BACKFILL_SLUGS_SQL = """
SELECT slug, new_slug, new_slug <> slug AS changed FROM (
  SELECT slug, regexp_replace(regexp_replace(replace(strip_accents(lower(name)), '&', 'and'),
                                             '[^\\p{L}\\p{N}.]+', '-', 'g'), '^-+|-+$', '', 'g') AS new_slug
  FROM products)
"""

CHILDLESS_PARENTS_SQL = """
SELECT 'subcategory' AS kind, slug AS node_key FROM subcategories
WHERE slug NOT IN (SELECT subcategory_slug FROM products)
UNION ALL
SELECT 'subcollection', CAST(id AS VARCHAR) FROM subcollections
WHERE id NOT IN (SELECT subcollection_id FROM subcategories)
"""

IMAGE_POOL_SQL = """
SELECT image_url, count(*) AS uses FROM (
  SELECT image_url FROM categories UNION ALL SELECT image_url FROM subcategories UNION ALL SELECT image_url FROM products)
WHERE image_url IS NOT NULL GROUP BY image_url
"""

MISSING_IMAGE_WORKLIST_SQL = """
SELECT 'categories' AS table_name, slug, name, NULL::VARCHAR AS description, 'categories/' || slug AS target_path
FROM categories WHERE image_url IS NULL
UNION ALL SELECT 'subcategories', slug, name, NULL, 'subcategories/' || slug FROM subcategories WHERE image_url IS NULL
UNION ALL SELECT 'products', slug, name, description, 'products/' || slug FROM products WHERE image_url IS NULL
"""

CASCADE_DELETE_SQL = """
WITH c AS (SELECT id FROM collections WHERE id IN (1)),
k AS (SELECT slug FROM categories WHERE collection_id IN (SELECT id FROM c)),
s AS (SELECT id FROM subcollections WHERE category_slug IN (SELECT slug FROM k)),
b AS (SELECT slug FROM subcategories WHERE subcollection_id IN (SELECT id FROM s)),
p AS (SELECT slug FROM products WHERE subcategory_slug IN (SELECT slug FROM b))
SELECT 'collections' AS table_name, CAST(id AS VARCHAR) AS node_key FROM c
UNION ALL SELECT 'categories', slug FROM k
UNION ALL SELECT 'subcollections', CAST(id AS VARCHAR) FROM s
UNION ALL SELECT 'subcategories', slug FROM b
UNION ALL SELECT 'products', slug FROM p
"""

REGISTER_USERS_SQL = """
WITH s AS (SELECT username, action_time, action_id FROM server_actions WHERE action = 'sign_up' AND username IS NOT NULL),
f AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY username ORDER BY action_time, action_id) = 1)
SELECT username, action_time AS created_at, action_id FROM f WHERE username NOT IN (SELECT username FROM users)
"""

RATE_LIMIT_BREACHES_SQL = """
WITH a AS (SELECT action_id, action, coalesce(ip, 'local') AS ip, action_time FROM server_actions
           WHERE action IN ('sign_in', 'sign_up'))
SELECT x.action_id, x.action, x.ip, count(*) AS attempts_in_window,
       count(*) > CASE WHEN x.action = 'sign_in' THEN 5 ELSE 1 END AS breach
FROM a x JOIN a y ON x.action = y.action AND x.ip = y.ip
  AND y.action_time <= x.action_time AND y.action_time > x.action_time - INTERVAL 15 MINUTE
GROUP BY x.action_id, x.action, x.ip
"""
