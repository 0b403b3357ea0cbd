"""Personalization: category profiles, popular products, per-user picks and co-viewed products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.common import in_window, top_k, top_k_per_group
from shoplens.session import materialize

INTEREST_TYPES = ("product_view", "add_to_cart", "purchase")
POPULAR_REASON = "Popular right now"
INTEREST_REASON = "Based on your interest in "


def user_category_profile(ev: DataFrame) -> DataFrame:
    """Per (user, category) over all time: interactions, mean price and the category's rank for the user."""
    grouped = (
        ev.where(F.col("event_type").isin(*INTEREST_TYPES) & (F.col("user_id") != "") & (F.col("category") != ""))
        .groupBy("user_id", "category")
        .agg(F.count(F.lit(1)).alias("interactions"), F.avg("price").alias("avg_price_point"))
    )
    return top_k_per_group(grouped, ["user_id"], [F.desc("interactions"), F.asc("category")], None).select(
        "user_id", "category", "interactions", "avg_price_point", "rank"
    )


def _recent_views(ev: DataFrame, as_of, days: float) -> DataFrame:
    return ev.where(
        in_window("event_time", as_of, days=days) & (F.col("event_type") == "product_view") & (F.col("product_id") != "")
    )


def view_candidates(ev: DataFrame, as_of=None, days: float = 7) -> DataFrame:
    """Recent views per (product, category): view count, distinct viewers, mean price."""
    return _recent_views(ev, as_of, days).groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("view_count"),
        F.countDistinct("user_id").alias("unique_viewers"),
        F.avg("price").alias("avg_price"),
    )


def popular_products(ev: DataFrame, as_of=None, days: float = 7, limit: int = 10) -> DataFrame:
    """The most viewed (product, category) pairs of the lookback: the fallback recommendations."""
    grouped = _recent_views(ev, as_of, days).groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("view_count"), F.avg("price").alias("avg_price")
    )
    ranked = top_k(grouped, [F.desc("view_count"), F.asc("product_id"), F.asc("category")], limit)
    return ranked.select("rank", "product_id", "category", "view_count", "avg_price", F.lit(POPULAR_REASON).alias("reason"))


def personalized_recommendations(
    ev: DataFrame, users: DataFrame, as_of=None, days: float = 7, limit: int = 10, top_categories: int = 3
) -> DataFrame:
    """Up to ``limit`` products per user from their strongest categories, else the popular list.

    Each category keeps only its own top ``limit`` candidates before the join
    with the users' top categories, so a user never sees more than
    ``top_categories * limit`` rows before the final per-user ranking. Users
    without a profile get the popular list through an equi-join on rank with a
    table of exactly ``limit`` rows, which is broadcast.
    """
    user_ids = users.select(F.col("id").cast("string").alias("user_id")).distinct()
    top = user_category_profile(ev).where(F.col("rank") <= top_categories).select("user_id", "category")
    top = top.join(user_ids, "user_id", "left_semi")
    candidates = view_candidates(ev, as_of, days)
    order = [F.desc("view_count"), F.desc("unique_viewers"), F.asc("product_id"), F.asc("category")]
    per_category = top_k_per_group(candidates, ["category"], order, limit, rank_col="_crank").drop("_crank")
    personal = top_k_per_group(top.join(per_category, "category"), ["user_id"], order, limit).select(
        "user_id", "rank", "product_id", "category", "view_count", "unique_viewers", "avg_price",
        F.concat(F.lit(INTEREST_REASON), F.col("category")).alias("reason"),
    )
    popular = top_k(candidates, [F.desc("view_count"), F.asc("product_id"), F.asc("category")], limit)
    without_profile = user_ids.join(top.select("user_id").distinct(), "user_id", "left_anti")
    slots = without_profile.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(limit))).alias("rank"))
    fallback = slots.join(F.broadcast(popular), "rank").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "product_id", "category", "view_count",
        "unique_viewers", "avg_price", F.lit(POPULAR_REASON).alias("reason"),
    )
    return personal.unionByName(fallback)


def product_affinities(
    ev: DataFrame, as_of=None, days: float = 7, limit: int = 5, anchors: DataFrame | None = None,
    heavy_session_products: int = 2000,
) -> DataFrame:
    """For each viewed anchor A, the products most viewed in sessions that viewed A.

    co_occurrences(A, B) = sum over sessions S containing A of views(S, B), B != A.

    Emitting all product pairs inside a session is quadratic in the session's
    distinct products, which a hot session (one holding a large share of all
    rows) would blow up. Sessions are therefore split by their number of
    distinct products ``d``:

    * light sessions (``d <= heavy_session_products``) emit their pairs: at most
      ``heavy_session_products`` per row;
    * heavy sessions are few (at most rows / threshold). For an anchor, their
      contribution only depends on which heavy sessions contain it (its
      signature), so one vector per distinct signature is summed. An anchor's
      top list then comes from its light partners (scored light + heavy) plus
      the head of its signature vector: only its first ``partners + limit + 1``
      entries can qualify, fetched by an equi-join on (signature, position).

    The answer is exact and no step emits more than linear work in the rows.
    The two intermediates every branch reuses (per-session product counts and
    the light pairs) are materialized once in the checkpoint folder.
    """
    views = _recent_views(ev, as_of, days)
    counts = views.groupBy("session_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("session_id").agg(F.count(F.lit(1)).alias("_d"))
    # Every branch below starts from this per-(session, product) table: write it once.
    tagged = materialize(counts.join(sizes, "session_id").withColumn("_heavy", F.col("_d") > heavy_session_products))
    light = tagged.where(~F.col("_heavy")).select("session_id", "product_id", "n")
    heavy = tagged.where(F.col("_heavy")).select("session_id", "product_id", "n")

    if anchors is not None:
        keep = anchors.select(F.col("product_id").alias("anchor_product")).distinct()
    light_pairs = materialize(
        light.select("session_id", F.col("product_id").alias("anchor_product"))
        .join(light, "session_id")
        .where(F.col("anchor_product") != F.col("product_id"))
        .groupBy("anchor_product", "product_id")
        .agg(F.sum("n").alias("light"))
    )
    # Signature of an anchor: the sorted heavy sessions that viewed it.
    signatures = heavy.groupBy(F.col("product_id").alias("anchor_product")).agg(
        F.array_sort(F.collect_set("session_id")).alias("sig")
    )
    sig_sessions = signatures.select("sig").distinct().select("sig", F.explode("sig").alias("session_id"))
    sig_vectors = (
        sig_sessions.join(heavy, "session_id")
        .groupBy("sig", "product_id")
        .agg(F.sum("n").alias("heavy"))
    )
    # Light partners scored with the heavy contribution of the anchor's signature.
    scored_light = (
        light_pairs.join(signatures, "anchor_product", "left")
        .join(sig_vectors, ["sig", "product_id"], "left")
        .select("anchor_product", "product_id",
                (F.col("light") + F.coalesce(F.col("heavy"), F.lit(0))).alias("co_occurrences"))
    )
    # Heavy-only partners: the head of the signature vector, past the anchor's own light partners.
    ranked_vectors = top_k_per_group(sig_vectors, ["sig"], [F.desc("heavy"), F.asc("product_id")], None, "_pos")
    partner_counts = light_pairs.groupBy("anchor_product").agg(F.count(F.lit(1)).alias("_partners"))
    heads = (
        signatures.join(partner_counts, "anchor_product", "left")
        .select("anchor_product", "sig",
                F.explode(F.sequence(F.lit(1), F.coalesce("_partners", F.lit(0)) + F.lit(limit + 1))).alias("_pos"))
        .join(ranked_vectors, ["sig", "_pos"])
        .where(F.col("anchor_product") != F.col("product_id"))
        .join(light_pairs.select("anchor_product", "product_id"), ["anchor_product", "product_id"], "left_anti")
        .select("anchor_product", "product_id", F.col("heavy").alias("co_occurrences"))
    )
    scored = scored_light.unionByName(heads)
    if anchors is not None:
        scored = scored.join(keep, "anchor_product", "left_semi")
    ranked = top_k_per_group(scored, ["anchor_product"], [F.desc("co_occurrences"), F.asc("product_id")], limit)
    return ranked.select("anchor_product", "rank", "product_id", F.col("co_occurrences").cast("long").alias("co_occurrences"))


# DuckDB statements at the default parameters (as of 2026-05-01, 7 days), used by the tests.
USER_CATEGORY_PROFILE_SQL = """
SELECT user_id, category, count(*) AS interactions, avg(price) AS avg_price_point,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category)::INTEGER AS rank
FROM shop_events
WHERE event_type IN ('product_view', 'add_to_cart', 'purchase') AND user_id <> '' AND category <> ''
GROUP BY user_id, category
"""

POPULAR_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id, category)::INTEGER AS rank, product_id, category,
       count(*) AS view_count, avg(price) AS avg_price, 'Popular right now' AS reason
FROM shop_events
WHERE event_type = 'product_view' AND product_id <> ''
  AND event_time >= TIMESTAMPTZ '2026-04-24 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
GROUP BY product_id, category QUALIFY rank <= 10
"""

PERSONALIZED_RECOMMENDATIONS_SQL = """
WITH prof AS (""" + USER_CATEGORY_PROFILE_SQL + """),
u AS (SELECT DISTINCT CAST(id AS VARCHAR) AS user_id FROM users),
top3 AS (SELECT user_id, category FROM prof WHERE rank <= 3 AND user_id IN (SELECT user_id FROM u)),
cand AS (SELECT product_id, category, count(*) AS view_count, count(DISTINCT user_id) AS unique_viewers,
                avg(price) AS avg_price
         FROM shop_events
         WHERE event_type = 'product_view' AND product_id <> ''
           AND event_time >= TIMESTAMPTZ '2026-04-24 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
         GROUP BY product_id, category),
pers AS (SELECT t.user_id,
                row_number() OVER (PARTITION BY t.user_id
                                   ORDER BY c.view_count DESC, c.unique_viewers DESC, c.product_id, c.category)::INTEGER AS rank,
                c.product_id, c.category, c.view_count, c.unique_viewers, c.avg_price,
                'Based on your interest in ' || c.category AS reason
         FROM top3 t JOIN cand c ON t.category = c.category QUALIFY rank <= 10),
pop AS (SELECT row_number() OVER (ORDER BY view_count DESC, product_id, category)::INTEGER AS rank, *
        FROM cand QUALIFY rank <= 10)
SELECT * FROM pers
UNION ALL
SELECT u.user_id, p.rank, p.product_id, p.category, p.view_count, p.unique_viewers, p.avg_price, 'Popular right now'
FROM u JOIN pop p ON TRUE WHERE u.user_id NOT IN (SELECT user_id FROM top3)
"""

PRODUCT_AFFINITIES_SQL = """
WITH v AS (SELECT session_id, product_id FROM shop_events
           WHERE event_type = 'product_view' AND product_id <> ''
             AND event_time >= TIMESTAMPTZ '2026-04-24 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-05-01 00:00:00+00'),
c AS (SELECT session_id, product_id, count(*) AS n FROM v GROUP BY 1, 2),
p AS (SELECT a.product_id AS anchor_product, b.product_id, sum(b.n) AS co_occurrences
      FROM c a JOIN c b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT anchor_product,
       row_number() OVER (PARTITION BY anchor_product ORDER BY co_occurrences DESC, product_id)::INTEGER AS rank,
       product_id, co_occurrences::BIGINT AS co_occurrences
FROM p QUALIFY rank <= 5
"""
