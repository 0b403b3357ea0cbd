"""Catalog maintenance jobs over a data folder: audits, repairs, image and content fills.

Jobs that change tables write new snapshots under a fresh folder and return
the rows they added or changed; they never overwrite what they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import generation, maintenance
from shoplens.plans.settings import SEED
from shoplens.session import apply_defaults, materialize, new_work_dir
from shoplens.sources.tables import read_table

CATALOG = ("collections", "categories", "subcollections", "subcategories", "products")
# Parameters of the bundled request export.
REQUEST_MODEL = "gpt-4o-mini"
REQUEST_SYSTEM_PROMPT = (
    "You write product listings for an art-supply shop. Reply with JSON: "
    '{"products": [{"name": ..., "description": ...}]}.'
)


def catalog_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    apply_defaults(spark)
    return {t: read_table(spark, data_dir, t) for t in CATALOG}


def _write_tables(tables: dict[str, DataFrame], root: str) -> None:
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")


def backfill_slugs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    products = catalog_tables(spark, data_dir)["products"]
    work = new_work_dir(spark, "slugs")
    maintenance.with_new_slugs(products).write.parquet(f"{work}/products")
    return maintenance.backfill_slugs(products)


def childless_parents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog_tables(spark, data_dir)
    return maintenance.childless_parents(c["subcollections"], c["subcategories"], c["products"])


def constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = catalog_tables(spark, data_dir)
    tables["users"] = read_table(spark, data_dir, "users")
    tables["outbox_events"] = read_table(spark, data_dir, "outbox_events")
    return maintenance.constraint_violations(tables)


def cascade_delete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete collection 1 with everything below it; write the five remaining tables."""
    cat = catalog_tables(spark, data_dir)
    keys = spark.range(1, 2).select(F.col("id").alias("id"))
    report, remaining = maintenance.cascade_delete(cat, "collections", keys)
    _write_tables(remaining, f"{new_work_dir(spark, 'cascade')}")
    return report


def image_pool_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.image_pool(catalog_tables(spark, data_dir))


def backfill_images_random_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = catalog_tables(spark, data_dir)
    drawn = maintenance.backfill_images_random(cat["products"], maintenance.image_pool(cat), SEED)
    path = f"{new_work_dir(spark, 'images')}/products"
    maintenance.apply_updates(cat["products"], drawn, "slug", "image_url").write.parquet(path)
    return drawn


def backfill_missing_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, then categories, then subcategories; each filled table is written before the
    next step reads it, which also cuts the lineage between steps."""
    tables = catalog_tables(spark, data_dir)
    work = new_work_dir(spark, "images")
    for name in maintenance.IMAGE_TABLES:
        fills, updated = maintenance.fill_images_step(tables, name, SEED)
        fills.write.parquet(f"{work}/fills/{name}")
        updated.write.parquet(f"{work}/{name}")
        tables[name] = spark.read.schema(tables[name].schema).parquet(f"{work}/{name}")
    return spark.read.parquet(*[f"{work}/fills/{n}" for n in maintenance.IMAGE_TABLES])


def missing_image_worklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.missing_image_worklist(catalog_tables(spark, data_dir))


def register_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    actions, users = read_table(spark, data_dir, "server_actions"), read_table(spark, data_dir, "users")
    work = new_work_dir(spark, "users")
    maintenance.users_after_sign_ups(actions, users).write.parquet(f"{work}/users")
    maintenance.sign_up_decisions(actions, users).where(~F.col("accepted")).select(
        "username", "action_time", "action_id", F.lit("taken").alias("reason")
    ).write.parquet(f"{work}/refused")
    return maintenance.register_users(actions, users)


def rate_limit_breaches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return maintenance.rate_limit_breaches(read_table(spark, data_dir, "server_actions"))


def expand_generated_children_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = catalog_tables(spark, data_dir)
    kept, quarantine = generation.expand_generated_children(
        read_table(spark, data_dir, "generation_results"), cat["collections"], cat["categories"],
        cat["subcollections"], cat["subcategories"],
    )
    # Four writes and the result all start from the parsed candidates: write them once.
    kept = materialize(kept)
    work = new_work_dir(spark, "children")
    quarantine.write.parquet(f"{work}/quarantine")
    for name, rows in generation.new_child_rows(kept, cat["subcollections"]).items():
        cat[name].unionByName(rows).write.parquet(f"{work}/{name}")
    return kept


def export_generation_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = generation.export_generation_requests(
        catalog_tables(spark, data_dir)["subcategories"], REQUEST_MODEL, REQUEST_SYSTEM_PROMPT
    )
    requests.select("line").write.text(f"{new_work_dir(spark, 'requests')}/requests")
    return requests


#: The catalog clones this many products at a time.
CLONED_PRODUCTS = 130_000


def clone_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    products = catalog_tables(spark, data_dir)["products"]
    added = generation.clone_products(products, CLONED_PRODUCTS)
    products.unionByName(added).write.parquet(f"{new_work_dir(spark, 'clones')}/products")
    return added


def fill_empty_subcategories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = catalog_tables(spark, data_dir)
    added = generation.fill_empty_subcategories(cat["products"], cat["subcategories"], SEED)
    cat["products"].unionByName(added).write.parquet(f"{new_work_dir(spark, 'fill')}/products")
    return added


def _load_products(spark: SparkSession, data_dir: str, strict: bool) -> DataFrame:
    cat = catalog_tables(spark, data_dir)
    added, quarantine = generation.load_generated_products(
        read_table(spark, data_dir, "generation_results"), cat["products"], cat["subcategories"], SEED, strict
    )
    added = materialize(added)
    work = new_work_dir(spark, "generated")
    quarantine.write.parquet(f"{work}/quarantine")
    products = cat["products"].unionByName(added.withColumn("image_url", F.lit(None).cast("string")))
    products.write.parquet(f"{work}/products")
    return added


def load_generated_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_products(spark, data_dir, strict=False)


def load_generated_products_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_products(spark, data_dir, strict=True)
