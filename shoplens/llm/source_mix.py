"""Mixing sources to target weights by weighted random sampling without replacement.

Each document draws an exponential key, divided by its quality weight; the
documents of a source with the smallest keys come first. A source whose target
exceeds its size is taken whole as often as fits, and the order decides which
documents are taken once more for the rest. The order is never sorted as a whole:
sums by key range find the range in which the budget ends, and only that range is
sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import documents, stored

#: Key ranges for each source and doubling of the key.
KEY_RANGES = 256

#: A table of sources with at most this many rows is broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of other characters than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def clean_share(text: Column) -> Column:
    """Share of a text that is letters, digits, white space or usual punctuation; at least 0.05."""
    odd = F.length(F.regexp_replace(text, r"[^#$%&*|<>{}\\^~=+@!]++", ""))
    return F.greatest(F.lit(0.05), 1 - F.coalesce(odd / F.greatest(F.length(text), F.lit(1)), F.lit(0)))


def source_targets(sizes: DataFrame, shares: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Adds ``target`` to ``sizes(source, source_size)``, which has one row for each source.

    Sources by code point, null last, weigh ``shares`` in turn and share ``total`` times the
    sum of all sizes. No target exceeds ``most`` times its source's size; what is above
    goes to the other sources by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weights = F.element_at(F.array(*map(F.lit, shares)), F.pmod(F.row_number().over(order) - 1, F.lit(len(shares))) + 1)
    weighted = sizes.withColumn("weight", weights.cast("double")).withColumn("cap", F.col("source_size") * float(most))
    # With the sources that fill up first ahead, each row says what a unit of weight gets if all before it are full.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    left = F.sum("source_size").over(Window.partitionBy()) * float(total) - (
        F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", left / open_weight)
    # The first source that does not fill up sets the level for all of those.
    ratio = F.col("cap") / F.col("weight")
    reached = F.min(F.when(ratio > F.col("level"), F.struct(ratio, "level")))
    return levels.withColumn("reached", reached.over(Window.partitionBy())["level"]).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("reached") * F.col("weight"), F.col("cap"))).alias("target"))


def mix_plan(drawn: DataFrame, shares: tuple[float, ...], total: float, most: float) -> DataFrame:
    """One row for each source of ``drawn(source, size, key)``: its ``source_size`` and ``target``, how many
    ``epochs`` are complete, and the largest key, ``last_key``, that is taken once more."""
    # Each doubling of the key has the same number of ranges. So keys spread over many of them, however documents are weighted.
    place = F.floor(F.log2(F.greatest("key", F.lit(1e-300))) * KEY_RANGES)
    drawn = drawn.withColumn("range", place)
    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), shares, total, most)
    plan = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    up_to = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    before = ranges.withColumn("before", F.sum("size").over(up_to) - F.col("size"))
    known = before.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
    ends = known.where("rest > before and rest <= before + size").select("r.source", "range", "before", "rest")
    inside = drawn.alias("d").join(
        ends.alias("e"),
        F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.range") == F.col("e.range")))
    order = Window.partitionBy("d.source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        inside.withColumn("at", F.col("before") + F.sum("size").over(order) - F.col("size") / 2)
        .groupBy("d.source", "d.range").agg(F.max(F.when(F.col("at") <= F.col("rest"), F.col("key"))).alias("key"))
        # No document of the range fits: everything below the range is taken.
        .select("source", F.coalesce("key", F.pow(F.lit(2.0), F.col("range") / KEY_RANGES) * (1 - 1e-12)).alias("last_key"))
    )
    return plan.alias("p").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select(
        "p.source", "source_size", "target", "epochs", F.coalesce("last_key", F.lit(-1.0)).alias("last_key"))


def mixed_sources(
    docs: DataFrame,
    quality: Column | None = None,
    shares: tuple[float, ...] = (5, 2, 1),
    total: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Draws of ``docs(doc_id, text, source)`` by source: how often each document is taken.

    Returns ``doc_id, text_id, size, source_size, target, copies``, one row for each row of
    ``docs``; ``text_id`` is a hash of the text. ``quality`` weighs the documents of a source
    against each other; the default is :func:`clean_share`. The draw depends only on ``seed``
    and a document's id and text, so reruns agree. Repeated rows draw the same key. A
    null source is a source of its own; null and empty texts have size 0.
    """
    quality = clean_share(F.col("text")) if quality is None else quality
    # 53 random bits give a number in (0, 1).
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = stored(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_id"), word_count(F.col("text")).alias("size"),
                    quality.cast("double").alias("quality"))
        .select("doc_id", "source", "text_id", "size", (-F.log(uniform) / F.col("quality")).alias("key")), "keys")
    plan = stored(mix_plan(drawn, shares, total, most), "plan")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    again = (F.col("key") <= F.col("last_key")).cast("bigint")
    return drawn.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "text_id", "size", "source_size", "target", (F.col("epochs") + again).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that a mix takes, with all their columns and ``copies``, how often they are taken.

    Options are those of :func:`mixed_sources`. A column ``copies`` of the input is replaced.
    """
    taken = (
        mixed_sources(docs, **options).where("copies > 0").select("doc_id", "text_id", "copies")
        .groupBy("doc_id", "text_id").agg(F.max("copies").alias("copies"))
    )
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_id"))
    same = F.col("doc.doc_id").eqNullSafe(taken["doc_id"]) & (packed["text_id"] == taken["text_id"])
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "copies"]
    return packed.join(taken, same).select(*kept, "copies")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of all documents: sources weigh 5, 2 and 1 in turn and share one and a half times all words.

    Returns ``doc_id, size, source_size, target`` and ``taken``, the words that the mix takes.
    """
    mix = mixed_sources(documents(spark, data_dir))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
