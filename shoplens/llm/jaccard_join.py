"""Exact Jaccard similarity join of texts on word shingles, and the groups that its links form.

Two texts whose shingle sets have Jaccard similarity ``t`` or more share at least one
of their first ``n - ceil(t * n) + 1`` shingles in any common order. Rare shingles
come first, so that few unrelated texts meet. The order needs no exact
frequencies: a table of counters of fixed size, filled from all texts, tells rare
from frequent shingles, and ties are broken by hash.

Texts with equal sets are one class from the start. The others are compared in two
passes. The first compares every class with one leader for each of its prefix
shingles, the likely original of near copies, which joins most of a large group of near copies at a cost in
proportion to its size. The second compares the remaining pairs that meet in a
prefix and are not yet in one component, so no link between components is lost,
and pairs within a component are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import discard, documents, stored
from shoplens.llm.words import shingle_hashes, word_hashes

#: Counters of the frequency table: 2**COUNTER_BITS of them, in parts of PART counters.
COUNTER_BITS = 18
PART = 4096

#: Hash classes for the suffix filter, which compares whether two sets have an odd number of shingles in each.
#: Larger sets are compared once more with at least as many classes as they have shingles.
PARITIES = 512

#: The table that says which sets are wanted has 2**SLOT_BITS bits.
SLOT_BITS = 22


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for text in texts:
        found = shingle_hashes(word_hashes(text.as_py()), width)
        found.sort()
        yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def prefix_length(size: int, percent: int) -> int:
    """How many shingles of a set of ``size`` must be looked up to miss no partner."""
    return size - (size * percent + 99) // 100 + 1


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Counts of all shingles of ``docs.text`` by the leading bits of their hash: 2**18 counters."""

    def parts(total):
        for at in range(0, len(total), PART):
            if (some := total[at : at + PART]).any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([at], pa.int32()), "counts": [some.tobytes()]})

    def count(batches):
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *_sets(batch.column(0), width)])
            total += np.bincount((found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        yield from parts(total)

    def add(batches):
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[at : at + PART] += np.frombuffer(counts, np.int64)
        yield from parts(total)

    schema = "part int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow()
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    for at, counts in zip(summed["part"].to_pylist(), summed["counts"].to_pylist()):
        total[at : at + PART] += np.frombuffer(counts, np.int64)
    return total


def shingle_profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets, null for empty ones),
    ``prefix`` (its rarest shingles, rare first), ``parity`` (one bit for each hash class) and
    ``fine_parity`` (the same for more classes, null for sets that need no more)."""
    # The order is by the magnitude of a shingle's counter and then by hash.
    magnitude = np.minimum(8 * np.log2(shingle_frequencies(docs, width) + 1), 255).astype(np.uint64) << np.uint64(56)
    frequency = docs.sparkSession.sparkContext.broadcast(magnitude)

    def profile(batches):
        for batch in batches:
            rows = {"n_shingles": [], "set_id": [], "prefix": [], "parity": [], "fine_parity": []}
            for found in _sets(batch.column("text"), width):
                n = len(found)
                rank = frequency.value[(found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                rank = rank + (found >> np.uint64(8))
                p = prefix_length(n, percent)
                first = np.argpartition(rank, p - 1)[:p] if n else np.zeros(0, np.int64)
                first = found[first[np.argsort(rank[first])]]
                rows["n_shingles"].append(n)
                rows["set_id"].append(_set_id(found) if n else None)
                rows["prefix"].append(first.view(np.int64))
                rows["parity"].append(_parity(found, PARITIES).view(np.int64))
                rows["fine_parity"].append(_parity(found, 1 << (n - 1).bit_length()).tobytes() if n > PARITIES else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(rows["n_shingles"], pa.int64()), pa.array(rows["set_id"], pa.int64()),
                    pa.array(rows["prefix"], pa.list_(pa.int64())), pa.array(rows["parity"], pa.list_(pa.int64())),
                    pa.array(rows["fine_parity"], pa.binary()),
                ],
                names=["doc_id", *rows],
            )

    schema = (
        "doc_id bigint, n_shingles bigint, set_id bigint, prefix array<bigint>, parity array<bigint>, fine_parity binary")
    return docs.select("doc_id", "text").mapInArrow(profile, schema)


def _parity(found: np.ndarray, classes: int) -> np.ndarray:
    """One bit for each of ``classes`` hash classes: whether ``found`` has an odd number of shingles in it."""
    odd = np.bincount((found % np.uint64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8))


def jaccard_links(classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(set_id, component)`` of every set that is similar to another one.

    ``classes`` is a stored table with one row of :func:`shingle_profiles` for each set of ``docs``.
    """
    classes = classes.withColumnRenamed("n_shingles", "n")
    rows = classes.select("set_id", "n", F.posexplode("prefix").alias("at", "shingle"))
    met = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    found = stored(rows.join(met, "shingle"), "found")
    # The original of many near copies has no rare changes of its own, so its prefix meets the most other sets.
    known = found.groupBy("set_id").agg(F.sum("sets").alias("known"))
    shared = stored(found.join(known, "set_id"), "shared")
    discard(found)

    leaders = shared.groupBy("shingle").agg(F.max(F.struct("known", "set_id", "n", "at")).alias("b"))
    near_leader = shared.select("shingle", F.struct("set_id", "n", "at").alias("a")).join(leaders, "shingle")
    tried = stored(_passing(near_leader, percent), "pairs")
    ends = classes.select("set_id", "n", "parity")
    close = (
        tried.join(ends.select(F.col("set_id").alias("a"), F.struct("n", "parity").alias("x")), "a")
        .join(ends.select(F.col("set_id").alias("b"), F.struct("n", "parity").alias("y")), "b")
        .where(_suffix_filter("x", "y", percent)).select("a", "b")
    )
    first = _verified(_close(close, classes, percent), docs, width, percent)
    groups = connected_components(first)

    # What is left: pairs that meet in a prefix and lie in different components. All but the
    # sets of a shingle's largest component look for partners, so that component is not paired with itself.
    labelled = stored(
        shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id")), "labelled")
    largest = (
        labelled.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("sets"))
        .groupBy("shingle").agg(F.max(F.struct("sets", "component")).alias("top"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").select("shingle", F.col("top.component").alias("top"))
    )
    mixed = labelled.join(largest, "shingle").join(classes.select("set_id", "parity"), "set_id")
    side = F.struct("set_id", "n", "at", "component", "parity")
    seekers = mixed.where("component <> top").select("shingle", side.alias("a"))
    others = mixed.select("shingle", side.alias("b"), "top")
    across = seekers.join(others, "shingle").where(
        "a.component <> b.component and (b.component = top or a.set_id > b.set_id)").where(_suffix_filter("a", "b", percent))
    rest = _passing(across, percent).join(tried, ["a", "b"], "left_anti")
    second = _verified(_close(rest, classes, percent), docs, width, percent)
    discard(shared, labelled)
    return connected_components(
        second.union(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _passing(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct ``(a, b)`` ids, ``a > b``, of the pairs that pass the length and positional filters."""
    need = f"({percent} * (a.n + b.n) + {99 + percent}) div {100 + percent}"
    return (
        pairs.where(
            f"a.set_id <> b.set_id and 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)"
            f" and least(a.n - a.at, b.n - b.at) >= {need}")
        .selectExpr("greatest(a.set_id, b.set_id) as a", "least(a.set_id, b.set_id) as b").distinct()
    )


def _suffix_filter(a: str, b: str, percent: int) -> str:
    """Condition that similar sets always meet: each hash class where one has an odd and the other an even
    number of shingles holds at least one in which they differ."""
    differ = " + ".join(f"bit_count({a}.parity[{k}] ^ {b}.parity[{k}])" for k in range(PARITIES // 64))
    return f"({differ}) * {100 + percent} <= ({a}.n + {b}.n) * {100 - percent}"


def _close(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs that also pass the suffix filter on ``fine_parity``, stored; without it long sets all pass."""
    fine = classes.select("set_id", F.struct("n", "fine_parity").alias("fine"))

    def compare(batches):
        for batch in batches:
            near = []
            for i, (a, b) in enumerate(zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())):
                if a["fine_parity"] and b["fine_parity"]:
                    x, y = (np.frombuffer(side["fine_parity"], np.uint8) for side in (a, b))
                    shared = min(len(x), len(y))  # the classes of the shorter one are unions of the longer one's
                    x, y = (np.bitwise_xor.reduce(v.reshape(-1, shared)) for v in (x, y))
                    differ = int(np.bitwise_count(x ^ y).sum())
                    if differ * (100 + percent) > (a["n"] + b["n"]) * (100 - percent):
                        continue
                near.append(i)
            yield batch.select(["a", "b"]).take(pa.array(near, pa.int64()))

    pairs = stored(pairs, "pairs")
    sides = pairs.join(fine.toDF("a", "x"), "a").join(fine.toDF("b", "y"), "b").select("a", "b", "x", "y")
    near = stored(sides.mapInArrow(compare, "a bigint, b bigint"), "close")
    discard(pairs)
    return near


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar, stored. ``pairs`` is a stored table of ids."""
    sets = stored(_sets_of(docs, pairs, width), "sets")

    def compare(batches):
        for batch in batches:
            links = []
            for i, (x, y) in enumerate(zip(batch.column("a_set"), batch.column("b_set"))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    links.append(i)
            yield batch.select(["a", "b"]).take(pa.array(links, pa.int64()))

    links = (
        pairs.join(sets.toDF("b", "b_set"), "b").join(sets.toDF("a", "a_set"), "a")
        .select("a", "b", "a_set", "b_set").mapInArrow(compare, "a bigint, b bigint")
    )
    links = stored(links, "links")
    discard(sets)
    return links


def _sets_of(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``(set_id, shingles)`` of the sets in ``pairs``, computed anew from the texts.

    A bit table of fixed size says which ids may be wanted, so that the sets of
    other texts are not moved; where it is full, more sets are moved than needed.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    slots = ids.select(F.shiftrightunsigned("set_id", 64 - SLOT_BITS).cast("int").alias("slot")).distinct().toArrow()
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[slots["slot"].to_numpy()] = True
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def build(batches):
        bits = np.unpackbits(wanted.value)
        for batch in batches:
            out = {}
            for found in _sets(batch.column(0), width):
                if len(found) and bits[(key := _set_id(found)) % (1 << 64) >> (64 - SLOT_BITS)]:
                    out[key] = found.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(out, pa.int64()), pa.array(out.values(), pa.binary())], names=["set_id", "shingles"])

    sets = docs.select("text").mapInArrow(build, "set_id bigint, shingles binary")
    return sets.join(ids, "set_id", "left_semi").dropDuplicates(["set_id"])


def _set_id(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Number of shingles and group of near duplicates for every row of ``docs(doc_id, text, ...)``.

    Words are runs of other characters than ASCII white space, with A-Z lower-cased.
    A text with fewer than ``width`` words is one shingle; a null text or one without
    words has none and is linked with nothing. Two texts are linked when their sets'
    intersection is at least ``percent`` hundredths of their union. Returns
    ``doc_id, n_shingles, component_id``, one row for each row of ``docs``, where
    ``component_id`` is the smallest ``doc_id`` that links lead to; a null id is never the
    smallest unless there is no other. Repeated rows are exact copies of each other.
    Further columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    profiles = stored(shingle_profiles(docs, width, percent), "profiles")
    classes = stored(
        profiles.where("set_id is not null").drop("doc_id").dropDuplicates(["set_id"]), "classes")
    sizes = stored(profiles.select("doc_id", "n_shingles", "set_id"), "sizes")
    discard(profiles)
    groups = stored(jaccard_links(classes, docs, width, percent), "groups")
    discard(classes)
    members = stored(
        sizes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")), "members")
    discard(sizes, groups)
    heads = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("head"))
    return members.join(heads, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose id names their group of near duplicates; of exactly repeated rows one.

    A row without an id stays only if no row with an id is in its group.
    """
    groups = near_duplicate_groups(docs, width, percent)
    heads = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("head")).distinct()
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_id"))
    kept = packed.join(heads, F.col("id").eqNullSafe(F.col("head")), "left_semi")
    repeats = F.row_number().over(Window.partitionBy("id", "text_id").orderBy("text_id"))
    return kept.withColumn("repeat", repeats).where("repeat = 1").select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents: five-word shingles, similarity of 0.8 or more."""
    return near_duplicate_groups(documents(spark, data_dir))
