"""Quality classifier as a short list of weighted rules.

Small decision trees over statistics of the text propose rules: each path from a root
is a conjunction of comparisons. A logistic regression with a lasso penalty weighs
them and drops most. What remains is compiled into one Spark column expression over
the statistics, which one scan computes in Arrow batches.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.labelled_rows import held_out, training_rows
from shoplens.llm.storage import documents, stored

#: Comparisons of one rule: (number of the statistic, whether it must exceed the bound, bound).
Rule = tuple[tuple[int, bool, float], ...]

#: Bytes of kinds of characters.
SYMBOLS = list(b"#$%&*|<>{}\\^~=+@!")
CAPITALS = list(range(ord("A"), ord("Z") + 1))
DIGITS = list(b"0123456789")


def text_statistics(text: str | None) -> list[float]:
    """Shares and means that describe how a text is written; for null and texts without words all zero."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * 8
    counts, n = np.bincount(np.frombuffer(data, np.uint8), minlength=256), len(words)
    return [
        math.log1p(n), len(data) / n, len(set(words)) / n, sum(map(eq, words, islice(words, 1, None))) / n,
        *(float(counts[kind].sum()) / len(data) for kind in (SYMBOLS, CAPITALS, DIGITS)), float(counts[10]) / n,
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` packed as ``doc``, and the :func:`text_statistics` of its texts as ``stats``."""

    def describe(batches):
        for batch in batches:
            stats = [text_statistics(text.as_py()) for text in batch.column("doc").field("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(stats, pa.list_(pa.float64()))], names=["doc", "stats"])

    packed = docs.select(F.struct("*").alias("doc"), F.array().cast("array<double>").alias("stats"))
    return packed.select("doc").mapInArrow(describe, packed.schema)


def tree_rules(description: str) -> set[Rule]:
    """All paths of the trees in a forest's ``toDebugString``, each as a rule."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (int(found[2]), found[3] == ">", float(found[4])))]
            rules.add(tuple(sorted({step for _, step in path})))
    return rules


def holds(rule: Rule, stats: Column) -> Column:
    """Whether the statistics meet every comparison of ``rule``."""
    return reduce(Column.__and__, [
        F.get(stats, at) > bound if above else F.get(stats, at) <= bound for at, above, bound in rule])


class RuleEnsemble(NamedTuple):
    """Weighted rules and an intercept; the score is the logistic function of their sum."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self, stats: Column) -> Column:
        terms = [F.when(holds(rule, stats), weight).otherwise(0.0) for rule, weight in self.rules]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def fit_rules(rows: DataFrame, trees: int = 10, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn an ensemble from ``rows(text, label)``. With one label only, or none, every text gets that share."""
    rows = stored(with_statistics(rows).select("doc.label", "stats"), "statistics").coalesce(4)
    share, seen = rows.select(F.avg("label"), F.count_distinct("label")).first()
    if seen < 2:
        return RuleEnsemble([], {None: 0.0, 0.0: -10.0}.get(share, 10.0))
    forest = RandomForestClassifier(
        featuresCol="vector", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, featureSubsetStrategy="0.5", seed=3)
    rules = sorted(tree_rules(forest.fit(rows.withColumn("vector", array_to_vector("stats"))).toDebugString))
    met = rows.select("label", array_to_vector(F.array(*[holds(rule, F.col("stats")).cast("double") for rule in rules])).alias("vector"))
    lasso = LogisticRegression(
        featuresCol="vector", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=40).fit(met)
    kept = [(rule, float(weight)) for rule, weight in zip(rules, lasso.coefficients) if weight]
    return RuleEnsemble(kept, float(lasso.intercept))


def with_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``docs`` packed as ``doc``, and its ``score`` from 0 to 1."""
    return with_statistics(docs).select("doc", ensemble.score(F.col("stats")).alias("score"))


def learned_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> RuleEnsemble:
    """An ensemble learned from up to ``most`` labelled documents, without every fifth, which is held out."""
    known = labels.where(~held_out(F.col("doc_id"), 5, 0))
    return fit_rules(training_rows(docs, known, "quality", most))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score`` and ``predicted``, which is 1 from a score of 0.3."""
    docs = documents(spark, data_dir)
    ensemble = learned_quality(docs, documents(spark, data_dir, "labels"))
    return with_quality(docs.select("doc_id", "text"), ensemble).select(
        "doc.doc_id", held_out(F.col("doc.doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
