"""Toxicity classifier: a factorization machine over hashed words.

Besides a weight for each word, the machine learns a short vector for each; the
product of two words' vectors is the weight of their meeting in one text. So an
insult can count more next to the mention of a group than both do alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.labelled_rows import held_out, training_rows
from shoplens.llm.storage import documents, stored
from shoplens.llm.words import ALPHANUMERIC, split_words

#: Words are hashed to this many terms.
TERMS = 1 << 18

#: The start of a longer word is a term too, so that forms of one word are related.
STEM = 5


#: Chi-squared statistic that an unrelated term exceeds in one of a thousand cases.
CHANCE = 10.83


def word_terms(word: bytes) -> list[int]:
    """The terms of a lower-case word: its own and, for a longer word, that of its start."""
    parts = [word, word[:STEM] + b"-"] if len(word) > STEM else [word]
    return [xxhash.xxh3_64_intdigest(part) % TERMS for part in parts]


class WordTerms(dict):
    """Word -> its terms, or their places where ``places`` has them, remembered up to ``limit`` words at a time."""

    def __init__(self, places: dict[int, int] | None = None, limit: int = 500_000):
        super().__init__()
        self.places, self.limit = places, limit

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        terms = word_terms(word)
        if self.places is not None:
            terms = [self.places[term] for term in terms if term in self.places]
        value = self[word] = tuple(terms)
        return value

    def of(self, text: str | None) -> list[int]:
        """The terms that occur in ``text``, or their places, each once."""
        return list(set().union(*set(map(self.__getitem__, set(split_words(text, ALPHANUMERIC))))))


class ToxicityModel(NamedTuple):
    """A factorization machine over the ``terms`` that tell toxic texts from others."""

    terms: np.ndarray
    intercept: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, at: list[int]) -> float:
        """Probability that a text with the terms ``at`` these places is toxic."""
        vectors = self.vectors[at]
        pairs = ((vectors.sum(0) ** 2) - (vectors**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[at].sum() + pairs, -500, 500))))

    def scored(self, docs: DataFrame) -> DataFrame:
        """``docs(text, ...)`` packed as ``doc``, and its ``score`` from 0 to 1."""
        model = docs.sparkSession.sparkContext.broadcast(self)

        def score(batches):
            places = WordTerms({int(term): at for at, term in enumerate(model.value.terms)})
            for batch in batches:
                scores = [model.value.score(places.of(text.as_py())) for text in batch.column("doc").field("text")]
                yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(scores, pa.float64())], names=["doc", "score"])

        packed = docs.select(F.struct("*").alias("doc"), F.lit(0.0).alias("score"))
        return packed.select("doc").mapInArrow(score, packed.schema)


def telling_terms(rows: DataFrame) -> set[int]:
    """The hashed terms of ``rows(label, terms)`` whose chi-squared statistic for the label is above chance."""
    texts, toxic = rows.select(F.count("label"), F.sum("label")).first()
    seen = rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("label").alias("n"), F.sum("label").alias("hits"))
    expected = F.col("n") * F.lit((toxic or 0.0) / max(texts, 1))
    strength = (F.col("hits") - expected) ** 2 / (expected * (1 - F.col("n") / (texts + 1)))
    return set(seen.where((F.col("n") >= 3) & (strength > CHANCE)).select("term").toArrow()["term"].to_pylist())


def fit_toxicity(rows: DataFrame, factors: int = 4) -> ToxicityModel:
    """Learn from ``rows(text, label)``. With one label only, or none, every text gets that share as its score.

    All terms take part that tell toxic texts from others, and those that do so only next to such a term: the name of a
    group may be harmless until an insult stands beside it. The rest would only let the machine learn texts by heart.
    """

    def hashed(batches):
        terms = WordTerms()
        for batch in batches:
            found = [terms.of(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int64()))], names=["label", "terms"])

    rows = stored(rows.select("text", "label").mapInArrow(hashed, "label double, terms array<bigint>"), "terms").coalesce(4)
    share, labels = rows.select(F.avg("label"), F.count_distinct("label")).first()
    telling = telling_terms(rows) if labels == 2 else set()
    if telling:
        beside = F.arrays_overlap("terms", F.lit(sorted(telling)).cast("array<bigint>"))
        telling |= telling_terms(rows.where(beside))
    chosen = np.array(sorted(telling), np.int64)
    if not len(chosen):
        constant = float(np.clip(np.log(max(share or 0.5, 1e-9) / max(1 - (share or 0.5), 1e-9)), -10, 10))
        return ToxicityModel(chosen, constant, np.zeros(0), np.zeros((0, factors)))

    # Most texts hold few of the chosen terms, so their vectors are sparse.
    kept = F.array_intersect("terms", F.array(*[F.lit(int(term)).cast("bigint") for term in chosen]))
    words = CountVectorizerModel.from_vocabulary([str(term) for term in chosen], inputCol="kept", outputCol="vector")
    train = stored(rows.select("label", kept.cast("array<string>").alias("kept")), "kept").coalesce(4)
    machine = FMClassifier(
        featuresCol="vector", factorSize=factors, regParam=1e-4, stepSize=0.1, maxIter=100, initStd=0.01, solver="adamW", seed=5,
    ).fit(words.transform(train).select("label", "vector"))
    return ToxicityModel(chosen, machine.intercept, machine.linear.toArray(), machine.factors.toArray())


def toxicity_scores(spark: SparkSession, data_dir: str, most: int = 20_000) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score`` and ``predicted``, which is 1 from a score of 0.3.

    The model learns from up to ``most`` labelled documents outside the held-out fourth.
    """
    docs, labels = documents(spark, data_dir), documents(spark, data_dir, "labels")
    model = fit_toxicity(training_rows(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)), "toxic", most))
    return model.scored(docs.select("doc_id", "text")).select(
        "doc.doc_id", held_out(F.col("doc.doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
