"""Removing passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text. Where it meets a condition at the start
of a word, a chunk begins; so chunk borders depend on the nearby text alone, and a
passage is cut alike wherever it stands. Neighbouring chunks that together have
enough words form a window, and windows are compared by digest. The document with the
smallest key keeps a window; elsewhere it is a repeat and is removed. So all that is removed
stands in another document in the same order, and common phrases stay.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.spans import SPANS, without_spans
from shoplens.llm.storage import discard, documents, stored
from shoplens.llm.words import SPACES, mixed

#: One random number for each byte value; the rolling hash has 16 bits and so sees 16 bytes.
GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256, dtype=np.uint16)
BLANK = np.isin(np.arange(256), list(SPACES))

#: A chunk may begin at a word start whose hash is below this part of all values.
CUT_BELOW = (1 << 16) // 3

#: Words that a chunk has at least.
LEAST_WORDS = 3

#: An odd number, whose powers tell the places of chunks in a window apart, and its inverse modulo 2**64.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def chunk_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of the chunks of a text, and of its words."""
    blank = BLANK[data]
    words = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    rolled = GEAR[data]
    for step in (1, 2, 4, 8):  # the hash over 2, 4, 8 and 16 bytes
        rolled[step:] += rolled[:-step] << np.uint16(step)
    begins = np.flatnonzero(rolled[words - 1] < CUT_BELOW) if len(words) else words
    chosen, free = [0], LEAST_WORDS
    for at in begins.tolist():
        if at >= free:
            chosen.append(at)
            free = at + LEAST_WORDS
    return np.array(chosen)[: len(words)], words


class Windows(NamedTuple):
    """Digests of a text's windows, the words at which each begins and ends, the words' first bytes, and the text's bytes."""

    digests: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    data: bytes


def windows(text: str | None, least: int) -> Windows:
    """The shortest runs of chunks with ``least`` words from each chunk on, and up to each chunk.

    Both are needed for a shared passage to be covered from its first chunk to its last.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    begins, words = chunk_bounds(np.frombuffer(data, np.uint8))
    if len(words) < least:
        return Windows(np.zeros(0, np.int64), words[:0], words[:0], words, data)
    at = [*words[begins].tolist(), len(data)]
    chunks = np.array([xxhash.xxh3_64_intdigest(data[a:b].rstrip()) for a, b in zip(at, at[1:])], np.uint64)
    borders = np.append(begins, len(words))
    stop = np.searchsorted(borders, begins + least)
    start = np.searchsorted(borders, borders[1:] - least, "right") - 1
    size = len(borders)
    pairs = np.unique(np.concatenate([
        (np.arange(size - 1) * size + stop)[stop < size], (start * size + np.arange(1, size))[start >= 0]]))
    first, last = pairs // size, pairs % size
    # A window's digest is a polynomial of its chunks' digests: a difference of two sums, shifted to the text's start.
    sums = np.append(np.uint64(0), np.cumsum(chunks * np.cumprod(np.full(len(chunks), FACTOR))))
    digests = mixed((sums[last] - sums[first]) * np.cumprod(np.full(len(chunks), INVERSE))[first])
    return Windows(digests.view(np.int64), borders[first], borders[last], words, data)


def _list_windows(least: int):
    def list_windows(batches):
        for batch in batches:
            found = [np.unique(windows(text.as_py(), least).digests) for text in batch.column("text")]
            keys = np.repeat(batch.column("key").to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_pydict({"window": np.concatenate([np.zeros(0, np.int64), *found]), "key": keys})

    return list_windows


def _find_passages(least: int):
    def find(batches):
        for batch in batches:
            spans = []
            for text, repeats in zip(batch.column("text"), batch.column("repeats")):
                spans.append(passages(text.as_py(), repeats.values.to_numpy(), least) if repeats.is_valid else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(spans, batch.schema.field("spans").type)], names=["doc", "spans"])

    return find


def passages(text: str, repeats: np.ndarray, least: int) -> list[dict[str, int]]:
    """What the windows in ``repeats`` cover, as code points of ``text``."""
    digests, begins, ends, words, data = windows(text, least)
    hit = np.isin(digests, repeats)
    runs: list[list[int]] = []
    for begin, end in zip(begins[hit].tolist(), ends[hit].tolist()):
        if runs and begin <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([begin, end])
    spans, seen, length = [], 0, 0
    for begin, end in runs:
        start, stop = int(words[begin]), int(words[end]) if end < len(words) else len(data)
        length += len(data[seen:start].decode("utf-8", "surrogatepass"))
        spans.append({"start": length, "stop": length + len(data[start:stop].decode("utf-8", "surrogatepass"))})
        seen, length = stop, spans[-1]["stop"]
    return spans


def repeated_passages(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """``docs(doc_id, text, ...)`` packed as ``doc``, with ``spans``: the passages to remove.

    Compared are runs of whole chunks with ``least_words`` words. A shared passage loses a few words to the chunks across its
    ends, so nearly all are found from 15 words more on: with the default, 9 of 10 passages of 40 words and 99 of 100 of 50.
    A passage that several documents share stays in one of them. Rows that agree in
    ``doc_id`` and ``text`` count as one document. Null and empty texts have no passages.
    """
    keyed = docs.select(F.struct("*").alias("doc"), "text", F.xxhash64("doc_id", "text").alias("key"))
    found = stored(keyed.select("text", "key").mapInArrow(_list_windows(least_words), "window bigint, key bigint"), "windows")
    owners = found.groupBy("window").agg(F.min("key").alias("owner"), F.max("key").alias("last")).where("owner < last")
    repeats = stored(
        found.join(owners.select("window", "owner"), "window").where("key <> owner")
        .groupBy("key").agg(F.collect_set("window").alias("repeats")), "repeats")
    discard(found)
    spans = keyed.join(repeats, "key", "left").select("doc", "text", "repeats", F.array().cast(SPANS).alias("spans"))
    return spans.mapInArrow(_find_passages(least_words), spans.select("doc", "spans").schema)


def without_repeats(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """``docs`` with all rows and columns, and each repeated passage left in one document only."""
    text = without_spans(F.col("doc.text"), F.col("spans"))
    return repeated_passages(docs, least_words).select(
        *[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of about 40 words or more that another document keeps.

    Returns ``doc_id``, the remaining ``text``, ``n_removed`` code points and the removed ``spans``.
    """
    found = repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        F.col("doc.doc_id").alias("doc_id"), without_spans(F.col("doc.text"), F.col("spans")).alias("text"),
        removed.cast("bigint").alias("n_removed"), "spans")
