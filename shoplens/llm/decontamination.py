"""Finding and removing passages of test items in training texts.

A generalised suffix automaton of the items' words follows each text word by
word and always knows the longest passage of an item that ends there. A window,
which is a fixed number of consecutive words of an item or a shorter item as a
whole, occurs where that passage is long enough. Texts are streamed through the
automaton on the executors and never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.spans import SPANS, without_spans
from shoplens.llm.storage import discard, documents, stored
from shoplens.llm.words import ALPHANUMERIC, split_words

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Slots of the table that tells which pairs of words follow each other in no item.
PAIR_SLOTS = 1 << 22


class ItemAutomaton:
    """Suffix automaton of many word sequences that knows in which of them each window occurs."""

    def __init__(self, items: list[tuple[int, list[bytes]]], width: int):
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words]) for item, words in items if words]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: State -> window length -> items in which the window of that length that ends there occurs.
        self.windows: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        self.shortest = min((min(width, len(words)) for _, words in coded), default=width)
        for item, words in coded:
            size, state = min(width, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows[state][size].add(item)
        self.windows = {state: {n: frozenset(found) for n, found in sizes.items()} for state, sizes in self.windows.items()}
        #: The nearest state with windows among a state and its suffixes.
        self.marked = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.windows else self.marked[self.link[state]]
        self.pairs = np.unique([self._slot(a, b) for _, words in coded for a, b in zip(words, words[1:])]).astype(np.int64)

    @staticmethod
    def _slot(a, b):
        return (a * 1_000_003 + b) % PAIR_SLOTS

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the passages that ``state`` and then ``word`` stand for."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def pair_table(self) -> np.ndarray:
        table = np.zeros(PAIR_SLOTS, bool)
        table[self.pairs] = True
        return table

    def matches(self, words: list[bytes], table: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Which words lie in a window of an item, and the items whose windows occur."""
        hit, found = np.zeros(len(words), bool), set()
        codes = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        known = codes >= 0
        if self.shortest > 1:  # a window needs words that follow each other in some item
            known = known[:-1] & known[1:] & table[self._slot(codes[:-1], codes[1:])]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
        for start, stop in edges.reshape(-1, 2):
            stop += self.shortest > 1
            if stop - start < self.shortest:
                continue
            state = size = 0
            for at, code in enumerate(codes[start:stop].tolist(), start + 1):
                while state and code not in self.next[state]:
                    state = self.link[state]
                    size = self.length[state]
                if code in self.next[state]:
                    state, size = self.next[state][code], size + 1
                suffix = self.marked[state]
                while suffix:
                    for window, items in self.windows[suffix].items():
                        if window <= size:
                            hit[at - window : at] = True
                            found |= items
                    suffix = self.marked[self.link[suffix]]
        return hit, found


def find_items(docs: DataFrame, items: DataFrame, width: int = 10, block_words: int = 200_000) -> DataFrame:
    """``docs(text, ...)`` packed as ``doc``, with what it shares with ``items(item_id, text)``.

    Adds ``n_words``, ``n_hit`` (words inside windows), ``items`` (ids of the items whose
    windows occur, sorted) and ``spans`` (the hit passages). Words are letters, digits and
    all characters beyond ASCII, with A-Z lower-cased. Null and empty texts have no words
    and match nothing; an item without words has no window; repeated items count once.

    An automaton holds about ``block_words`` words, which take some 250 MB in each Python worker. More items are dealt to several
    automata, which the texts pass one after the other.
    """
    total = items.select(F.sum(F.regexp_count(F.lower("text"), F.lit(WORD)))).first()[0] or 0
    blocks = total // block_words + 1
    found = docs.select(
        F.struct("*").alias("doc"), F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<bigint>").alias("items"), F.array().cast(SPANS).alias("spans"))
    written = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        pairs = zip(part["item_id"].to_pylist(), part["text"].to_pylist())
        automaton = ItemAutomaton([(item, split_words(text, ALPHANUMERIC)) for item, text in pairs if item is not None], width)
        found = _scan(found, docs.sparkSession.sparkContext.broadcast(automaton))
        if block + 1 < blocks:
            before, written = written, stored(found, "scanned")
            found = written
            if before is not None:
                discard(before)
    return found.select("doc", "n_words", F.size("hits").cast("bigint").alias("n_hit"), "items", "spans")


def _scan(found: DataFrame, automaton) -> DataFrame:
    def scan(batches):
        table = automaton.value.pair_table()
        for batch in batches:
            texts = batch.column("doc").field("text")
            out = {name: batch.column(name).to_pylist() for name in ("n_words", "hits", "items", "spans")}
            for i, text in enumerate(texts):
                words = split_words(text := text.as_py(), ALPHANUMERIC)
                out["n_words"][i] = len(words)
                hit, items = automaton.value.matches(words, table)
                if items:
                    hit[out["hits"][i]] = True
                    out["hits"][i] = np.flatnonzero(hit).tolist()
                    out["items"][i] = sorted(items.union(out["items"][i]))
                    out["spans"][i] = _passages(text, hit)
            columns = [pa.array(out[name], batch.schema.field(name).type) for name in out]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], names=["doc", *out])

    return found.mapInArrow(scan, found.schema)


def _passages(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as code points of the text."""
    places = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
    return [{"start": places[a][0], "stop": places[b - 1][1]} for a, b in edges.tolist()]


def decontaminated(docs: DataFrame, items: DataFrame, width: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` without the passages that occur in test items, and without the texts that mostly consist of them.

    A text goes if more than the share ``most`` of its words are hit. All others stay,
    with their columns; a text without hits is unchanged.
    """
    found = find_items(docs, items, width).where(F.col("n_hit") <= F.col("n_words") * most)
    text = without_spans(F.col("doc.text"), F.col("spans"))
    return found.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark: windows of ten words.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256`` (of the item ids, sorted as
    strings and joined by commas) and ``contaminated``.
    """
    found = find_items(documents(spark, data_dir).select("doc_id", "text"), documents(spark, data_dir, "benchmark"))
    return found.select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
