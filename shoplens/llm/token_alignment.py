"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers split the same bytes. Wherever a token of each ends, both sequences can be cut, and
between two such cuts lies a group: the shortest stretch that both cover with whole tokens.

A fragment describes one range of bytes: the tokens that end in it, and the cuts. What stands before its
first cut is an open prefix, between cuts stand closed groups, and after the last cut an open suffix.
Joining two fragments joins the suffix of one with the prefix of the other, in whatever order
fragments are joined. So a very long text is dealt to many tasks by byte ranges, and
its fragments are put together in a tree.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoplens.llm.piece_encoding import SPACE, model_bytes
from shoplens.llm.storage import documents, stored

BYTE_MODEL_FILE = "byte_bpe_50k.json"

#: How byte-level models of this kind cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens of both kinds up to the end of a range, and after how many of each a cut lies. ``exact``: the tokens are the bytes of the text.
FRAGMENT = "struct<a: array<int>, b: array<int>, a_cuts: array<int>, b_cuts: array<int>, exact: boolean>"
RANGE = "struct<text: string, start: int, stop: int>"
SUMMARY = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, links: array<bigint>, sha256: string>"

#: Texts of more bytes are dealt to several tasks, in ranges of this size.
RANGE_BYTES = 1 << 16

#: Tokens take many times the memory of their text, so the Python workers get a megabyte of it at a time.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

#: So many fragments are joined at once. Three rounds join 32,768, which is a text of two gigabytes, the longest that Spark holds.
JOINED_AT_ONCE, ROUNDS = 32, 3


class TokenizerPair:
    """A byte-level BPE model (``a``) and a SentencePiece model (``b``)."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        vocabulary = json.loads(byte_model)["model"]["vocab"]
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        shifted = [byte for byte in range(256) if byte not in printed]
        byte_of = {chr(byte): byte for byte in printed} | {chr(256 + k): byte for k, byte in enumerate(shifted)}
        ranks = {bytes(map(byte_of.get, token)): i for token, i in vocabulary.items() if not token.startswith("<|")}
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the pieces of the second model must not go on from one word into the next")
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])

    def fragment(self, text: str, start: int = 0, stop: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bool]:
        """The fragment of ``text``, which begins with a blank, for tokens that end after ``start`` and up to ``stop`` bytes."""
        if text == " ":
            return *[np.zeros(0, np.int32)] * 4, False
        data = text.encode()
        a = self.a.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        b = np.array(self.b.encode(text[1:]), np.int32)
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != data:
            return *[np.zeros(0, np.int32)] * 4, False
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        if start or stop is not None:
            first, last = np.searchsorted(a_ends, [start, len(data) if stop is None else stop], "right")
            a, a_ends = a[first:last], a_ends[first:last]
            first, last = np.searchsorted(b_ends, [start, len(data) if stop is None else stop], "right")
            b, b_ends = b[first:last], b_ends[first:last]
        a_ending, b_ending = np.zeros((2, len(data) + 1), bool)
        a_ending[a_ends] = b_ending[b_ends] = True
        a_cuts, b_cuts = (np.flatnonzero(cuts).astype(np.int32) + 1 for cuts in (b_ending[a_ends], a_ending[b_ends]))
        return a, b, a_cuts, b_cuts, True


@lru_cache(maxsize=1)
def tokenizer_pair(byte_model: bytes, piece_model: bytes) -> TokenizerPair:
    """The tokenizers, built once in each Python worker."""
    return TokenizerPair(byte_model, piece_model)


def ranges(text: str, size: int) -> list[dict]:
    """Ranges of ``size`` bytes of a blank and ``text``, each with the words around it.

    A blank between two other characters starts a new token in both tokenizers, so the
    tokens of a range are the same as in the whole text.
    """
    words = re.split(r"(?<=\S)(?= \S)", " " + text)
    ends = np.cumsum([len(word.encode()) for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    found = []
    for at in range(0, int(ends[-1]), size):
        first = np.searchsorted(starts, at, "right") - 1
        last = np.searchsorted(ends, min(at + size, ends[-1]))
        found.append({"text": "".join(words[first : last + 1]), "start": int(at - starts[first]), "stop": int(at + size - starts[first])})
    return found


def _lists(arrays: list[np.ndarray], kind: type = np.int32) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, kind), *arrays]).astype(kind)))


def _fragment(models: Broadcast) -> Column:
    @F.arrow_udf(FRAGMENT)
    def fragment(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        pair = tokenizer_pair(*models.value)
        rows = [pair.fragment(text.as_py(), start.as_py(), stop.as_py()) for text, start, stop in zip(texts, starts, stops)]
        *lists, exact = zip(*rows) if rows else [()] * 5
        return pa.StructArray.from_arrays([*map(_lists, lists), pa.array(exact, pa.bool_())], ["a", "b", "a_cuts", "b_cuts", "exact"])

    return fragment


def joined(x: Column, y: Column) -> Column:
    """The fragment of two neighbouring ranges."""
    def after(tokens: str) -> Column:
        return F.concat(x[f"{tokens}_cuts"], F.transform(y[f"{tokens}_cuts"], lambda cut: cut + F.size(x[tokens])))

    return F.struct(
        F.concat(x["a"], y["a"]).alias("a"), F.concat(x["b"], y["b"]).alias("b"), after("a").alias("a_cuts"),
        after("b").alias("b_cuts"), (x["exact"] & y["exact"]).alias("exact"))


def aligned(docs: DataFrame, byte_model: bytes, piece_model: bytes, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Each row of ``docs(text, ...)`` packed as ``doc``, with its ``tokens``: a fragment that ends with a cut.

    ``tokens.a`` and ``tokens.b`` are the ids in both tokenizers, and group ``k`` ends after
    ``a_cuts[k]`` and ``b_cuts[k]`` of them. Special tokens in a text are plain text. A text has no
    tokens, and ``exact`` is false, if it is null, empty or changed by a tokenizer.
    """
    models = docs.sparkSession.sparkContext.broadcast((byte_model, piece_model))
    fragment = _fragment(models)
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    whole = fragment(F.concat(F.lit(" "), F.coalesce("text", F.lit(""))), F.lit(0), F.lit(None).cast("int"))
    short = docs.where(size <= range_bytes).select(F.struct("*").alias("doc"), whole.alias("tokens"))

    @F.arrow_udf(f"array<{RANGE}>")
    def cut(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("text", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        return pa.array([ranges(text.as_py(), range_bytes) for text in texts], kind)

    long = docs.where(size > range_bytes).select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    parts = long.select("row", "doc", F.posexplode(cut(F.col("doc.text"))).alias("at", "part")).select(
        "row", "at", F.when(F.col("at") == 0, F.col("doc")).alias("doc"), "part").repartition("row", "at")
    parts = parts.select("row", "at", "doc", fragment("part.text", "part.start", "part.stop").alias("tokens"))
    for _ in range(ROUNDS):
        rows = F.array_sort(F.collect_list(F.struct("at", "tokens")))
        parts = parts.groupBy("row", F.floor(F.col("at") / JOINED_AT_ONCE).alias("at")).agg(
            F.first("doc", ignorenulls=True).alias("doc"), rows.alias("rows")
        ).select("row", "at", "doc", F.aggregate(
            F.slice("rows", 2, JOINED_AT_ONCE), F.col("rows")[0]["tokens"], lambda x, y: joined(x, y["tokens"])).alias("tokens"))
    nothing = F.array().cast("array<int>")
    no_tokens = F.struct(*[nothing.alias(c) for c in ("a", "b", "a_cuts", "b_cuts")], F.lit(False).alias("exact"))
    return short.union(parts.select("doc", F.when(F.col("tokens.exact"), F.col("tokens")).otherwise(no_tokens).alias("tokens")))


def groups_text(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2,b3``: decimal ids in order."""
    if not len(a_cuts):
        return b""
    # The tokens of a group stand behind those of all groups before it, those of b also behind those of a in their group.
    ids = np.empty(len(a) + len(b), np.int64)
    before_a = np.repeat(np.concatenate([[0], b_cuts[:-1]]), np.diff(a_cuts, prepend=0))
    before_b = np.repeat(a_cuts, np.diff(b_cuts, prepend=0))
    ids[np.arange(len(a)) + before_a], ids[np.arange(len(b)) + before_b] = a, b
    width = len(str(ids.max()))
    powers = 10 ** np.arange(width - 1, -1, -1)
    text = np.full((len(ids), width + 1), ord(","), np.uint8)
    text[:, :width] = ids[:, None] // powers % 10 + ord("0")
    text[a_cuts - 1 + np.concatenate([[0], b_cuts[:-1]]), width] = ord("|")
    text[b_cuts - 1 + a_cuts, width] = ord(";")
    shown = np.ones(text.shape, bool)
    shown[:, : width - 1] = ids[:, None] >= powers[:-1]
    return text[shown].tobytes()[:-1]


def _summary(tokens: pa.Array) -> pa.Array:
    """Sizes, the last tokens of each group as one number, ``a`` in its upper half, and the digest of the groups as text."""
    columns = [tokens.field(name) for name in ("a", "b", "a_cuts", "b_cuts")]
    sizes, links, digests = [], [], []
    for row in range(len(tokens)):
        a, b, a_cuts, b_cuts = (column[row].values.to_numpy() for column in columns)
        sizes.append((len(a), len(b), len(a_cuts)))
        links.append((a[a_cuts - 1].astype(np.int64) << 32) + b[b_cuts - 1])
        digests.append(hashlib.sha256(groups_text(a, b, a_cuts, b_cuts)).hexdigest() if len(a_cuts) else "")
    counts = [pa.array(column) for column in np.array(sizes, np.int64).reshape(-1, 3).T.copy()]
    return pa.StructArray.from_arrays(
        [*counts, _lists(links, np.int64), pa.array(digests, pa.string())], ["n_a", "n_b", "n_groups", "links", "sha256"])


def summaries(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """``doc_id`` and the summary of the groups of each row of ``docs(doc_id, text)``.

    Nothing else reads the tokens. So Spark finds and sums up those of a text in one call of one Python
    worker, and they take no memory in its own process nor in a second worker.
    """
    summary = F.arrow_udf(_summary, SUMMARY)
    return aligned(docs, byte_model, piece_model).select(F.col("doc.doc_id").alias("doc_id"), summary("tokens").alias("groups"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document and how usual that is in the corpus.

    A link is a pair of tokens that end together. Its count is how often its two ids are linked in the whole
    corpus. Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best`` (links with the highest
    count of their second id), ``count_sum`` and ``groups_sha256`` (see :func:`groups_text`; '' without tokens).
    """
    docs = summaries(documents(spark, data_dir).select("doc_id", "text"), model_bytes(name=BYTE_MODEL_FILE), model_bytes())
    table = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "groups"), "alignments", **SMALL_BATCHES)
    counts = table.select(F.explode("groups.links").alias("link")).groupBy("link").count()
    highest = counts.groupBy(F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")).agg(F.max("count").alias("highest"))
    rated = stored(counts.join(highest, F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)) == F.col("b")).select(
        "link", "count", (F.col("count") == F.col("highest")).alias("best")), "link-counts")
    # The longer token of a link ends with the bytes of the other. So there are no more different links than the tokens of
    # both vocabularies have bytes, under a million here, whatever the size of the corpus: a table that can be broadcast.
    sums = table.select("row", F.explode("groups.links").alias("link")).join(F.broadcast(rated), "link").groupBy("row").agg(
        F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return table.join(sums, "row", "left").select(
        "doc_id", "groups.n_a", "groups.n_b", "groups.n_groups", F.col("groups.n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        F.col("groups.sha256").alias("groups_sha256"))
