"""SentencePiece encoding and decoding with the vocabulary of a merge-type (BPE) model.

Merging pairs from the characters up needs a queue of all pairs of a text. Here a text is
read from left to right instead. At each place the longest piece that an Aho-Corasick automaton
finds comes first, then the shorter ones. Two neighbouring pieces are compatible if merging their
characters gives these two pieces again. A text has one sequence of pieces that are all compatible
with their neighbours, and merging the whole text gives just that one. So a place from which
no piece leads on can be marked as failed for good, and the search steps back by one piece.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoplens.llm.storage import documents

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"

#: Words of up to so many characters are remembered, and so many words and pairs of pieces at most.
REMEMBERED_LENGTH, REMEMBERED = 40, 250_000

#: The score of a merge that does not happen.
NEVER = float("-inf")


def model_bytes(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model file of ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class PieceDecoder:
    """Decodes like the model's own processor."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.vocab_size())
        self.texts = [self.processor.id_to_piece(i) for i in ids]
        self.byte_ids = {int(self.texts[i][3:5], 16): i for i in ids if self.processor.is_byte(i)}
        self.special = np.array([self.processor.is_control(i) or self.processor.is_unknown(i) for i in ids])
        self.bytes = [text.replace(SPACE, " ").encode() for text in self.texts]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])

    def decode(self, ids: np.ndarray | None) -> str:
        """The text of ``ids``, without the blank that encoding puts first; a byte that is no part of a character becomes U+FFFD."""
        if ids is None or not len(ids):
            return ""
        if self.special[ids].any():  # pieces that no text is encoded to
            return self.processor.decode(ids.tolist())
        data = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        return data[self.texts[ids[0]].startswith(SPACE) :].decode("utf-8", "single-replacement")


class PieceEncoder(PieceDecoder):
    """Encodes like the model's own processor, without begin or end ids."""

    def __init__(self, model: bytes):
        super().__init__(model)
        self.ids = {text: i for i, text in enumerate(self.texts) if not (self.special[i] or self.processor.is_byte(i))}
        self.scores = {piece: self.processor.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:  # single characters need no search and would slow it down
                self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        #: The longest other piece that each piece begins with.
        self.shorter = {p: next((p[:k] for k in range(len(p) - 1, 0, -1) if p[:k] in self.ids), None) for p in self.ids}
        # No piece goes on from a word into the next, so words are encoded one by one.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+")
        self.packed = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.borders: dict[tuple[str, int], list[tuple[str, float]]] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the pieces of ``text``; none for null and the empty text."""
        known, new = self.known.get, self._remember
        words = self.words.findall(self.processor.normalize(text or ""))
        return np.frombuffer(b"".join([known(word) or new(word) for word in words]), np.int32)

    def _remember(self, word: str) -> bytes:
        ids = b"".join([self.packed.get(piece) or self._fallback(piece) for piece in self.pieces(word)])
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = ids
        return ids

    def _fallback(self, char: str) -> bytes:
        """Ids for a character that is no piece: those of its bytes, if the model has them."""
        ids = [self.byte_ids[byte] for byte in char.encode()] if self.byte_ids else [self.processor.unk_id()]
        return np.array(ids, np.int32).tobytes()

    def pieces(self, word: str) -> list[str]:
        """The pieces that merging the characters of ``word`` gives, found by stepping back from dead ends."""
        longest = list(word)
        for last, (before, piece) in self.automaton.iter(word):
            longest[last - before] = piece
        pairs, shorter = self.pairs.get, self.shorter.get
        found: list[str] = []
        failed = bytearray(len(word) + 1)
        at, piece, left = 0, longest[0], ""
        while True:
            while piece:
                if not failed[at + len(piece)]:
                    fits = pairs((left, piece))
                    if fits or fits is None and self.compatible(left, piece):
                        break
                piece = shorter(piece)
            if piece:
                found.append(piece)
                at += len(piece)
                if at == len(word):
                    return found
                left, piece = piece, longest[at]
            else:
                failed[at] = 1
                piece = found.pop()
                at -= len(piece)
                left, piece = found[-1] if found else "", shorter(piece)

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces gives the two again; ``left`` is empty at the start of a word.

        Only the parts at the border can merge across it. Each part is there until its own piece
        merges it into the next larger one, so it is enough to walk along these parts.
        """
        answer = self.pairs.get((left, right))
        if answer is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            before, after = self.border(left, -1) if left else [], self.border(right, 0)
            if before and after:
                answer = self._apart(before, after)
            else:
                answer = self.merges(left + right)[0] == ([left, right] if left else [right])
            self.pairs[left, right] = answer
        return answer

    def _apart(self, before: list[tuple[str, float]], after: list[tuple[str, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = before[i], after[j]
            across = self.scores.get(a + b, NEVER)
            if across > a_until and across >= b_until and across > NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until >= b_until:  # of equal scores the first in the text is merged first
                i += 1
            else:
                j += 1

    def border(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts at one end of ``piece`` while it is merged, each with the score of the merge that ends it.

        Empty if the scores of the merges don't fall, since then they don't tell the order of merges in two pieces.
        """
        found = self.borders.get((piece, side))
        if found is None:
            _, steps = self.merges(piece)
            found, part = [], piece[side]
            for score, parts in steps:
                if parts[side] != part:
                    found.append((part, score))
                    part = parts[side]
            scores = [score for score, _ in steps]
            found = [*found, (part, NEVER)] if part == piece and scores == sorted(scores, reverse=True) else []
            self.borders[piece, side] = found
        return found

    def merges(self, text: str) -> tuple[list[str], list[tuple[float, list[str]]]]:
        """Merge the neighbours with the best score, the first of equals, until none make a piece: the result and all steps."""
        parts, steps = list(text), []
        while True:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=NEVER)
            if best == NEVER:
                return parts, steps
            at = scores.index(best)
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
            steps.append((best, parts))

codecs.register_error("single-replacement", lambda error: ("�", error.start + 1))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once in each Python worker."""
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def encoded(spark: SparkSession, text: Column, model: bytes) -> Column:
    """Ids of the pieces of ``text`` as an array; empty for null and the empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = encoder(shared.value)
        ids = [own.encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    # Spark computes such a column once, however many others are made from it.
    return encode.asNondeterministic()(text)


def decoded(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The text that an array of ids stands for; empty for null and for no ids."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        own = decoder(shared.value)
        return pa.array([own.decode(ids.values.to_numpy() if ids.is_valid else None) for ids in lists], pa.string())

    return decode(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pieces of each document, and digests of their ids and of the text decoded from them.

    Returns ``doc_id, n_tokens, ids_sha256`` (decimal ids joined by commas) and ``decoded_sha256``.
    """
    model = model_bytes()
    ids = documents(spark, data_dir).select("doc_id", encoded(spark, F.col("text"), model).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, F.col("ids"), model), 256).alias("decoded_sha256"))
