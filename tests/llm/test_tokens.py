"""Tokenizer operators against the tokenizers' own libraries. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplens.llm import token_alignment
from shoplens.llm.piece_encoding import PieceDecoder, PieceEncoder, decoded, encoded, model_bytes

PARTS = ["the ", "Then ", "a", "e", "ab", " ", "  ", "\n", "\t", "é", "ñ", "▁", "😀", "\x00", "<s>", "</s>", "<0x41>", "<|endoftext|>", "中文", "　", "​",
         "�", "1234", "'ll", "...", "Straße", "мир", " "]


def mixed_text(seed, most=40):
    draw = random.Random(seed)
    return "".join(draw.choices(PARTS, k=draw.randint(0, most)))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=model_bytes())


def test_pieces_equal_the_library(library):
    encoder = PieceEncoder(model_bytes())
    texts = [mixed_text(k) for k in range(3000)] + ["", " ", "a" * 5000, "ab" * 3000, "the" * 2000 + " " * 999, "中" * 3000]
    for text, ids in zip(texts, library.encode(texts)):
        assert encoder.encode(text).tolist() == ids and encoder.decode(np.array(ids, np.int64)) == library.decode(ids)
    assert encoder.encode(None).tolist() == []


def test_any_ids_are_decoded_like_by_the_library(library):
    decoder, draw = PieceDecoder(model_bytes()), random.Random(1)
    for _ in range(2000):
        ids = [draw.randrange(draw.choice([300, 32000])) for _ in range(draw.randint(0, 8))]
        assert decoder.decode(np.array(ids, np.int64)) == library.decode(ids)


def test_columns_of_ids_and_texts(spark):
    texts = [None, "", "One two.", "One two.", mixed_text(5, 3000)]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, ids string")
    found = rows.select("doc_id", "text", encoded(spark, F.col("text"), model_bytes()).alias("found")).select(
        "*", decoded(spark, F.col("found"), model_bytes()).alias("back")).collect()
    assert [len(r.found) for r in found[:2]] == [0, 0] and found[2].found == found[3].found
    assert [r.back for r in found] == ["", "", "One two.", "One two.", texts[4].replace("▁", " ")]
    assert rows.limit(0).select(encoded(spark, F.col("text"), model_bytes())).count() == 0


def expected_groups(text, bytes_model, pieces_model):
    """The groups of a text from the libraries' tokens and the set of places where both end."""
    if not text or "▁" in text:
        return []
    a = bytes_model.encode(" " + text, add_special_tokens=False)
    a_ends, at = [], 0
    for token in a.tokens:  # each character of a byte-level token is a byte
        at += len(token)
        a_ends.append(at)
    b, at, b_ends = pieces_model.encode(text), 0, []
    for i in b:
        at += 1 if pieces_model.is_byte(i) else len(pieces_model.id_to_piece(i).replace("▁", " ").encode())
        b_ends.append(at)
    cuts = sorted(set(a_ends) & set(b_ends))
    return [([i for i, end in zip(a.ids, a_ends) if low < end <= high], [i for i, end in zip(b, b_ends) if low < end <= high])
            for low, high in zip([0, *cuts], cuts)]


@pytest.mark.parametrize("range_bytes", [64, 1 << 16])
def test_groups_equal_brute_force_for_texts_in_one_or_many_ranges(spark, library, range_bytes):
    bytes_model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_MODEL_FILE))
    bytes_model.encode_special_tokens = True
    texts = [None, "", " ", "x", "x", "no▁way", "   lead", "trail   ", "y" * 500] + [mixed_text(k, 150).replace("▁", "") for k in range(60)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "n int, text string, tokens string")
    found = token_alignment.aligned(docs, model_bytes(name=token_alignment.BYTE_MODEL_FILE), model_bytes(), range_bytes).collect()
    assert len(found) == len(texts)
    for row in found:
        t, low_a, low_b, groups = row.tokens, 0, 0, []
        for high_a, high_b in zip(t.a_cuts, t.b_cuts):
            groups.append((t.a[low_a:high_a], t.b[low_b:high_b]))
            low_a, low_b = high_a, high_b
        assert groups == expected_groups(row.doc.text, bytes_model, library), row.doc.text
        assert (low_a, low_b) == (len(t.a), len(t.b)) and row.doc.tokens == "x"
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert token_alignment.groups_text(*(np.array(ids, np.int64) for ids in (t.a, t.b, t.a_cuts, t.b_cuts))).decode() == text


def test_links_are_counted_over_the_corpus(spark, library, tmp_path):
    bytes_model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_MODEL_FILE))
    texts = ["the cat", "the cat the", "The cats", None, "the cat", "dog\n\n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    groups = [expected_groups(text, bytes_model, library) for text in texts]
    counts = Counter((a[-1], b[-1]) for text in groups for a, b in text)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row in token_alignment.document_alignments(spark, str(tmp_path)).collect():
        links = [(a[-1], b[-1]) for a, b in groups[row.doc_id]]
        assert (row.n_links, row.count_sum) == (len(links), sum(counts[link] for link in links))
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups[row.doc_id])
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_tokens_are_found_and_summed_up_in_one_python_worker(spark, tmp_path, monkeypatch):
    """Tokens that go back to Spark and on to a second worker take memory in all three processes."""
    plans, write = [], token_alignment.stored

    def watched(df, *args, **settings):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *args, **settings)

    monkeypatch.setattr(token_alignment, "stored", watched)
    spark.createDataFrame([(1, "the cat")], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignment.document_alignments(spark, str(tmp_path)).count() == 1
    assert plans[0].partition("FileScan")[0].count("ArrowEvalPython") == 1
