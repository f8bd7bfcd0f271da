"""Piece ids against those of the library that the model was made for."""

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from tonal.llm import pieces
from tonal.llm.jobs import encode_and_decode_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "\0a", "▁", "  two  spaces ", "<s> </s> <unk> <0x41>", "é é ́x", "日本 語 #1!?\n\n\tx", "\U0001f600" * 9, "a" * 3000, "=-" * 500]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_random_texts_have_the_ids_of_the_library(library):
    rng, own = random.Random(4), pieces.PieceEncoder(PATH)
    parts = ["the", "ing", "tion", "er", "un", "st", "0", "-", "=", "  ", " ", "\n", "é", "▁", "日", "\U0001f600", "th", "e", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(5000)] + [" " * n + "x" * (n % 2) for n in range(80)]
    assert [own.encode(text).tolist() for text in texts] == library.encode(texts, add_eos=True)


def test_long_texts_are_cut_without_changing_their_pieces(library, monkeypatch):
    monkeypatch.setattr(pieces, "WINDOW", 7)
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    own, text = pieces.PieceEncoder(PATH), "Some  words, and   then\nsome more words " * 50
    assert own.encode(text).tolist() == library.encode(text, add_eos=True)


def test_every_row_has_its_ids_and_its_text_back(spark, library):
    texts = [*ODD, "again", "again", "long words and short ones " * 40_000]
    docs = spark.createDataFrame([(n // 2, t) for n, t in enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 AS ids")
    encoded = pieces.encode_texts(docs.coalesce(1), PATH)
    found = encoded.select("doc_id", "ids", pieces.decoded("ids", PATH)).collect()
    expected = library.encode([t or "" for t in texts], add_eos=True)
    assert [tuple(r) for r in found] == [(n // 2, ids, library.decode(ids)) for n, ids in enumerate(expected)]
    assert pieces.encode_texts(docs.limit(0), PATH).collect() == []


def test_decoding_needs_no_encoder(library, monkeypatch):
    monkeypatch.setattr(pieces, "encoder", None)
    ids = library.encode("Some words", add_eos=True)
    assert pieces._decode(pd.Series([np.array(ids), None]), PATH).tolist() == ["Some words", None]


def test_tasks_run_one_python_process_at_a_time(spark, sf001):
    plan = encode_and_decode_pieces(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def test_checksums_of_a_table(spark, sf001, library):
    found = {r.doc_id: r for r in encode_and_decode_pieces(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(docs)
    for doc_id, text in docs:
        ids = library.encode(text or "", add_eos=True)
        sums = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
        assert tuple(found[doc_id])[1:] == (len(ids), *sums)
