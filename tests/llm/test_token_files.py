"""Round trip of token files against plain encoding of each text."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tonal.llm.keyindex import KeyIndex
from tonal.llm.token_files import encode_documents

ODD = ["", None, " ", "a", "It's  John's\tHAT.", "<|endoftext|> x<|endoftext|>y", "é é ́x", "a b c\x1cd", "日本 語 #1!?", "z" * 3000, "Σας ΟΔΟΣ İ"]


def expected(rows, path):
    tokenizer, start, results = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        results.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return results


def test_files_hold_the_ids_of_every_text(spark):
    rng = random.Random(6)
    texts = ODD + [" ".join(rng.choices([t for t in ODD if t], k=rng.randrange(30))) for _ in range(300)]
    rows = list(zip(rng.sample(range(-1000, 10**12), len(texts)), texts, strict=True))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS shard").repartition(7)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        assert sorted(tuple(r) for r in encode_documents(docs, path).collect()) == expected(rows, path)


def test_repeated_and_missing_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(5, "b c"), (5, "b c"), (None, "a"), (None, None), (2, "d")], "doc_id long, text string")
    found = sorted(((r.start, r.doc_id, r.n_tokens) for r in encode_documents(docs, path).collect()), key=lambda r: r[0])
    assert [r[1] for r in found] == [None, None, 2, 5, 5]
    assert all(a[0] + a[2] == b[0] for a, b in zip(found, found[1:], strict=False))
    assert encode_documents(docs.limit(0), path).collect() == []


def test_key_index_places_keys_and_tells_unknown_ones():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000, dtype=np.uint64)
    index = KeyIndex.build(keys[:10_000])
    assert sorted(index.places(keys[:10_000])) == list(range(10_000))
    assert (index.places(keys[10_000:]) >= 0).sum() <= 2
