"""Removal of repeated byte strings against a check of every 200-byte string."""

import random
from collections import Counter

from tonal.llm.suffix_dedup import remove_repeats


def removed(rows):
    data = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = Counter(d[i : i + 200] for _, d in data for i in range(len(d) - 199))
    results = []
    for doc_id, d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\x01" * 200
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        results.append((doc_id, len(d), sum(gone), runs, bytes(c for c, g in zip(d, gone, strict=True) if not g)))
    return sorted(results)


def made_up_rows():
    """Invented texts with shared passages around 200 bytes, edits inside them, and periodic text."""
    rng = random.Random(11)
    letters = "abcdefgh é"

    def noise(size):
        return "".join(rng.choices(letters, k=size))

    passages = [noise(size) for size in (170, 180, 190, 210, 260, 400, 900)]
    texts = [None, "", "short", "ab" * 150, "ab" * 99 + "a", "z" * 500, passages[5]]
    for _ in range(60):
        parts = [noise(rng.randrange(0, 300))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 3)
            passage = passage[cut:]
            if rng.random() < 0.3:
                at = rng.randrange(len(passage))
                passage = passage[:at] + "#" + passage[at + 1 :]
            parts += [passage, noise(rng.randrange(0, 100))]
        texts.append("".join(parts))
    return [(i, text) for i, text in enumerate(texts)]


def found(docs):
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect())


def test_removed_bytes_equal_those_of_all_strings(spark):
    rows = made_up_rows()
    assert found(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "2 AS `row`", "3 AS n_bytes")) == removed(rows)


def test_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(3).choices("abcdefgh", k=250))
    rows = [(7, text), (7, text), (None, None), (8, text[:199])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    results = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs).collect())
    assert results == {(7, 250, 250, 1): 2, (None, 0, 0, 0): 1, (8, 199, 0, 0): 1}
    assert remove_repeats(docs.limit(0)).collect() == []


def test_long_repeats_inside_a_long_text(spark):
    passage = "".join(random.Random(8).choices("abcdefgh", k=600_000))
    docs = spark.createDataFrame([(1, f"{passage}#{passage}"), (2, passage[1000:1300])], "doc_id long, text string")
    assert found(docs) == [(1, 1_200_001, 1_200_000, 2, b"#"), (2, 300, 300, 1, b"")]
