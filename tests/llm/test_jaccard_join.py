"""Grouping of similar documents against a comparison of all pairs."""

import random
import re

import numpy as np

from tonal.llm import jaccard_join
from tonal.llm.jaccard_join import _sketch, likely_pairs, similar_documents


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def grouped(rows):
    """Smallest id reachable over linked pairs, by comparing every pair."""
    sets = [shingles(text) for _, text in rows]
    group = [doc_id for doc_id, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] < group[j]:
                    group[j] = group[i]
                    changed = True
    return sorted((doc_id, len(s), g) for (doc_id, _), s, g in zip(rows, sets, group, strict=True))


def made_up_rows():
    """Invented texts: edited copies in chains, a passage that most texts share, short and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=40)
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([6, 12, 60, 90]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.5 else base
    texts += [" ".join(passage + rng.choices(words, k=rng.choice([3, 8, 10, 12, 60]))) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "One", "one two", "a b c d e", "A  b\nc d e", "é é é é é é é", "É é é é é é é", "x " * 5000]
    rng.shuffle(texts)
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS node", "1 AS token")
    found = sorted(tuple(r) for r in similar_documents(docs).collect())
    assert found == grouped(rows)


def edited_copies(count):
    """Invented copies of one text with 1 to 5 new words; some start from an earlier copy, some lack a few words."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    copies = [base]
    for i in range(count - 1):
        copy = list(rng.choice(copies) if i % 5 == 0 else base)
        for k in range(rng.choice([1, 2, 3, 3, 4, 5])):
            copy[rng.randrange(len(copy))] = f"new{i}-{k}"
        if i % 7 == 0:
            at = rng.randrange(90)
            del copy[at : at + 3]
        copies.append(copy)
    return [(i, " ".join(copy)) for i, copy in enumerate(copies)]


def test_edited_copies_of_a_text_meet_by_their_edits(spark, monkeypatch):
    """Copies that are too far from the text for a link share most of it with every other copy, and must not meet them all."""
    met, sharing = [], jaccard_join._sharing_enough
    monkeypatch.setattr(jaccard_join, "_sharing_enough", lambda rows, threshold: met.append(rows.count()) or sharing(rows, threshold))
    rows = edited_copies(400)
    found = sorted(tuple(r) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == grouped(rows)
    assert 1 < len({group for _, _, group in found}) < 300
    assert sum(met) < len(rows) * (len(rows) - 1) / 2


def test_repeated_rows_and_empty_table(spark):
    rows = [(2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in similar_documents(docs).collect()) == [(1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3), (3, 0, 3)]
    assert similar_documents(docs.limit(0)).collect() == []


def test_sketches_rule_out_unlike_pairs_and_no_similar_one(spark):
    """Whole sets are only read for pairs that the sketches leave."""
    rng = np.random.default_rng(3)
    nodes, pairs, similar = [], [], set()
    for i in range(300):
        common, own_a, own_b = rng.integers(1, 200), rng.integers(0, 60), rng.integers(0, 60)
        grams = rng.integers(0, 2**64, common + own_a + own_b, np.uint64)
        a, b = grams[: common + own_a], np.concatenate((grams[:common], grams[common + own_a :]))
        nodes += [(2 * i, len(a), bytearray(_sketch(a))), (2 * i + 1, len(b), bytearray(_sketch(b)))]
        pairs.append((2 * i, 2 * i + 1))
        if 100 * common >= 75 * len(grams):
            similar.add(pairs[-1])
    sizes = [size for _, size, _ in nodes]
    unlike = [(a, b) for a in range(0, 600, 2) for b in range(a + 2, 600, 50) if 100 * min(sizes[a], sizes[b]) >= 75 * max(sizes[a], sizes[b]) > 2000]
    left = likely_pairs(
        spark.createDataFrame(nodes, "node long, n_shingles long, sketch binary"), spark.createDataFrame(pairs + unlike, "a long, b long"), 75
    )
    left = {tuple(r) for r in left.collect()}
    assert similar and similar <= left
    assert len(left & set(unlike)) < len(unlike) / 50
