"""Phrases against plain counts of all word sequences of made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tonal.llm import phrases
from tonal.llm.counting_filter import Layout, merge, read, write


def expected(rows, min_count=10, most=2000):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[n : n + size]) for n in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {part for p, a in wanted.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in wanted.items():
            if p not in covered:
                cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(result)


def texts(rng, count):
    rows = []
    for _ in range(count):
        lang, words = rng.choice(["en", "de", None]), []
        for _ in range(rng.randrange(80)):
            words.append(rng.choice(["New York City", "of", "of the", "the", "in", "é", "É", "日本 語", f"w{rng.randrange(40)}", "x.", "Y,", "\n", "a\tb"]))
        rows.append((lang, " ".join(words)))
    return rows + [("en", None), ("de", ""), (None, " .\n"), ("fr", "one two three " * 4000), *[("es", "uno dos")] * 10]


@pytest.mark.parametrize(("chunk", "shard"), [(8 << 20, 2_000_000), (3000, 500)])
def test_phrases_equal_plain_counts(spark, monkeypatch, chunk, shard):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    rows = texts(random.Random(3), 700)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS id", "2 AS word")
    assert sorted(tuple(r) for r in phrases.mine_phrases(docs).collect()) == expected(rows)


def test_only_the_best_phrases_stay_and_an_empty_table_gives_none(spark):
    rows = texts(random.Random(5), 200)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in phrases.mine_phrases(docs, min_count=3, most=7).collect()) == expected(rows, 3, 7)
    assert phrases.mine_phrases(docs.limit(0)).collect() == []


def test_filters_give_back_every_sequence():
    rng = np.random.default_rng(1)
    for length, ids, shards in [(1, 1, 1), (2, 5, 7), (3, 70_000, 64), (3, 2**21, 1), (3, 2**30, 1), (2, 2**32, 5000)]:
        layout = Layout.of(length, ids, shards)
        values = [rng.integers(0, ids, 3000) for _ in range(length)]
        places, keys = layout.scatter(values)
        assert all((a == b).all() for a, b in zip(layout.gather(places, keys), values))
        merged = merge([np.sort(keys), np.sort(keys[:100])], [np.ones(3000), np.ones(100)])
        assert all((a == b).all() for a, b in zip(read(write(*merged, layout.key_bits)), merged))
        assert merged[1].sum() == 3100
