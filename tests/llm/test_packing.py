"""Packing keeps every token once, within permitted lengths."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tonal.llm.packing import CAPACITIES, best_fit, pack_documents


def test_every_token_is_packed_once(spark):
    rng = random.Random(3)
    rows = [(i, int(rng.lognormvariate(7, 1.5))) for i in range(3000)] + [(7, 50), (7, 50), (None, 3), (1, None), (2, 0), (3, 8192), (4, 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long").withColumn("capacity", F.lit("x")).repartition(3)
    pieces = pack_documents(docs, F.col("size"), block_rows=500).collect()
    sequences, held = defaultdict(list), defaultdict(int)
    for r in pieces:
        sequences[r.sequence_id, r.capacity].append((r.position, r.length))
        held[r.doc_id] += r.length
    wanted = defaultdict(int)
    for doc_id, size in rows:
        wanted[doc_id] += size or 0
    assert held == wanted
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, capacity), parts in sequences.items():
        parts.sort()
        assert capacity in CAPACITIES and all(a + n <= b for (a, n), (b, _) in zip(parts, parts[1:], strict=False))
        used = sum(n for _, n in parts)
        assert used <= capacity and not any(used <= c < capacity for c in CAPACITIES)
    assert sum(wanted.values()) >= 0.95 * sum(c for _, c in sequences)


def test_best_fit_takes_the_tightest_room():
    sequences, positions, sizes = best_fit([6, 7, 3, 4, 2], [5, 10])
    assert sizes == [10, 10, 5]
    assert sequences == [1, 0, 0, 1, 2] and positions == [0, 0, 7, 6, 0]


def test_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "é"), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.length) for r in pack_documents(docs).collect()) == [(1, 3), (2, 1)]
    assert pack_documents(docs.limit(0)).collect() == []
