"""Memory of steps over texts, which must not grow with the number of rows or words at hand."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tonal.llm import textbytes
from tonal.llm.jaccard_join import likely_pairs
from tonal.llm.stored import BATCH_BYTES, stored
from tonal.llm.suffix_dedup import _entries


def test_long_texts_reach_python_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([batch.nbytes])], ["rows", "bytes"])

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('some words ', 500) AS text")
    found = stored(texts.mapInArrow(sizes, "rows long, bytes long"), "batch-sizes").collect()
    assert sum(r.rows for r in found) == 3000
    assert max(r.bytes for r in found) < 1.1 * BATCH_BYTES


def test_words_have_the_same_hashes_in_parts(monkeypatch):
    text = next(textbytes.text_slices(pa.array(["a few short words " * 50, None, "b" * 100, " and the last one"])))
    whole = textbytes.find_words(text).hashes
    monkeypatch.setattr(textbytes, "HASHED_BYTES", 7)
    assert np.array_equal(textbytes.find_words(text).hashes, whole)


def test_hashing_words_takes_little_memory():
    text = next(textbytes.text_slices(pa.array(["words of a text " * 100_000])))
    words = textbytes.find_words(text)
    tracemalloc.start()
    textbytes.hash_spans(text.data, words.starts, words.ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * len(text.data)


def test_seeking_anchors_takes_little_memory():
    size = 2 << 20
    data = np.random.default_rng(5).integers(97, 123, size, dtype=np.uint8).tobytes()
    for texts in ([data], [data[at : at + 1000] for at in range(0, size, 1000)]):
        numbers = pa.array(range(len(texts)))
        batch = pa.RecordBatch.from_arrays([numbers, numbers, numbers, pa.array(texts)], ["row", "base", "copies", "bytes"])
        tracemalloc.start()
        assert sum(found.num_rows for found in _entries([batch], 64)) > len(texts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 20 * size


def test_small_tables_of_documents_are_joined_like_large_ones(spark):
    nodes = spark.createDataFrame([(n, 9, b"12345678") for n in range(3)], "node long, n_shingles long, sketch binary")
    pairs = likely_pairs(nodes, spark.createDataFrame([(0, 1)], "a long, b long"), 75)
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [(0, 1)]
