import random
import tempfile

from tonal.operators.keyed import KeyedTable


def _latest(rows):
    best = {}
    for key, pos, value in rows:
        if key not in best or pos > best[key][0]:
            best[key] = (pos, value)
    return {k: v for k, v in best.items()}


def test_merges_match_latest_row_per_key(spark):
    # Batches overlap: a few hot keys recur in every batch, older rows of a key arrive after newer
    # ones, one batch is merged twice, and one key is NULL.
    rng = random.Random(5)
    batches = []
    pos = 0
    for b in range(7):
        rows = []
        for _ in range(300):
            pos += 1
            key = f"hot{rng.randint(0, 2)}" if rng.random() < 0.3 else f"k{rng.randint(0, 400)}"
            rows.append((key, pos if rng.random() < 0.8 else rng.randint(1, pos), f"v{b}-{pos}"))
        rows.append((None, 10_000 + b, f"null-{b}"))
        batches.append(rows)
    batches.append(batches[3])

    folder = tempfile.mkdtemp(prefix="tonal-keyed-")
    table = KeyedTable(spark, f"{folder}/t", key=["id"], order=["pos"], compact_every=3)
    seen = []
    for rows in batches:
        got = table.merge(spark.createDataFrame(rows, "id string, pos bigint, value string"))
        seen += rows
        result = {r.id: (r.pos, r.value) for r in got.collect()}
        assert got.count() == len(result)
        want = _latest(seen)
        # Equal positions may hold different values; either is a latest row.
        assert set(result) == set(want)
        for k, (p, v) in result.items():
            assert p == want[k][0]
            assert (k, p, v) in set(seen)
    assert table.versions() == list(range(1, len(batches) + 1))
    assert table.read().columns == ["id", "pos", "value"]


def test_unfinished_merge_is_ignored_and_replaced(spark):
    folder = tempfile.mkdtemp(prefix="tonal-keyed-")
    table = KeyedTable(spark, f"{folder}/t", key=["id"], order=["pos"])
    schema = "id string, pos bigint, value string"
    table.merge(spark.createDataFrame([("a", 1, "a1"), ("b", 2, "b2")], schema))
    # A merge that stopped before committing: its files exist, its _SUCCESS marker does not.
    spark.createDataFrame([("a", 9, "lost")], schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{folder}/t/delta=00000002")
    assert table.versions() == [1]
    assert {r.id: r.value for r in table.read().collect()} == {"a": "a1", "b": "b2"}

    got = table.merge(spark.createDataFrame([("b", 3, "b3")], schema))
    assert table.versions() == [1, 2]
    assert {r.id: r.value for r in got.collect()} == {"a": "a1", "b": "b3"}
