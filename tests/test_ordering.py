import random

from pyspark.sql import functions as F

from tonal.operators.ordering import global_sequence


def test_global_sequence_splits_a_hot_timestamp(spark):
    # A third of the rows share one timestamp; the rest are spread, with repeated values too.
    rng = random.Random(11)
    n = 3000
    rows = []
    for line_no in rng.sample(range(1, 10 * n), n):
        t = 1_500_000_000 if rng.random() < 1 / 3 else 1_500_000_000 + rng.randint(-500, 500)
        rows.append((line_no, t))
    df = spark.createDataFrame(rows, "line_no bigint, created_utc bigint")

    ordered = global_sequence(df, ["created_utc", "line_no"], name="seq", partitions=8)
    got = ordered.withColumn("pid", F.spark_partition_id()).collect()

    expected = {line_no: i + 1 for i, (line_no, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert len(got) == n
    assert {r.line_no: r.seq for r in got} == expected

    hot = [r.pid for r in got if r.created_utc == 1_500_000_000]
    per_partition = {}
    for r in got:
        per_partition[r.pid] = per_partition.get(r.pid, 0) + 1
    assert len(set(hot)) > 1, "the hot timestamp landed in one task"
    assert max(per_partition.values()) < len(hot)
