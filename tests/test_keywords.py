import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import brute
from tonal.functions.percent import percent_positive
from tonal.operators.keywords import explode_keywords, keyword_totals, running_totals
from tonal.plans import comment_jobs, keyword_jobs
from tonal.plans.common import raw_bodies
from tonal.sources.dictionaries import load_dictionaries
from tonal.sources.tables import read_table
from tonal.sources.topics import decode_raw_comments


def test_percent_rounding_matches_python_round(spark):
    rng = random.Random(7)
    pairs = [(p, t) for t in range(1, 120) for p in range(0, t + 1)]
    pairs += [(1, 32), (3, 4), (1, 4000), (3, 4000), (1, 8000), (123, 20000), (203, 20000)]
    pairs += [(rng.randint(0, t), t) for t in (rng.randint(2000, 10**9) for _ in range(3000))]
    df = spark.createDataFrame(pairs, "positive bigint, total bigint")
    got = {(r.positive, r.total): r.pct for r in df.select("positive", "total", percent_positive().alias("pct")).collect()}
    bad = [(p, t, got[(p, t)], brute.percent(p, t)) for p, t in pairs if got[(p, t)] != brute.percent(p, t)]
    assert not bad, bad[:10]
    assert got[(1, 32)] == 3.12 and got[(3, 4)] == 75.0


def test_counting_example(spark):
    rows = [
        (1, "phone battery phone", "phone, battery, phone", 0.9),
        (2, "", "", None),
        (3, "phone", "phone", 0.5),
        (4, "bad phone battery", "Phone, battery", 0.2),
        (5, "x", " , ,x, ", 0.7),
    ]
    df = spark.createDataFrame(rows, "seq int, cleaned string, nouns string, probability double")
    mentions = explode_keywords(df, keep=["seq", "probability"])
    totals = {r.keyword: (r.positive, r.total) for r in keyword_totals(mentions, F.col("probability") >= 0.5).collect()}
    assert totals == {"phone": (3, 4), "battery": (1, 2), "": (3, 3), "x": (1, 1)}
    ts = F.timestamp_seconds(F.col("seq"))
    running = running_totals(mentions.withColumn("timestamp", ts), F.col("probability") >= 0.5, ["timestamp", "pos"])
    phone = [(r.positive, r.total) for r in running.where("keyword = 'phone'").orderBy("timestamp", "pos").collect()]
    assert phone == [(1, 1), (2, 2), (3, 3), (3, 4)]


def test_running_totals_hot_key_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        key = "phone" if rng.random() < 0.4 else f"k{rng.randint(0, 30)}"
        t = datetime.fromtimestamp(1_700_000_000 + rng.randint(0, 20_000), tz=timezone.utc)
        rows.append((t, rng.randint(0, 3), i, 0, key, rng.random() < 0.6))
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset bigint, pos int, keyword string, pos_flag boolean")
    order = ["timestamp", "partition", "offset", "pos"]
    got = {
        (r.partition, r.offset): (r.positive, r.total)
        for r in running_totals(df, F.col("pos_flag"), order).collect()
    }
    counts = defaultdict(lambda: [0, 0])
    want = {}
    for t, p, o, pos, k, flag in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        c = counts[k]
        c[0] += int(flag)
        c[1] += 1
        want[(p, o)] = (c[0], c[1])
    assert got == want


def test_running_totals_laws(spark, sf001):
    running = keyword_jobs.running_keyword_totals(spark, sf001)
    last = running.groupBy("keyword").agg(F.max("total").alias("total"), F.count(F.lit(1)).alias("n"))
    assert last.where("total <> n").count() == 0
    totals = {r.keyword: (r.positive, r.total) for r in keyword_jobs.keyword_totals(spark, sf001).collect()}
    finals = running.groupBy("keyword").agg(F.max_by(F.struct("positive", "total"), "total").alias("s")).collect()
    assert {r.keyword: (r.s.positive, r.s.total) for r in finals} == totals


def test_merged_variants_match_brute_force(spark, sf001):
    totals = keyword_jobs.keyword_totals(spark, sf001).collect()
    want = defaultdict(lambda: [0, 0])
    for r in totals:
        k = brute.canonical(r.keyword)
        want[k][0] += r.positive
        want[k][1] += r.total
    got = {r.keyword: (r.positive, r.total, r.percent_positive) for r in keyword_jobs.merged_variant_totals(spark, sf001).collect()}
    assert got == {k: (p, t, brute.percent(p, t)) for k, (p, t) in want.items()}
    assert sum(t for _, t, _ in got.values()) == sum(r.total for r in totals)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyword_share_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    d = load_dictionaries(spark, base)
    raw = decode_raw_comments(read_table(spark, base, "raw_messages")).select("body").collect()
    pos, tot = Counter(), Counter()
    for r in raw:
        if r.body is None or r.body in ("[deleted]", "[removed]"):
            continue
        c = brute.clean(r.body, d)
        if not c:
            continue
        positive = brute.sentiment(c, d) >= 0.5
        for w in c.split(" "):
            if len(w) > 2:
                tot[w] += 1
                pos[w] += int(positive)
    got = {r.keyword: (r.positive, r.negative, r.total, r.percent_positive) for r in comment_jobs.keyword_share_positive(spark, base).collect()}
    want = {k: (pos[k], tot[k] - pos[k], tot[k], brute.percent(pos[k], tot[k])) for k in tot}
    assert got == want


def test_enrich_matches_brute_force(spark, sf001):
    d = load_dictionaries(spark, sf001)
    got = comment_jobs.enrich_raw_topic(spark, sf001).collect()
    bodies = {(r.partition, r.offset): r.body for r in raw_bodies(spark, sf001).collect()}
    assert len(got) == sum(1 for b in bodies.values() if b not in ("[deleted]", "[removed]"))
    for r in got:
        c = brute.clean(bodies[(r.partition, r.offset)], d)
        assert r.cleaned == c
        assert r.nouns == ", ".join(brute.nouns(c, d))
        assert r.sentiment == pytest.approx(brute.sentiment(c, d), abs=1e-12)


def test_running_totals_split_a_hot_keyword(spark):
    """One keyword over many seconds and one burst within a second: neither fills one range."""
    rows = [("spread", n, n) for n in range(4000)] + [("burst", 7, n) for n in range(4000)] + [("rare", 5, 1)]
    mentions = spark.createDataFrame(rows, "keyword string, timestamp long, offset long").repartition(5)
    running = running_totals(mentions, F.col("offset") % 3 == 0, ["timestamp", "offset"])
    found = {(r.keyword, r.offset): (r.positive, r.total) for r in running.collect()}
    assert found == {(k, n): (1 + n // 3, n + 1) if k != "rare" else (0, 1) for k, _, n in rows}
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = mentions.repartitionByRange(ranges, "keyword", "timestamp", "offset").groupBy(F.spark_partition_id().alias("range"), "keyword").count()
    assert max(r["count"] for r in dealt.collect()) < 3000
