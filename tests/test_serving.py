import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import brute
from tonal.operators.serving import compare, latest_per_canonical, lookup
from tonal.plans import serving_jobs
from tonal.plans.serving_jobs import decoded_snapshots, with_canonical
from tonal.sources.tables import read_table

MESSAGES = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _messages(spark, values, times=None, partition=0):
    rows = []
    for i, v in enumerate(values):
        t = datetime.fromtimestamp((times[i] if times else 1000 + i), tz=timezone.utc)
        rows.append((None, v.encode() if v is not None else None, "keyword_snapshots", partition, i, t))
    return spark.createDataFrame(rows, MESSAGES)


def test_tolerant_decoding(spark):
    # Made-up snapshot messages covering the tolerated and the skipped shapes.
    values = [
        '{"keyword": "phone", "positive": 3, "total": 4, "timestamp": 6400}',
        '{"keyword": "x"}',
        "not json",
        '{"keyword": "x", "total": "many"}',
        '{"keyword": null}',
        '{"keyword": "Café", "positive": 3.9, "total": " 12 ", "timestamp": "9000.5"}',
        '{"keyword": "y", "positive": true, "total": "-2", "timestamp": 1.5}',
        '{"keyword": 5}',
        "[1, 2]",
        '{"keyword": "z", "positive": "3.5"}',
        '{"keyword": "z", "timestamp": true}',
        "",
    ]
    rows = decoded_snapshots(_messages(spark, values)).orderBy("offset").collect()
    kept = [(r.keyword, r.canonical, r.positive, r.total, r.ts) for r in rows if r.kept]
    assert kept == [
        ("phone", "phone", 3, 4, 6400.0),
        ("x", "x", 0, 0, 1001.0),
        ("Café", "cafe", 3, 12, 9000.5),
        ("y", "y", 1, -2, 1.5),
        ("z", "z", 0, 0, 1.0),
    ]
    assert sum(1 for r in rows if not r.kept) == 7


def test_latest_arrival_wins_and_spellings_overwrite(spark):
    values = [
        '{"keyword": "phone", "positive": 3, "total": 4, "timestamp": 9000}',
        '{"keyword": "phone", "positive": 1, "total": 2, "timestamp": 8000}',
        '{"keyword": "café", "positive": 9, "total": 10, "timestamp": 9000}',
        '{"keyword": "cafe", "positive": 0, "total": 1, "timestamp": 9000}',
    ]
    snaps = decoded_snapshots(_messages(spark, values)).where("kept")
    got = {r.canonical: (r.positive, r.total, r.ts) for r in latest_per_canonical(snaps).collect()}
    assert got == {"phone": (1, 2, 8000.0), "cafe": (0, 1, 9000.0)}


def _requests(spark, rows):
    df = spark.createDataFrame(rows, "request_id bigint, session_id bigint, position int, keyword string, minutes int, as_of double")
    return with_canonical(df)


def test_lookup_freshness_and_validation(spark):
    snaps = decoded_snapshots(
        _messages(
            spark,
            [
                '{"keyword": "phone", "positive": 3, "total": 4, "timestamp": 6400}',
                '{"keyword": "old", "positive": 3, "total": 4, "timestamp": 6399}',
                '{"keyword": "x"}',
            ],
        )
    ).where("kept")
    reqs = _requests(
        spark,
        [
            (1, 1, 0, "Phone!", 60, 10000.0),
            (2, 1, 1, "old", 60, 10000.0),
            (3, 1, 2, "old", 120, 10000.0),
            (4, 1, 3, "x", None, 10000.0),
            (5, 2, 0, "", 60, 10000.0),
            (6, 2, 1, "phone", 0, 10000.0),
            (7, 2, 2, "phone", 1441, 10000.0),
            (8, 2, 3, "phone", 60, 500.0),
        ],
    )
    got = {r.request_id: (r.keyword, r.positive, r.negative, r.percent_positive, r.num_samples_total) for r in lookup(reqs, snaps).collect()}
    assert got == {
        1: ("Phone!", 3, 1, 75.0, 4),
        2: ("old", 0, 0, None, 0),
        3: ("old", 3, 1, 75.0, 4),
        4: ("x", 0, 0, None, 0),
        8: ("phone", 0, 0, None, 0),
    }
    shown = compare(lookup(reqs, snaps)).collect()
    assert [(r.session_id, r.position) for r in shown] == [(1, 0), (1, 1), (1, 2), (1, 3), (2, 3)]
    assert shown[3].percent_positive == 0.0


def _brute_lookup(snaps, reqs):
    by_key = {}
    for s in snaps:
        by_key.setdefault(brute.canonical(s["keyword"]), []).append(s)
    out = {}
    for r in reqs:
        minutes = 60 if r["minutes"] is None else r["minutes"]
        if r["keyword"] is None or len(r["keyword"]) == 0 or not 1 <= minutes <= 1440:
            continue
        cands = [s for s in by_key.get(brute.canonical(r["keyword"]), []) if s["t"] <= r["as_of"]]
        best = max(cands, key=lambda s: (s["timestamp"], s["partition"], s["offset"]), default=None)
        if best is not None and best["ts"] >= r["as_of"] - 60 * minutes and best["total"] > 0:
            p, t = best["positive"], best["total"]
            out[r["request_id"]] = (p, t - p, brute.percent(p, t), t)
        else:
            out[r["request_id"]] = (0, 0, None, 0)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("ranges", [8, 60])
def test_lookup_matches_brute_force(spark, data_root, folder, ranges):
    base, before = f"{data_root}/{folder}", spark.conf.get("spark.sql.shuffle.partitions")
    snaps = serving_jobs.kept_snapshots(spark, base)
    reqs = serving_jobs.requests_with_canonical(spark, base)
    try:
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        answers = lookup(reqs, snaps).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = {r.request_id: (r.positive, r.negative, r.percent_positive, r.num_samples_total) for r in answers}
    srows = [r.asDict() for r in snaps.withColumn("t", F.unix_micros("timestamp") / 1e6).collect()]
    want = _brute_lookup(srows, [r.asDict() for r in read_table(spark, base, "lookup_requests").collect()])
    assert got == want


def test_canonical_job_matches_brute(spark, sf001):
    got = {r.request_id: r.canonical for r in serving_jobs.canonical_keyword(spark, sf001).collect()}
    want = {
        r.request_id: brute.canonical(r.keyword)
        for r in read_table(spark, sf001, "lookup_requests").where("keyword IS NOT NULL").collect()
    }
    assert got == want


def test_snapshot_values_are_json_objects(spark, sf001):
    from tonal.plans.keyword_jobs import publish_keyword_snapshots

    out = publish_keyword_snapshots(spark, sf001).limit(50).collect()
    for r in out:
        v = json.loads(r.value)
        assert set(v) == {"keyword", "positive", "total", "percent_positive", "timestamp"}
        assert bytes(r.key).decode() == v["keyword"]
