"""Reports on keywords against counts by hand and by brute force. All rows here are made up for the test."""

import math
import random
from datetime import date

import pytest

from tonal.operators.opinions import mentioned_together, sentiment_shifts
from tonal.operators.serving import mentions_in_window
from tonal.plans import comment_jobs, report_jobs, serving_jobs
from tonal.plans.keyword_jobs import counted_mentions
from tonal.plans.common import processed_log, raw_comments
from tonal.plans.serving_jobs import with_canonical

REQUESTS = "request_id bigint, keyword string, minutes int, as_of double"


def test_pairs_and_their_lift(spark):
    rows = [(["a", "b", "c"], True), (["a", "b"], False), (["a"], True), ([], True), (["b", "é"], True)]
    found = mentioned_together(spark.createDataFrame(rows, "keywords array<string>, is_positive boolean"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "b", 2, 1, 50.0, 2 * 4 / 9), ("a", "c", 1, 1, 100.0, 4 / 3), ("b", "c", 1, 1, 100.0, 4 / 3), ("b", "é", 1, 1, 100.0, 4 / 3),
    }


def test_shifts_with_first_days_equal_and_unanimous_shares(spark):
    day = [date(2026, 3, n) for n in range(1, 5)]
    rows = [(["x"], day[0], True), (["x"], day[0], False), (["x"], day[1], True), (["x"], day[1], False), (["x"], day[3], True)]
    rows += [(["y"], day[0], True), (["y"], day[2], True), (["z"], day[0], False), (["z"], day[2], False)]
    found = sentiment_shifts(spark.createDataFrame(rows, "keywords array<string>, day date, is_positive boolean")).collect()
    z = {(r.keyword, r.day.day): (r.positive, r.total, r.earlier_positive, r.earlier_total, r.z_score) for r in found}
    assert z.pop(("x", 4)) == (1, 1, 2, 4, pytest.approx(0.5 / math.sqrt(0.6 * 0.4 * 1.25)))
    assert z == {
        ("x", 1): (1, 2, 0, 0, None), ("x", 2): (1, 2, 1, 2, 0.0), ("y", 1): (1, 1, 0, 0, None), ("y", 3): (1, 1, 1, 1, None),
        ("z", 1): (0, 1, 0, 0, None), ("z", 3): (0, 1, 0, 1, None),
    }


def counts_by_hand(requests, mentions):
    found = {}
    for r in requests:
        minutes = 60 if r.minutes is None else r.minutes
        if r.keyword and 1 <= minutes <= 1440:
            upto = round(r.as_of * 1_000_000)
            inside = [m for m in mentions.get(r.canonical, []) if upto - minutes * 60_000_000 <= m[0] <= upto]
            found[r.request_id] = (r.keyword, sum(m[1] for m in inside), sum(m[2] for m in inside))
    return found


def test_windows_equal_a_count_of_every_mention(spark):
    rng = random.Random(9)
    moments = [(rng.choice(["hot", "hot", "hot", "x", ""]), rng.randrange(0, 7_200, 30) * 1_000_000 + rng.choice([0, 0, 1]), rng.randrange(3)) for _ in range(5000)]
    asked = [(n, rng.choice(["hot", "Hot!", "x", "?", "none", None, ""]), rng.choice([None, 1, 5, 60, 0, 1441]), float(rng.randrange(0, 7_500, 30))) for n in range(3000)]
    requests = with_canonical(spark.createDataFrame(asked, REQUESTS))
    mentions = spark.createDataFrame([(c, t, p, 3) for c, t, p in moments], "canonical string, micros bigint, positive bigint, total bigint")
    by_key = {}
    for c, t, p in moments:
        by_key.setdefault(c, []).append((t, p, 3))
    found = {r.request_id: (r.keyword, r.positive, r.num_samples_total) for r in mentions_in_window(requests, mentions).collect()}
    assert found == counts_by_hand(requests.collect(), by_key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windows_over_the_tables(spark, data_root, folder):
    base, by_key = f"{data_root}/{folder}", {}
    mentions = with_canonical(counted_mentions(processed_log(spark, base), keep=["timestamp"]))
    for r in mentions.selectExpr("canonical", "unix_micros(timestamp) AS t", "int(is_positive) AS p").collect():
        by_key.setdefault(r.canonical, []).append((r.t, r.p, 1))
    found = serving_jobs.keyword_sentiment_in_window(spark, base).collect()
    assert all(r.positive + r.negative == r.num_samples_total and (r.percent_positive is None) == (r.num_samples_total == 0) for r in found)
    expected = counts_by_hand(serving_jobs.requests_with_canonical(spark, base).collect(), by_key)
    assert {r.request_id: (r.keyword, r.positive, r.num_samples_total) for r in found} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_examples_are_the_highest_scored_comments(spark, data_root, folder):
    base, last = f"{data_root}/{folder}", {}
    for r in raw_comments(spark, base).where("id IS NOT NULL").collect():
        if r.id not in last or (r.offset, r.partition) > (last[r.id].offset, last[r.id].partition):
            last[r.id] = r
    by_key = {}
    for r in comment_jobs.enrich_raw_topic(spark, base).where("id IS NOT NULL AND cleaned <> '' AND sentiment <> 0.5").collect():
        of = last[r.id]
        if (r.partition, r.offset) == (of.partition, of.offset):
            for keyword in {n.strip().lower() for n in r.nouns.split(",")} - {""}:
                by_key.setdefault((keyword, r.sentiment > 0.5), set()).add((of.score is None, -(of.score or 0), of.id))
    expected = set()
    for (keyword, positive), found in by_key.items():
        for rank, (_, _, i) in enumerate(sorted(found)[:2], 1):
            expected.add((keyword, positive, rank, i, last[i].score, last[i].subreddit, last[i].body))
    got = report_jobs.keyword_example_comments(spark, base, k=2).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
