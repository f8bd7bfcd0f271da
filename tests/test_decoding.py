"""JSON decoding checked against plain Python readings of the same rules, at every scale."""

import json
import re
from datetime import timezone

import pytest
from tonal.sources.tables import read_table
from tonal.plans.serving_jobs import decoded_snapshots

INT_TEXT = re.compile(r"\s*[+-]?[0-9]+\s*")
NUM_TEXT = re.compile(r"\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*")


def _object(text):
    try:
        o = json.loads(text)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def py_archive_line(line):
    o = _object(line)
    if o is None:
        return None

    def s(k):
        v = o.get(k)
        return v if isinstance(v, str) else None

    cu = o.get("created_utc")
    created = cu if _is_int(cu) else int(cu) if isinstance(cu, str) and re.fullmatch("[0-9]+", cu) else None
    sc = o.get("score")
    cv = o.get("controversiality")
    flag = cv if isinstance(cv, bool) else True if _is_int(cv) and cv == 1 else False if _is_int(cv) and cv == 0 else None
    return (s("id"), s("author"), created, s("body"), sc if _is_int(sc) else None, s("subreddit"), flag)


def py_snapshot(value, message_seconds):
    o = _object(value)
    if o is None:
        return None
    if "keyword" in o and not isinstance(o["keyword"], str):
        return None
    keyword = o.get("keyword", "")

    def count(name):
        if name not in o:
            return 0
        x = o[name]
        if isinstance(x, bool):
            return int(x)
        if isinstance(x, int):
            return x
        if isinstance(x, float):
            return int(x)
        if isinstance(x, str) and INT_TEXT.fullmatch(x):
            return int(x)
        return None

    positive, total = count("positive"), count("total")
    if "timestamp" not in o:
        ts = message_seconds
    else:
        x = o["timestamp"]
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            ts = float(x)
        elif isinstance(x, str) and NUM_TEXT.fullmatch(x):
            ts = float(x)
        else:
            ts = None
    if positive is None or total is None or ts is None:
        return None
    return (keyword, positive, total, ts)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_snapshot_messages(spark, data_root, folder):
    messages = read_table(spark, f"{data_root}/{folder}", "snapshot_messages")
    got = {
        (r.partition, r.offset): (r.keyword, r.positive, r.total, r.ts)
        for r in decoded_snapshots(messages).where("kept").collect()
    }
    want = {}
    for r in messages.collect():
        seconds = r.timestamp.replace(tzinfo=timezone.utc).timestamp()
        parsed = py_snapshot(bytes(r.value).decode(), seconds)
        if parsed is not None:
            want[(r.partition, r.offset)] = parsed
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k][:3] != want[k][:3] or abs(got[k][3] - want[k][3]) > 1e-6]
    assert not bad, bad[:5]
