"""Text measures against plain Python, and host verdicts on small invented hosts."""

import random
import re

from tonal.llm.host_rules import filter_by_quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + n for i, w in enumerate(windows) if windows.count(w) > 1 for n in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def made_up_texts():
    """Invented texts: few distinct words so that windows repeat, symbols, odd spaces and rare characters."""
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "a", "a b c d e f g h", "a " * 9, "x\x0by\x0cz\r\nx y", "𝒳 é # * $ % & | < >\n\n#\n#\n #"]
    for _ in range(60):
        words = rng.choices(["a", "bb", "c#", "é", "dd\n", "𝒳y", "<p>"], k=rng.choice([5, 19, 20, 60]))
        passage = [str(rng.random()) for _ in range(rng.choice([7, 8, 9, 15]))]
        texts.append(" ".join(passage + words + passage * rng.choice([0, 1, 2])))
    return texts


def test_measures_equal_plain_python(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "h", "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, words string")
    found = {r.doc_id: (*r[1:6], r.base_failed) for r in filter_by_quality(docs).collect()}
    assert found == {i: measures(t) for i, t in enumerate(texts)}


def test_bad_hosts_lose_their_passing_texts(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good if i % 10 == 0 else "spam", "bad") for i in range(200)]
    rows += [(1000 + i, good if i % 10 else "short", f"good{i % 7}") for i in range(210)]
    rows += [(2000, "one bad text", "small"), (2001, good, None), (2002, None, None), (2001, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = sorted(r.doc_id for r in filter_by_quality(docs).where("kept").collect())
    assert kept == [1000 + i for i in range(210) if i % 10] + [2001, 2001]
    assert filter_by_quality(docs.limit(0)).collect() == []
