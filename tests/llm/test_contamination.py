"""Benchmark passages in made-up texts against a search by full edit distance."""

import random
import re

from tonal.llm.contamination import find_contamination, remove_contaminated


def fewest_edits(passage, text):
    """Edits from the passage to the nearest part of the text, by the full table."""
    above = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
        above = row
    return min(above)


def test_passages_found_as_by_edit_distance(spark):
    rng = random.Random(8)
    syllables = ["the", "in", "er ", "on ", "que", " s"]

    def noise(size):
        return "".join(rng.choices(syllables, k=size))

    items = [(i, noise(rng.choice([5, 20, 40, 90]))) for i in range(12)]
    docs = [(100, None), (101, ""), (102, items[3][1].upper()), (103, items[3][1][:-30])]
    for doc_id in range(50):
        text = rng.choice(items)[1]
        for _ in range(rng.choice([0, 0, 2, 4, 8, 14])):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
        docs.append((doc_id, noise(rng.randrange(40)) + text + noise(rng.randrange(40))))
    expected = set()
    for doc_id, text in docs:
        for item_id, passage in items:
            passage = passage.strip().lower()
            if len(passage) >= 40:
                edits = fewest_edits(passage, (text or "").lower())
            else:
                edits = 0 if re.search(rf"(?<!\w){re.escape(passage)}(?!\w)", (text or "").lower()) else 99
            if edits <= len(passage) * 8 // 100:
                expected.add((doc_id, item_id, edits))
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "5 AS item_id", "'k' AS _x")
    benchmark = spark.createDataFrame([*items, (99, None), items[0]], "item_id int, text string")
    best = {}
    for r in find_contamination(frame, benchmark).collect():
        assert 0 <= r.start < r.end <= len(dict(docs)[r.doc_id])
        best[r.doc_id, r.item_id] = min(best.get((r.doc_id, r.item_id), 99), r.edits)
    assert {(*key, edits) for key, edits in best.items()} == expected
    assert len(expected) > 20
    clean = remove_contaminated(frame, benchmark)
    assert clean.columns == frame.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted({d for d, _ in docs} - {d for d, _, _ in expected})


def test_short_passages_are_found_as_whole_words_without_edits(spark):
    # Questions and texts are made up for this test.
    items = [(1, "Who wrote Faust?"), (2, "is it"), (3, "谁写了它？"), (4, " "), (5, "été")]
    texts = ["Q: who wrote\nfaust? Goethe.", "Who wrote Fausts?", "this is item one", "Is it?", "问：谁写了它？答", "", "l'été", "étés", "is", " it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = sorted(tuple(r) for r in find_contamination(docs, benchmark).collect())
    assert found == [(0, 1, 3, 19, 0), (3, 2, 0, 5, 0), (4, 3, 6, 21, 0), (6, 5, 2, 7, 0)]
    assert [r.doc_id for r in remove_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [1, 2, 5, 7, 8, 9]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "text"), (1, "text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, benchmark).collect() == []
    assert remove_contaminated(docs, benchmark).count() == 2
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0
