import pytest
from pyspark.sql import functions as F

import brute
from tonal.functions import text as tx
from tonal.operators.enrich import add_joined_nouns, add_long_words, add_nouns, add_sentiment, clean_text
from tonal.plans.common import raw_bodies, text_steps
from tonal.sources.dictionaries import Dictionaries, load_dictionaries

DICTS = Dictionaries(
    stopwords=("this", "is", "the", "and", "of", "a", "not", "don't"),
    negations=("not", "no", "don't"),
    replacements={"don't": "do not", "can't": "cannot", "gonna": "going to", "y'all": "you all"},
    emoji={"😀": "grinning face", "❤️": "red heart", "❤": "red heart"},
    polarity={"good": 0.7, "bad": -0.7, "hate": -0.8, "great": 0.8, "fine": 0.35},
    modifiers={"very": 1.3, "so": 1.1},
    noun_words=("phone", "battery"),
    tagged_words=("phone", "battery", "good", "bad", "very"),
)

CLEAN_CASES = [
    ("This is NOT good.", "not good"),
    ("See https://a.test/x?y=1 today", "see today"),
    ("awwww cute", "cute"),
    ("good<br>day", "goodday"),
    ("1 &lt; 2 and 3 &gt; 2", "1 2"),
    ('<a href="http://x.test">link</a> text', "href text"),
    ("wow :thumbs_up: :)", "wow thumbs up"),
    ("red:green:blue", "redgreenblue"),
    ("this! is r/news #1?", "this! r/news #1?"),
    ("well-known co_op", "well known co op"),
    ("good&nbsp;day", "good day"),
    ("“good”", "“good”"),
    ("The, and of.", ""),
    ("Don't hate", "do not hate"),
    ("I ❤️ it 😀", "i red heart it grinning face"),
    ("", ""),
    ("tab\there　wide gap\u001cend", "tab here wide gap end"),
    ("don’t stop", "don’t stop"),
    ("xdon't y'all", "xdon t you all"),
]


@pytest.fixture(scope="module")
def steps(spark):
    return tx.TextSteps(spark, DICTS)


def _run(spark, steps, rows, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, body string")
    return [r.out for r in fn(df).orderBy("i").collect()]


def test_clean_cases(spark, steps):
    got = _run(spark, steps, [c for c, _ in CLEAN_CASES], lambda df: clean_text(df, steps, "body", "out"))
    assert got == [e for _, e in CLEAN_CASES]
    assert got == [brute.clean(c, DICTS) for c, _ in CLEAN_CASES]


def test_single_steps(spark, steps):
    rows = ["a<b>c<3\nd>", "x http://a.b y www.c.d z HTTP://e", ":Smile: :a_b: :x:y: ::", "a.b,c!d?e/f#g…"]
    cases = [
        (tx.strip_tags, brute.strip_tags),
        (tx.strip_urls, brute.strip_urls),
        (tx.expand_shortcodes, brute.expand_shortcodes),
        (tx.strip_punctuation, brute.strip_punctuation),
        (tx.normalize_whitespace, brute.normalize_whitespace),
    ]
    for step, ref in cases:
        got = _run(spark, steps, rows, lambda df: tx.apply_step(df, "body", step, "out"))
        assert got == [ref(r) for r in rows], step.__name__


def test_null_body_gives_null(spark, steps):
    df = spark.createDataFrame([(0, None)], "i int, body string")
    assert clean_text(df, steps, "body", "out").first().out is None


def test_contractions_longest_and_not_rescanned(spark):
    d = Dictionaries(replacements={"a'b": "x", "a'b'c": "a'b", "ab": "zz"})
    s = tx.TextSteps(spark, d)
    rows = ["a'b'c a'b ab", "ab_ a'b's", "(ab)"]
    got = _run(spark, s, rows, lambda df: tx.apply_step(df, "body", s.expand_contractions, "out"))
    assert got == [brute.replace_words(r, d.replacements) for r in rows]
    assert got[0] == "a'b x zz"


def test_sentiment_rules(spark, steps):
    rows = ["good", "not good", "very good", "not very good", "good bad", "", "so so", "great great fine"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, cleaned string")
    got = [r.sentiment for r in add_sentiment(df, steps).orderBy("i").collect()]
    assert got == pytest.approx([brute.sentiment(r, DICTS) for r in rows], abs=1e-12)
    assert got[4] == 0.5 and got[5] == 0.5


def test_nouns_and_long_words(spark, steps):
    rows = ["phone battery phone", "this! r/news #1?", "good very zebra 42 --", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, cleaned string")
    out = add_long_words(add_joined_nouns(add_nouns(df, steps, out="arr"), steps), "cleaned", "words")
    got = out.orderBy("i").collect()
    assert [r.arr for r in got] == [brute.nouns(r, DICTS) for r in rows]
    assert [r.nouns for r in got] == [", ".join(brute.nouns(r, DICTS)) for r in rows]
    assert got[1].arr == ["this", "r/news", "1"]
    assert got[3].nouns == "" and got[3].words == []
    assert [r.words for r in got] == [[t for t in r.split(" ") if len(t) > 2] for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_matches_brute_force_on_all_bodies(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    steps = text_steps(spark, base)
    d = load_dictionaries(spark, base)
    df = clean_text(raw_bodies(spark, base), steps, "body", "cleaned")
    df = add_sentiment(df, steps)
    df = add_nouns(df, steps)
    bad = []
    for r in df.collect():
        want = brute.clean(r.body, d)
        if r.cleaned != want:
            bad.append(("clean", r.body, r.cleaned, want))
            continue
        if abs(r.sentiment - brute.sentiment(want, d)) > 1e-12:
            bad.append(("sentiment", want, r.sentiment))
        if r.nouns != brute.nouns(want, d):
            bad.append(("nouns", want, r.nouns))
    assert not bad, bad[:5]


def test_clean_laws(spark, sf001):
    df = clean_text(raw_bodies(spark, sf001), text_steps(spark, sf001), "body", "c")
    violations = df.where(
        F.col("c").rlike("[\"$%&'()*+,\\-.:;<=>@\\[\\\\\\]^_`{|}~]")
        | F.col("c").rlike("[A-Z]")
        | F.col("c").rlike("^ | $|  ")
    )
    assert violations.count() == 0


def test_canonical_keyword(spark):
    rows = ["Café!", "#Phone", "new york", "co_op", "straße", "ﬁne", "日本", "   ", "naïve"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, k string")
    tx.TextSteps(spark, Dictionaries())
    got = [r.c for r in tx.apply_step(df, "k", tx.canonical_keyword, "c").orderBy("i").collect()]
    assert got == ["cafe", "phone", "newyork", "co_op", "strae", "fine", "", "", "naive"]
    assert got == [brute.canonical(r) for r in rows]
    again = tx.apply_step(tx.apply_step(df, "k", tx.canonical_keyword, "c"), "c", tx.canonical_keyword, "cc")
    assert all(r.c == r.cc for r in again.collect())
