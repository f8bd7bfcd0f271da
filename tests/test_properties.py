"""Generated inputs: Spark text steps equal the plain-Python rules; results ignore partitioning."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

import brute
from tonal.functions import text as tx
from tonal.operators.enrich import add_nouns, add_sentiment, clean_text
from tonal.operators.keywords import explode_keywords, keyword_totals
from tonal.sources.dictionaries import Dictionaries

DICTS = Dictionaries(
    stopwords=("the", "a", "is", "not", "this"),
    negations=("not", "never"),
    replacements={"don't": "do not", "u": "you", "gonna": "going to"},
    emoji={"😀": "grinning face", "❤️": "red heart", "❤": "red heart"},
    polarity={"good": 0.7, "bad": -0.7, "fine": 0.35},
    modifiers={"very": 1.3},
    noun_words=("phone",),
    tagged_words=("phone", "good", "very"),
)

# Pieces that exercise every rule, mixed with arbitrary characters.
PIECES = st.sampled_from(
    [
        "good", "bad", "not", "very", "phone", "the", "Don't", "u", "gonna", "😀", "❤️", "❤", ":thumbs_up:",
        ":Smile:", "http://x.y/z", "www.q", "<b>", "</i>", "<", ">", "&amp;", "&lt;", "&#39;", "&nbsp;",
        " ", "  ", "\t", "\n", "\r", " ", "　", "​", "!", "?", "#", "/", ".", ",", "'", "_",
        "-", "İ", "ΟΔΟΣ", "Ａｐｐ", "café", "ﬁ", "r/news", "this!", "x" * 30,
    ]
)
TEXTS = st.lists(st.one_of(PIECES, st.text(max_size=3)), max_size=12).map("".join)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_cleaning_equals_rules(spark, texts):
    steps = tx.TextSteps(spark, DICTS)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, body string")
    out = add_nouns(add_sentiment(clean_text(df, steps, "body", "cleaned"), steps), steps).orderBy("i").collect()
    for r, t in zip(out, texts):
        want = brute.clean(t, DICTS)
        assert r.cleaned == want, (t, r.cleaned, want)
        assert abs(r.sentiment - brute.sentiment(want, DICTS)) < 1e-12
        assert r.nouns == brute.nouns(want, DICTS)


@SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_canonical_is_idempotent_and_matches(spark, words):
    tx.TextSteps(spark, Dictionaries())
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, k string")
    once = tx.apply_step(df, "k", tx.canonical_keyword, "c")
    twice = tx.apply_step(once, "c", tx.canonical_keyword, "cc").orderBy("i").collect()
    for r, w in zip(twice, words):
        assert r.c == brute.canonical(w) and r.cc == r.c


@SETTINGS
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from(["phone", " Phone", "", " ", "x", "café", "cafe "]), max_size=5), st.floats(0, 1)),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 7),
)
def test_totals_ignore_partitioning(spark, rows, parts):
    data = [(i, "c", ",".join(n), p) for i, (n, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "offset int, cleaned string, nouns string, p double")
    a = keyword_totals(explode_keywords(df, keep=["p"]), F.col("p") >= 0.5).collect()
    b = keyword_totals(explode_keywords(df.repartition(parts), keep=["p"]), F.col("p") >= 0.5).collect()
    assert sorted(a) == sorted(b)
    assert all(0 < r.total and r.positive <= r.total for r in a)
    pieces = [piece for n, _ in rows for piece in ",".join(n).split(",") if piece != ""]
    assert sum(r.total for r in a) == len(pieces)
