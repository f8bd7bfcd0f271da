"""Quality rules on texts, judged again at the level of hosts.

Each text is measured and tested against a few rules. A host whose texts break a rule often is
unlikely to serve good texts at all, so its other texts go too. Hosts with few texts have noisy
failure rates; each rate is therefore shrunk towards that of all hosts, with a beta prior fitted to
the spread of rates between hosts. Everything is Spark SQL on columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tonal.functions.once import computed_once_sql as once

from .stored import stored

SPACE = r"\\x20\\x09-\\x0D"
#: Words in a window that must not occur twice in a text.
WINDOW = 8
#: A text fails with fewer words than this.
LEAST_WORDS = 20
#: A text fails when more than this share of its words lies in repeated windows, in hundredths.
REPEATED_PERCENT = 30
#: Rules that count for hosts, besides the two that reject a text at once.
HOST_RULES = {
    "few_words": f"n_words < {LEAST_WORDS}",
    "repeated_words": f"100 * n_repeat_words > {REPEATED_PERCENT} * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
#: A host is rejected when its shrunk failure rate for a rule exceeds this.
HOST_FAILURE_RATE = 0.5
#: Bounds of the prior's weight, in texts.
PRIOR_WEIGHT = (1.0, 10_000.0)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to ``docs``, computed from ``text``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words
    inside 8-word windows that occur twice or more in the text). Without text all are zero.
    """
    kept = [c for c in docs.columns if c != "text"]
    window_hash = ", ".join(f"hashes[i + {n}]" for n in range(WINDOW))
    steps = [
        {
            "words": f"regexp_extract_all(coalesce(text, ''), '[^{SPACE}]+', 0)",
            "n_symbols": "cast(length(text) - length(translate(text, '#*$%&|<>', '')) AS long)",
            "lines": f"filter(split(text, '\\n', -1), line -> line rlike '[^{SPACE}]')",
        },
        {
            "n_words": "cast(size(words) AS long)",
            "word_chars": "cast(length(array_join(words, '')) AS long)",
            "n_symbols": "coalesce(n_symbols, 0L)",
            "n_dup_lines": "cast(coalesce(size(lines) - size(array_distinct(lines)), 0) AS long)",
            "hashes": f"CASE WHEN size(words) > {WINDOW} THEN transform(words, word -> xxhash64(word)) END",
        },
        {"windows": f"transform(sequence(0, size(hashes) - {WINDOW}), i -> xxhash64({window_hash}))"},
        {
            "ranked": """CASE WHEN size(array_distinct(windows)) < size(windows)
                THEN sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i))) END"""
        },
        {
            "places": """sort_array(array_distinct(flatten(filter(
                zip_with(slice(ranked, 1, size(ranked) - 1), slice(ranked, 2, size(ranked) - 1),
                    (a, b) -> CASE WHEN a.h = b.h THEN array(a.i, b.i) END),
                pair -> pair IS NOT NULL))))"""
        },
        {
            "n_repeat_words": f"""coalesce({WINDOW}L + aggregate(
                zip_with(slice(places, 1, size(places) - 1), slice(places, 2, size(places) - 1),
                    (a, b) -> least(b - a, {WINDOW})), 0L, (total, step) -> total + step), 0L)"""
        },
    ]
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col("text").cast("string").alias("text"))
    have = ["_row", "text"]
    for step in steps:
        carried = [c for c in have if c not in step]
        rows = rows.selectExpr(*carried, *(f"{once(sql)} AS {name}" for name, sql in step.items()))
        have = [*carried, *step]
        drop = {"text"} if "words" in step else {"words", "lines"} if "hashes" in step else {"hashes"} if "windows" in step else set()
        rows, have = rows.drop(*drop), [c for c in have if c not in drop]
    return rows.select(*(F.col("_row")[c].alias(c) for c in kept if c not in measures), *measures)


def beta_weights(rates: DataFrame, rules: list[str]) -> dict[str, tuple[float, float]]:
    """Failures and passes that the prior adds for each rule, by the method of moments over hosts."""
    moments = []
    for rule in rules:
        rate = F.col(rule) / F.col("texts")
        moments += [F.avg(rate).alias(f"{rule}_mean"), F.var_samp(rate).alias(f"{rule}_spread")]
    row = rates.agg(F.avg(1 / F.col("texts")).alias("noise"), *moments).first()
    weights = {}
    for rule in rules:
        mean = row[f"{rule}_mean"] or 0.0
        binomial = mean * (1 - mean)
        between = (row[f"{rule}_spread"] or 0.0) - binomial * (row["noise"] or 0.0)
        weight = binomial / between - 1 if between > 0 else PRIOR_WEIGHT[1]
        weight = min(max(weight, PRIOR_WEIGHT[0]), PRIOR_WEIGHT[1])
        weights[rule] = (mean * weight, (1 - mean) * weight)
    return weights


def judge_hosts(measured: DataFrame) -> DataFrame:
    """``host, texts, worst_rate``: the highest shrunk failure rate of each host over all rules."""
    failures = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in HOST_RULES.items()]
    hosts = stored(measured.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("texts"), *failures), "host-failures")
    weights = beta_weights(hosts, list(HOST_RULES))

    def shrunk(rule: str) -> Column:
        failed, passed = weights[rule]
        return (F.col(rule) + failed) / (F.col("texts") + failed + passed)

    return hosts.select("host", "texts", F.greatest(*(shrunk(rule) for rule in HOST_RULES)).alias("worst_rate"))


def filter_by_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """Judge every row of ``docs`` by its own text and by its host.

    Returns ``doc_id``, the counts of ``measure_texts``, ``base_failed`` (the text has under 20 words,
    or over 30% of them in repeated windows), ``kept`` and ``host_rate``. A row is kept if it did not
    fail itself and its host's shrunk failure rate is at most one half for every rule. Rows without a
    host are judged by their text alone. A null or blank text fails. Repeated rows stay and count.
    """
    texts = docs.select("doc_id", F.col("text").alias("text"), F.col(host).cast("string").alias("host"))
    measured = stored(measure_texts(texts), "text-measures")
    measured = measured.withColumn("base_failed", F.expr(f"({HOST_RULES['few_words']}) OR ({HOST_RULES['repeated_words']})"))
    rates = judge_hosts(measured).select("host", F.col("worst_rate").alias("host_rate"))
    known = measured.where("host IS NOT NULL").join(rates, "host")
    unknown = measured.where("host IS NULL").withColumn("host_rate", F.lit(None).cast("double"))
    judged = known.unionByName(unknown)
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= HOST_FAILURE_RATE)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, "base_failed", kept.alias("kept"), "host_rate")
