"""Phrases of two or three words that belong together, by language.

A phrase can only be frequent if its words are. Texts form chunks of bounded size; each chunk lists its distinct
words once, and only those that are frequent in the whole corpus get an id. Sequences of ids are then
counted in counting quotient filters (``counting_filter``), one set for each chunk, which are merged by shard. A
frequent word or phrase is thus one entry per chunk, and no task holds all counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from tonal.operators.ordering import global_sequence

from .counting_filter import Layout, merge, read, write
from .stored import stored
from .textbytes import BASE, BYTE_CODES, TextSlice, find_words, mix, text_slices

#: Bytes of text that are counted together, and words counted in each shard.
CHUNK_BYTES, SHARD_WORDS = 4 << 20, 2_000_000
LENGTHS = 2, 3
UNKNOWN_LANGUAGE = "und"

IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
#: Bytes as words see them: A-Z in lower case, and marks between pieces as spaces.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[IS_BREAK] = 32

CHUNKS = "chunk long, tokens binary, words array<struct<lang: string, word: string, times: long>>"
GRAMS = "length int, a long, first long, second long, third long"


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings at spans of UTF-8 bytes."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks: their distinct words, and their words in order by place in that list, inverted at the start of a piece."""
    chunk = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in text_slices(batch["text"], CHUNK_BYTES):
            rows, data, found = batch.slice(part.first, len(part)), PLAIN[part.data], []
            for some in text_slices(rows["text"]):
                start = part.offsets[some.first]
                words = find_words(TextSlice(0, some.offsets, data[start : start + len(some.data)]), BYTE_CODES)
                row = some.first + np.repeat(np.arange(len(some)), np.diff(words.first))
                found.append((row, words.starts + start, words.ends + start, words.hashes))
            row, starts, ends, hashes = map(np.concatenate, zip(*found))
            langs = rows["lang"].dictionary_encode()
            lang = langs.indices.to_numpy()[row]
            keys = mix(hashes + (lang + 1).astype(np.uint64) * BASE)
            _, one, place, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            piece = np.searchsorted(np.flatnonzero(IS_BREAK[part.data]), starts)
            begins = (np.diff(piece, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
            distinct = pa.StructArray.from_arrays(
                [langs.dictionary.take(pa.array(lang[one])), _spans(data, starts[one], ends[one]), pa.array(times, pa.int64())],
                ["lang", "word", "times"],
            )
            tokens = np.where(begins, ~place, place).astype("<i4").tobytes()
            listed = pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct)
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([tokens], pa.binary()), listed], ["chunk", "tokens", "words"])
            chunk += 1


def _filters(tokens: np.ndarray, ids: np.ndarray, layouts: list[Layout]) -> Iterator[tuple[int, int, bytes]]:
    """Length, shard and filter for the sequences of a chunk; ``ids`` are those of its words, -1 if they have none."""
    begins = tokens < 0
    words = ids[np.where(begins, ~tokens, tokens)]
    for layout in layouts:
        count = max(len(words) - layout.length + 1, 0)
        whole = words[:count] >= 0
        for step in range(1, layout.length):
            whole &= (words[step : step + count] >= 0) & ~begins[step : step + count]
        at = np.flatnonzero(whole)
        shards, keys = layout.scatter([words[at + step] for step in range(layout.length)])
        order = np.lexsort((keys, shards))
        shards, keys = shards[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (shards[1:] != shards[:-1])
        first = np.flatnonzero(new)
        shards, keys, times = shards[first], keys[first], np.diff(first, append=len(new))
        cuts = np.flatnonzero(np.diff(shards, prepend=shards[:1] + np.uint64(1))).tolist() if len(shards) else []
        for a, b in zip(cuts, [*cuts[1:], len(keys)]):
            yield layout.length, int(shards[a]), write(keys[a:b], times[a:b], layout.key_bits)


def count_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes of languages ``(lang, n)``, frequent words ``(id, lang, word, f)`` and frequent sequences (``GRAMS``)."""
    rows = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text")
    )
    chunks = stored(rows.mapInArrow(_cut, CHUNKS), "phrase-chunks", **{"parquet.block.size": 4 * CHUNK_BYTES})
    listed = chunks.select("chunk", F.posexplode("words").alias("place", "w")).select("chunk", "place", "w.*")
    sizes = stored(listed.groupBy("lang").agg(F.sum("times").alias("n")), "phrase-languages")
    frequent = listed.groupBy("lang", "word").agg(F.sum("times").alias("f")).where(F.col("f") >= min_count)
    numbered = global_sequence(frequent, ["lang", "word"], "id").withColumn("id", F.col("id") - 1)
    words = stored(numbered.select("id", "lang", "word", "f"), "phrase-words")
    shards = (sizes.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS + 1
    layouts = [Layout.of(length, words.count(), shards) for length in LENGTHS]

    def count(chunk: pa.Table, known: pa.Table) -> pa.Table:
        found = []
        if len(chunk):
            tokens = np.frombuffer(chunk["tokens"][0].as_buffer(), "<i4")
            ids = np.full(int(np.where(tokens < 0, ~tokens, tokens).max(initial=-1)) + 1, -1)
            ids[known["place"].to_numpy()] = known["id"].to_numpy()
            found = list(_filters(tokens, ids, layouts))
        lengths, places, filters = zip(*found) if found else ([], [], [])
        return pa.table({"length": pa.array(lengths, pa.int32()), "shard": pa.array(places, pa.int64()), "filter": pa.array(filters, pa.binary())})

    def add(filters: pa.Table) -> pa.Table:
        layout = layouts[LENGTHS.index(filters["length"][0].as_py())]
        keys, times = merge(*zip(*(read(row.as_py()) for row in filters["filter"])))
        keys, times = keys[times >= min_count], times[times >= min_count]
        ids = layout.gather(np.full(len(keys), filters["shard"][0].as_py(), np.uint64), keys)
        places = [pa.array(values) for values in ids] + [pa.nulls(len(keys), pa.int64())] * (max(LENGTHS) - layout.length)
        return pa.table([pa.array(np.full(len(keys), layout.length, np.int32)), pa.array(times), *places], names=["length", "a", "first", "second", "third"])

    known = listed.join(words, ["lang", "word"]).select(F.col("chunk").alias("of"), "place", "id")
    texts = chunks.select("chunk", "tokens").groupBy("chunk")
    filters = texts.cogroup(known.groupBy("of")).applyInArrow(count, "length int, shard long, filter binary")
    return sizes, words, stored(filters.groupBy("length", "shard").applyInArrow(add, GRAMS), "phrase-counts")


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)), exactly; counts may have 15 digits."""
    a, left, right = (f"CAST({name} AS DECIMAL(15, 0))" for name in (a, left, right))
    return F.expr(f"({a} * {a} * CAST(1000000 AS DECIMAL(7, 0))) div ({left} * {right})")


def mine_phrases(docs: DataFrame, min_count: int = 10, covered_percent: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language of ``docs (lang, text)`` whose words attract each other most.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line ends, and those into words at spaces and
    tabs. Of two or three neighbouring words that occur ``min_count`` times or more, the score is
    ``1000000 a a / (l r)``, rounded down: ``a`` counts the phrase, ``l`` and ``r`` the two parts of the cut with the lowest
    score (of equal ones, the first). A phrase is left out if one with a word more occurs at least
    ``covered_percent`` as often. Result: ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts all words of the
    language; ties go by ``a``, then by phrase.

    A null language counts as ``und``; null, empty and very long texts, repeated rows and further columns are
    allowed.
    """
    sizes, words, grams = count_phrases(docs, min_count)
    pairs = grams.where("length = 2").select("first", "second", "a")
    triples = grams.where("length = 3").select("first", "second", "third", "a")

    def word(place: str) -> DataFrame:
        return words.select(F.col("id").alias(place), F.col("word").alias(f"{place}_word"), F.col("f").alias(f"{place}_f"))

    inner = triples.select("first", "second", "a").union(triples.select("second", "third", "a"))
    longer = inner.groupBy("first", "second").agg(F.max("a").alias("longer"))
    two = pairs.join(longer, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    two = two.join(word("first"), "first").join(word("second"), "second").join(words.select(F.col("id").alias("first"), "lang"), "first")
    two = two.select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.col("first_f").alias("l"), F.col("second_f").alias("r"))
    two = two.withColumn("score", _score("a", "l", "r"))

    three = triples.join(pairs.withColumnRenamed("a", "start_f"), ["first", "second"])
    three = three.join(pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("end_f")), ["second", "third"])
    for place in ("first", "second", "third"):
        three = three.join(word(place), place)
    three = three.join(words.select(F.col("id").alias("first"), "lang"), "first")
    early = F.struct(_score("a", "first_f", "end_f").alias("score"), F.col("first_f").alias("l"), F.col("end_f").alias("r"))
    late = F.struct(_score("a", "start_f", "third_f").alias("score"), F.col("start_f").alias("l"), F.col("third_f").alias("r"))
    three = three.select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a", early.alias("early"), late.alias("late"))
    three = three.withColumn("cut", F.when(F.col("early.score") <= F.col("late.score"), F.col("early")).otherwise(F.col("late")))
    three = three.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # A language may hold most phrases: the best of each part of them are found first.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    some = two.union(three).withColumn("part", part)
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= most)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
