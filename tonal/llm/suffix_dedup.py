"""Removal of long byte strings that repeat anywhere in a corpus, over a growing family of suffix arrays.

A suffix array lists positions of a text in the order of what follows them, so equal strings stand
side by side. Here it is sparse: it holds only the anchors of each 200-byte window (see ``anchors``),
sorted by a fingerprint of the bytes that follow. A repeated window repeats its anchor too, so no
repeat is missed. Each entry also has a fingerprint of all windows that share its anchor.

``SuffixIndex`` keeps a logarithmic family of such arrays. A new batch gets its own array, which is
merge-scanned against all levels for repeated anchors. Levels of equal size merge before the next batch
comes, so an entry is rewritten only once per doubling of the corpus.

Entries whose windows repeat as a whole are removed at once. Where only a part repeats, at the edges
of a copied passage, the same comparison runs again on those few windows with longer anchors, down
to single windows. Every step groups by fingerprints with partial aggregation, so a passage that a
third of all documents hold is never gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .anchors import RollingHash, find_anchors
from .stored import discard, stored
from .textbytes import TextSlice, text_slices

#: Length in bytes of the repeated strings to remove.
WINDOW = 200
#: Anchor lengths, from the first comparison to single windows.
GRAMS = (64, 160, WINDOW)
#: Batches in which a whole table enters the index.
BATCHES = 4
#: Bytes whose anchors are sought together; each takes dozens of bytes of memory meanwhile.
PART_BYTES = 1 << 18

ENTRY = "key long, windows long, copies long, row long, base long, start long, count long"


def _parts(column: pa.Array) -> Iterator[tuple[TextSlice, int]]:
    """Short texts together and long ones in parts, with the place in the text where a part begins.

    Parts overlap, so each window of a text is in exactly one of them.
    """
    for text in text_slices(column, PART_BYTES):
        if len(text) > 1:
            yield text, 0
            continue
        for at in range(0, max(len(text.data) - WINDOW + 1, 0), PART_BYTES):
            data = text.data[at : at + PART_BYTES + WINDOW - 1]
            yield TextSlice(text.first, np.array([0, len(data)]), data), at


def _entries(batches: Iterator[pa.RecordBatch], gram: int) -> Iterator[pa.RecordBatch]:
    """Anchors of each row of ``row, base, copies, bytes``; positions count from ``base``."""
    for batch in batches:
        row, base, copies = (batch.column(i).to_numpy() for i in range(3))
        for text, at in _parts(batch.column(3)):
            if len(text.data) < WINDOW:
                continue
            rolling = RollingHash(text.data)
            hashes = rolling.every(gram)
            found = find_anchors(text, hashes, WINDOW, gram)
            whole = rolling(found.start, found.start + found.count + WINDOW - 1) + (found.position - found.start).astype(np.uint64)
            of = found.row + text.first
            columns = [hashes[found.position].view(np.int64), whole.view(np.int64), copies[of], row[of], base[of]]
            columns += [found.start - text.offsets[found.row] + base[of] + at, found.count]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "windows", "copies", "row", "base", "start", "count"])


def suffix_entries(pieces: DataFrame, gram: int) -> DataFrame:
    return pieces.mapInArrow(lambda batches: _entries(batches, gram), ENTRY)


class SuffixIndex:
    """A logarithmic family of sparse suffix arrays: ``levels`` holds (batches merged, table) pairs."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Add a batch's entries; return the anchors that it repeats itself or shares with earlier ones."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, later), (_, earlier) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, stored(_sorted(earlier.union(later)), "suffix-array")))
            discard(earlier)
            discard(later)
        level = stored(_sorted(batch), "suffix-array")
        repeated = level.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
        for _, earlier in self.levels:
            repeated = repeated.union(earlier.select("key").join(level.select("key").distinct(), "key", "left_semi"))
        self.levels.append((1, level))
        return stored(repeated.distinct(), "repeated-anchors")

    def entries(self) -> DataFrame:
        return reduce(DataFrame.union, (table for _, table in self.levels))


def _sorted(entries: DataFrame) -> DataFrame:
    return entries.repartition("key", "windows").sortWithinPartitions("key")


def compare(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split entries into byte spans that repeat and the windows left to compare more closely.

    Of windows to compare, equal ones are asked for once, with the number of their ``copies``.
    """
    alike = entries.groupBy("key", "windows").agg(F.sum("copies").alias("copies"), F.min(F.struct("row", "base", "start", "count")).alias("one"))
    alike = stored(alike, "alike-windows")
    again = alike.where("copies > 1").select("key", "windows")
    spans = entries.join(again, ["key", "windows"]).selectExpr("row", "start", f"start + count + {WINDOW - 1} AS end")
    mixed = alike.groupBy("key").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1 AND least = 1").select("key")
    return spans, alike.join(mixed, "key").select("copies", "one.*")


def repeated_spans(texts: DataFrame, batches: int = BATCHES) -> DataFrame:
    """All spans ``row, start, end`` of ``texts (row, bytes)`` covered by a window that starts twice or more."""
    whole = texts.select("row", F.lit(0).cast("long").alias("base"), F.lit(1).cast("long").alias("copies"), "text")
    entries = suffix_entries(whole, GRAMS[0]).withColumn("batch", F.pmod("row", F.lit(batches)))
    entries = stored(entries, "suffix-entries")
    index = SuffixIndex()
    repeated = [index.add(entries.where(F.col("batch") == n).drop("batch")) for n in range(batches)]
    discard(entries)
    repeated = reduce(DataFrame.union, repeated).distinct()
    held = stored(index.entries().join(repeated, "key").select(*_names(ENTRY)), "repeated-entries")
    for _, level in index.levels:
        discard(level)
    spans, open_windows = compare(held)
    found = [stored(spans, "repeated-spans")]
    discard(held)

    asked = open_windows.groupBy("row").agg(F.collect_list(F.struct("start", "count", "copies")).alias("asked"))
    cut = texts.join(asked, "row").select("row", F.col("text").cast("binary").alias("text"), F.explode("asked").alias("a"))
    pieces = cut.select("row", F.col("a.start").alias("base"), F.col("a.copies").alias("copies"), _bytes("text", "a.start", "a.count").alias("text"))
    pieces = stored(pieces, "open-windows")
    for gram in GRAMS[1:]:
        held = stored(suffix_entries(pieces, gram), "closer-entries")
        spans, open_windows = compare(held)
        found.append(stored(spans, "repeated-spans"))
        discard(held)
        inner = open_windows.withColumnRenamed("copies", "n")
        cut = pieces.drop("copies").join(inner, ["row", "base"])
        pieces = cut.select("row", F.col("start").alias("base"), F.col("n").alias("copies"), _bytes("text", "start - base", "count").alias("text"))
    return reduce(DataFrame.union, found)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _bytes(text: str, start: str, count: str) -> Column:
    return F.expr(f"substring({text}, cast({start} + 1 AS int), cast({count} + {WINDOW - 1} AS int))")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data = text.as_buffer() if text.is_valid else b""
            removed, runs, at, kept = 0, 0, 0, []
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if span[0] > at or not runs:
                    kept.append(data[at : span[0]])
                    runs += 1
                    at = span[0]
                if span[1] > at:
                    removed += span[1] - at
                    at = span[1]
            kept.append(data[at:])
            results.append((len(data), removed, runs, b"".join(kept)))
        counts = [pa.array([r[n] for r in results], pa.int64()) for n in range(3)]
        kept = pa.array([r[3] for r in results], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["other"], *counts, kept], ["other", *COUNTS, "kept"])


COUNTS = ["n_bytes", "n_removed", "n_spans"]


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Each row of ``docs (doc_id, text)`` without the bytes that repeat.

    ``text`` gives way to ``n_bytes, n_removed, n_spans, kept``; other columns stay, unless they have one
    of these names. Texts are read as UTF-8 bytes. A byte goes when a 200-byte string that covers it also
    starts anywhere else, in the same text or another; all copies go, the first included. ``kept`` holds
    the remaining bytes, which may begin or end inside a character. A null or short text loses nothing.
    Repeated rows are separate texts.
    """
    others = [c for c in docs.columns if c not in ("text", "kept", *COUNTS)]
    text = F.col("text").cast("string")
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("other"), text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    spans = repeated_spans(texts.select("row", "text").where(f"octet_length(text) >= {WINDOW}"), batches)
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans, "row", "left").select("other", F.col("text").cast("binary").alias("text"), "spans")
    schema = joined.select("other").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return joined.mapInArrow(_cut, schema.add("kept", "binary")).select("other.*", *COUNTS, "kept")
