"""Piece ids of texts under a ``sentencepiece`` merge model, and texts back from ids.

A merge model joins neighbouring pieces, the best-scored first. Instead of replaying the joins, the encoder
fills a table with the last piece of every prefix of a text. There is exactly one: of the pieces that an
automaton finds to end there, the one that stays apart from the last piece of the prefix before it.
The ids are then read off the table from the end. Time is linear in the length of a text.

No piece holds a space mark after another character, so a text falls apart in front of its words. If no piece
holds anything after a letter but letters, it also falls apart behind them. Each process remembers the ids of
the parts, here called words, that it has seen.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2 as formats

from .textbytes import text_slices

SPACE = "▁"
#: A word with the space marks before it, or marks at the end of a text.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Where a long text can be cut without changing its pieces.
CUT = re.compile(f"[^{SPACE}](?={SPACE})")
#: Characters that are cut into words at a time.
WINDOW = 1 << 20
#: Words, and pairs of pieces, that a process remembers; beyond that it starts anew.
REMEMBERED = 500_000
#: Longer words are encoded each time.
REMEMBERED_LENGTH = 40


class Joins:
    """Which pieces stay apart when they are neighbours.

    While two neighbours grow from single characters, only two parts touch at a time. Each piece therefore
    keeps the parts that come to stand at its start and at its end, smallest first, with their scores.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.starts: dict[str, list[tuple[float, str]]] = {}
        self.ends: dict[str, list[tuple[float, str]]] = {}
        for piece in sorted(scores, key=len):
            self._grow(piece)

    def _grow(self, piece: str) -> None:
        """Join the characters of ``piece`` by score; pieces that end up in several parts are never used."""
        parts, first, last = list(piece), [(0.0, piece[0])], [(0.0, piece[-1])]
        while len(parts) > 1:
            found = [(-self.scores[a + b], n) for n, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return
            cost, n = min(found)
            parts[n : n + 2] = [parts[n] + parts[n + 1]]
            if n == 0:
                first.append((min(-cost, first[-1][0]), parts[0]))
            if n == len(parts) - 1:
                last.append((min(-cost, last[-1][0]), parts[-1]))
        self.starts[piece], self.ends[piece] = first, last

    def apart(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` are both whole pieces of the joined text."""
        ends, starts = self.ends[left], self.starts[right]
        a = b = 0
        while True:
            joined = self.scores.get(ends[a][1] + starts[b][1])
            more_left = ends[a + 1][0] if a + 1 < len(ends) else None
            more_right = starts[b + 1][0] if b + 1 < len(starts) else None
            # Of equal scores the leftmost pair is joined first.
            if joined is not None:
                joined = min(joined, ends[a][0], starts[b][0])
                if (more_left is None or joined > more_left) and (more_right is None or joined >= more_right):
                    return False
            if more_left is None and more_right is None:
                return True
            if more_right is None or (more_left is not None and more_left >= more_right):
                a += 1
            else:
                b += 1


class KnownPairs(dict):
    """For pairs of piece ids, whether the pieces stay apart; worked out when first asked for."""

    def __init__(self, joins: Joins, pieces: list[str]):
        self.joins, self.pieces = joins, pieces

    def __missing__(self, pair: int) -> bool:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[pair] = self.joins.apart(self.pieces[pair >> 24], self.pieces[pair & 0xFFFFFF])
        return found


class PieceEncoder(dict):
    """Ids by word; a word that is not remembered is encoded when it is asked for."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        model = formats.ModelProto.FromString(self.library.serialized_model_proto())
        kinds = formats.ModelProto.SentencePiece
        if model.trainer_spec.model_type != formats.TrainerSpec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("the model must join pieces and encode unknown characters as bytes")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) or SPACE in p.piece.lstrip(SPACE) for p in model.pieces):
            raise ValueError("the model has pieces of its user, unused pieces or pieces across words")
        self.end_id = self.library.eos_id()
        self.bytes = [self.library.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        self.sizes = [len(p.piece) for p in model.pieces]
        joins = Joins({p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL})
        letters = "".join(p for p in joins.scores if len(p) == 1 and p.isalpha())
        self.words = WORD
        if letters and not any(map(re.compile(f"[{letters}][^{letters}]").search, joins.scores)):
            self.words = re.compile(f"{SPACE}+[^{SPACE}{letters}]*[{letters}]*|[^{SPACE}{letters}]+[{letters}]*|[{letters}]+")
        self.apart = KnownPairs(joins, [p.piece for p in model.pieces])
        self.automaton = ahocorasick.Automaton()
        for n, p in enumerate(model.pieces):
            if p.piece in joins.ends:
                self.automaton.add_word(p.piece, (len(p.piece) - 1, n))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> tuple[int, ...]:
        # The last piece of each prefix, by the place of the prefix's end; none after an unknown character.
        last, apart = [-1] * (len(word) + 1), self.apart
        for end, (before, piece) in self.automaton.iter(word):
            if last[end] < 0:
                left = last[end - before - 1]
                if left < 0 or apart[left << 24 | piece]:
                    last[end] = piece
        ids, end, sizes = [], len(word) - 1, self.sizes
        while end >= 0:
            piece = last[end]
            if piece < 0:
                ids.extend(self.bytes[n] for n in reversed(word[end].encode()))
                end -= 1
            else:
                ids.append(piece)
                end -= sizes[piece]
        ids.reverse()
        found = tuple(ids)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) > REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> array:
        """The ids of a whole text with the end id."""
        text, ids, start = self.library.normalize(text), array("i"), 0
        while start < len(text):
            cut = CUT.search(text, start + WINDOW)
            end = cut.end() if cut else len(text)
            for word in self.words.findall(text, start, end):
                ids.extend(self[word])
            start = end
        ids.append(self.end_id)
        return ids


#: One encoder per file and process.
encoder = lru_cache(1)(PieceEncoder)


@lru_cache(1)
def library(path: str) -> SentencePieceProcessor:
    """The library's own model, all that decoding needs: an encoder takes many times its memory."""
    return SentencePieceProcessor(model_file=path)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    known = encoder(path)
    for batch in batches:
        for part in text_slices(batch["text"]):
            rows = [known.encode(part.data[a:b].tobytes().decode()) for a, b in zip(part.offsets, part.offsets[1:])]
            offsets = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
            ids = pa.array(np.concatenate([np.frombuffer(row, np.int32) for row in rows]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(part.first, len(part)), pa.ListArray.from_arrays(offsets, ids)], ["doc_id", "ids"])


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids``: the piece ids of every whole text of ``docs (doc_id, text)`` and an end id.

    ``path`` is a ``sentencepiece`` merge model that every executor can read. A null or empty text has only
    the end id; rows of one ``doc_id`` stay apart, and other columns are ignored. Texts of any length are
    encoded whole, in memory that grows with the longest text.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _encode(batches, path), f"doc_id {kind}, ids array<int>")


def _decode(rows: pd.Series, path: str) -> pd.Series:
    return rows.map(lambda row: library(path).decode(row.tolist()), na_action="ignore")


def decoded(ids: Column | str, path: str) -> Column:
    """The text of piece ids, as the library decodes them; null for null."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return _decode(rows, path)

    return decode(ids)
