"""The token vocabulary and the encoder that turns cleaned text into model input ids.

The vocabulary holds the markers ``[PAD]`` (id 0), ``[UNK]``, ``[CLS]`` and ``[SEP]``, every
character (other than the space) seen in cleaned text, and the ``N`` most frequent cleaned tokens.
Counting is a ``groupBy``; the top ``N`` is a bounded ``orderBy().limit()``; the result has at
most ``N`` plus the number of distinct characters plus four rows, so numbering it in one task and
broadcasting it to the encoder is bounded by its parameter, not by the data.

Encoding is greedy longest-match WordPiece over that vocabulary (a word is matched whole when
listed, else cut into the longest listed pieces, characters at worst), framed by ``[CLS]`` and
``[SEP]``, truncated and padded with ``[PAD]`` to 64 ids.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from ..sources.dictionaries import collect_bounded

SPECIALS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
MAX_LEN = 64
MAX_VOCAB_ROWS = 2_000_000


def build_vocab(cleaned: DataFrame, n: int = 30_000, column: str = "cleaned") -> DataFrame:
    """``piece, id`` with ``[PAD]`` = 0 and distinct ids 0 .. size - 1."""
    spark = cleaned.sparkSession
    text = cleaned.select(F.col(column).alias("t")).where(F.col("t").isNotNull())
    chars = (
        text.select(F.explode(F.array_distinct(F.regexp_extract_all("t", F.lit("(?s)."), 0))).alias("piece"))
        .where(F.col("piece") != " ")
        .distinct()
        .select("piece", F.lit(1).alias("grp"), F.lit(0).alias("cnt"))
    )
    tokens = (
        text.select(F.explode(F.split("t", " ", -1)).alias("piece"))
        .where(F.col("piece") != "")
        .groupBy("piece")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("piece").asc())
        .limit(n)
        .select("piece", F.lit(2).alias("grp"), "cnt")
    )
    specials = spark.createDataFrame([(s, 0, -i) for i, s in enumerate(SPECIALS)], "piece string, grp int, cnt int")
    pieces = specials.unionByName(chars).unionByName(tokens)
    first = pieces.groupBy("piece").agg(F.min(F.struct("grp", (-F.col("cnt")).alias("rank"))).alias("k"))
    numbered = first.select(
        "piece", (F.row_number().over(Window.orderBy("k.grp", "k.rank", "piece")) - 1).cast("int").alias("id")
    )
    return numbered


_ENCODERS: dict[str, object] = {}


def _encoder(vocab: dict[str, int], longest_word: int):
    from tokenizers import Tokenizer
    from tokenizers.models import WordPiece
    from tokenizers.pre_tokenizers import WhitespaceSplit

    tok = Tokenizer(WordPiece(vocab, unk_token="[UNK]", continuing_subword_prefix="", max_input_chars_per_word=longest_word))
    tok.pre_tokenizer = WhitespaceSplit()
    return tok


def encode_tokens(df: DataFrame, vocab: DataFrame, column: str = "cleaned", out: str = "input_ids", max_len: int = MAX_LEN) -> DataFrame:
    """Add ``out``: ``max_len`` ids, ``[CLS]`` ... ``[SEP]``, padded with 0."""
    spark = df.sparkSession
    pieces = {r.piece: int(r.id) for r in collect_bounded(vocab.select("piece", "id"), MAX_VOCAB_ROWS)}
    shared = spark.sparkContext.broadcast(pieces)
    key = uuid.uuid4().hex
    cls, sep, pad = pieces["[CLS]"], pieces["[SEP]"], pieces["[PAD]"]
    body = max_len - 2
    # No id that is kept depends on what follows in a word beyond so many characters.
    reach = body * max(map(len, pieces))
    rest = re.compile(rf"(?<=\S{{{reach}}})\S+")

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = _ENCODERS.get(key)
        if tok is None:
            tok = _ENCODERS[key] = _encoder(shared.value, reach)
        for s in batches:
            texts = [rest.sub("", text) if len(text) > reach else text for text in s.fillna("")]
            encoded = tok.encode_batch(texts, add_special_tokens=False) if texts else []
            rows = []
            for e in encoded:
                ids = [cls, *e.ids[:body], sep]
                rows.append(ids + [pad] * (max_len - len(ids)))
            yield pd.Series(rows, index=s.index, dtype=object)

    return df.withColumn(out, encode(F.col(column)))
