"""Jobs of the training-data operators over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tonal.sources.tables import read_table

from . import (
    contamination,
    host_rules,
    jaccard_join,
    language,
    lm_scoring,
    main_text,
    packing,
    phrases,
    pieces,
    suffix_dedup,
    token_files,
    toxicity,
)
from .stored import stored


def _fold(folds: int) -> Column:
    """The fold of a document, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles have a similarity of 0.75 or more."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of all documents is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.train_language(language.sample_languages(docs.where(~held_out)))
    return language.predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def score_likeness_to_good_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled as good, compared with all documents.

    Labels grow with the documents, so they are never broadcast.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    good = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return lm_scoring.score_documents(docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left"), F.col("good"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice or more."""
    found = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it stays, by its own text and its source."""
    return host_rules.filter_by_quality(read_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of a byte-level model."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of all documents is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = toxicity.train_from_labels(
        docs.select("doc_id", "text").where(~held_out), read_table(spark, folder, "labels").where(~held_out)
    )
    scored = toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model, "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def write_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token files of all documents, described by reading them back.

    ``tokenizer`` is the path of a ``tokenizers`` file, by default one in the folder ``TOKENIZER_DIR``.
    """
    return token_files.encode_documents(
        read_table(spark, folder, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage that occurs in a document, exactly or with few edits."""
    return contamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def encode_and_decode_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Checksums of the piece ids of every document and of the text decoded from them.

    The ids are stored before they are decoded. In one pass every task would run a second Python process,
    and each of them would come to hold an encoder.
    ``model`` is the path of a ``sentencepiece`` file, by default one in the folder ``TOKENIZER_DIR``.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = stored(pieces.encode_texts(read_table(spark, folder, "documents"), model), "piece-ids")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(pieces.decoded("ids", model), 256).alias("decoded_sha256"),
    )


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most characteristic phrases of each language."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))
