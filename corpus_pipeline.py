"""From a table of documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables ``labels`` and
``benchmark``, and returns the documents that go on, with the columns they came with; the last one
returns their places in sequences. Between stages the documents are written and read again, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tonal.llm.contamination import remove_contaminated
from tonal.llm.jaccard_join import similar_documents
from tonal.llm.packing import pack_documents
from tonal.llm.stored import stored
from tonal.llm.suffix_dedup import remove_repeats
from tonal.llm.toxicity import score_toxicity, train_from_labels
from tonal.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = train_from_labels(docs.select("doc_id", "text"), read_table(spark, folder, "labels"))
    return score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Rows of one id stay together."""
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@F.pandas_udf(T.StringType())
def whole_characters(data: pd.Series) -> pd.Series:
    """UTF-8 bytes as text, without the remains of characters that were cut."""
    return data.map(lambda row: bytes(row).decode("utf-8", "ignore"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without their repeated 200-byte strings; ``n_chars`` follows the text.

    A character that a cut splits goes too. A document may end up empty.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    left = remove_repeats(docs.select("doc_id", "text", others))
    text = F.when(F.col("n_removed") > 0, whole_characters("kept")).otherwise(F.col("kept").cast("string"))
    cut = left.select("row.*", text.alias("text"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar_documents", keep_one_of_similar),
    ("repeated_strings", cut_repeated_strings),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
