"""Named SQL functions for the text steps.

``register_text_functions`` makes three functions callable from SQL in a session:

* ``clean_text(STRING) -> STRING``, the ten cleaning steps;
* ``score_sentiment(STRING) -> DOUBLE``, the lexicon label of its argument;
* ``extract_nouns(STRING) -> STRING``, the nouns of its argument joined with comma and space.

They are SQL functions whose bodies are the same templates the DataFrame code uses; every step
is its own function, so each parameter is bound once and the composition stays small. A NULL
argument gives NULL.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .helpers import register_helpers
from .text import TextSteps


def _define(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_text_functions(spark: SparkSession, steps: TextSteps) -> None:
    register_helpers(spark)
    nested = "x"
    for i, step in enumerate(steps.cleaning_steps()):
        name = f"tonal_clean_step{i}"
        _define(spark, name, "x STRING", "STRING", step("x"))
        nested = f"{name}({nested})"
    _define(spark, "clean_text", "x STRING", "STRING", nested)
    _define(spark, "tonal_score_tokens", "toks ARRAY<STRING>", "DOUBLE", steps.score_tokens("toks"))
    _define(
        spark,
        "score_sentiment",
        "x STRING",
        "DOUBLE",
        "CASE WHEN x IS NULL THEN CAST(NULL AS DOUBLE) ELSE tonal_score_tokens(split(x, ' ')) END",
    )
    _define(spark, "tonal_noun_array", "x STRING", "ARRAY<STRING>", steps.extract_nouns("x"))
    _define(spark, "extract_nouns", "x STRING", "STRING", "array_join(tonal_noun_array(x), ', ')")
