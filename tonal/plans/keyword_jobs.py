"""Jobs over the processed topic: selections, keyword mentions, totals, running totals, the keyed
table and snapshot publishing. The weak label stands in for a model score where no model is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.text import apply_step, canonical_keyword
from ..functions.helpers import register_helpers
from ..model.classifier import training_examples as pair_tokens
from ..operators.keyed import KeyedTable, latest_by_key
from ..operators.keywords import explode_keywords as explode, keyword_totals as totals_of, running_totals, with_percent
from ..session import run_folder
from ..sources.sinks import TopicSink, read_back, write_table
from ..sources.topics import PROCESSED_COLUMNS, message_seconds
from .common import processed_log

ARRIVAL = ["timestamp", "partition", "offset"]


def decode_processed_messages(spark: SparkSession, base: str) -> DataFrame:
    return processed_log(spark, base).select("partition", "offset", *PROCESSED_COLUMNS)


def scorable(processed: DataFrame) -> DataFrame:
    return processed.where(F.length("cleaned") > 0)


def trainable(processed: DataFrame) -> DataFrame:
    return processed.where((F.length("cleaned") > 0) & F.col("sentiment").isNotNull())


def scorable_rows(spark: SparkSession, base: str) -> DataFrame:
    return scorable(processed_log(spark, base)).select("partition", "offset", "id", "cleaned")


def trainable_rows(spark: SparkSession, base: str) -> DataFrame:
    return trainable(processed_log(spark, base)).select("partition", "offset", "id", "cleaned", "sentiment")


def training_examples(spark: SparkSession, base: str) -> DataFrame:
    return pair_tokens(trainable(processed_log(spark, base))).select("partition", "offset", "tokens", "label")


def explode_keywords(spark: SparkSession, base: str) -> DataFrame:
    return explode(processed_log(spark, base), keep=["partition", "offset"])


def counted_mentions(processed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Mentions of comments with a weak label; positive when the label is at least 0.5."""
    keep = list(dict.fromkeys((keep or []) + ["sentiment"]))
    mentions = explode(processed, keep=keep).where(F.col("sentiment").isNotNull())
    return mentions.withColumn("is_positive", F.col("sentiment") >= 0.5)


def keyword_totals(spark: SparkSession, base: str) -> DataFrame:
    mentions = counted_mentions(processed_log(spark, base))
    return totals_of(mentions, F.col("is_positive")).select("keyword", "positive", "total")


def percent_positive(spark: SparkSession, base: str) -> DataFrame:
    return with_percent(keyword_totals(spark, base)).select("keyword", "positive", "negative", "total", "percent_positive")


def running_keyword_totals_of(processed: DataFrame) -> DataFrame:
    mentions = counted_mentions(processed, keep=ARRIVAL)
    running = running_totals(mentions, F.col("is_positive"), order=ARRIVAL + ["pos"])
    return with_percent(running)


def running_keyword_totals(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each keyword after every mention, in (timestamp, partition, offset, pos) order."""
    running = running_keyword_totals_of(processed_log(spark, base))
    return running.select("partition", "offset", "pos", "keyword", "positive", "total", "percent_positive")


def merge_variants(totals: DataFrame) -> DataFrame:
    """Add up keyword totals per canonical form.

    Totals are reduced per distinct keyword before canonicalising, so the Python decomposition
    step sees each spelling once rather than once per mention.
    """
    register_helpers(totals.sparkSession)
    canon = apply_step(totals, "keyword", canonical_keyword, "__canonical")
    return canon.groupBy(F.col("__canonical").alias("keyword")).agg(
        F.sum("positive").cast("bigint").alias("positive"), F.sum("total").cast("bigint").alias("total")
    )


def merged_variant_totals(spark: SparkSession, base: str) -> DataFrame:
    merged = merge_variants(keyword_totals(spark, base))
    return with_percent(merged).select("keyword", "positive", "total", "percent_positive")


def keyed_view(processed: DataFrame) -> DataFrame:
    """One row per id: the message with the greatest (partition, offset)."""
    return latest_by_key(processed, ["id"], ["partition", "offset"], ["timestamp", *PROCESSED_COLUMNS])


def deduplicated_keyword_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals from the keyed view, so a re-sent comment counts once, with its last version."""
    view = keyed_view(processed_log(spark, base))
    mentions = counted_mentions(view)
    return with_percent(totals_of(mentions, F.col("is_positive"))).select("keyword", "positive", "total", "percent_positive")


def upsert_processed_table(spark: SparkSession, base: str) -> DataFrame:
    """Merge the processed log into a keyed table (insert new ids, replace existing ones)."""
    table = KeyedTable(spark, f"{run_folder(spark, 'upsert_processed_table')}/table", key=["id"], order=["partition", "offset"])
    merged = table.merge(processed_log(spark, base).select(*PROCESSED_COLUMNS, "partition", "offset"))
    return merged.select(*PROCESSED_COLUMNS)


def snapshot_value(stamp: F.Column) -> F.Column:
    """A snapshot message value: keyword, positive, total, percent_positive and the processing
    clock in whole epoch seconds, as JSON with nulls written."""
    return F.to_json(
        F.struct("keyword", "positive", "total", "percent_positive", stamp.alias("timestamp")),
        {"ignoreNullFields": "false"},
    )


def snapshot_messages(running: DataFrame, clock: F.Column | None = None) -> DataFrame:
    """Snapshot messages, one per mention, keyed by the keyword's UTF-8 bytes; in a batch run the
    clock is the mention's message time floored to the second."""
    stamp = clock if clock is not None else F.floor(message_seconds(F.col("timestamp"))).cast("bigint")
    key = F.encode("keyword", "UTF-8").alias("key")
    return running.select("partition", "offset", "pos", key, snapshot_value(stamp).alias("value"))


def publish_keyword_snapshots(spark: SparkSession, base: str, sink: TopicSink | None = None) -> DataFrame:
    """Running counts encoded as snapshot messages; in a batch run the clock is the message time."""
    running = running_keyword_totals_of(processed_log(spark, base))
    folder = run_folder(spark, "publish_keyword_snapshots")
    write_table(snapshot_messages(running), f"{folder}/snapshots")
    published = read_back(spark, f"{folder}/snapshots")
    (sink or TopicSink(f"{folder}/snapshot_topic")).write(published.select("key", F.col("value").cast("binary")))
    return published


# DuckDB reference SQL over the same tables, one view per table name.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DECODED_PROCESSED_MESSAGES_SQL = r"""
WITH m AS (
    SELECT "partition", "offset", "timestamp", decode(value) AS v FROM processed_messages
), j AS (
    SELECT *, CASE WHEN regexp_matches(v, '^[ \t\n\r]*\{') AND json_valid(v) THEN v END AS o FROM m
)
SELECT "partition", "offset", "timestamp",
    CASE WHEN json_type(o, '$.id') = 'VARCHAR' THEN json_extract_string(o, '$.id') END AS id,
    CASE WHEN json_type(o, '$.author') = 'VARCHAR' THEN json_extract_string(o, '$.author') END AS author,
    CASE WHEN json_type(o, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.created_utc') AS BIGINT) END AS created_utc,
    CASE WHEN json_type(o, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.score') AS BIGINT) END AS score,
    CASE WHEN json_type(o, '$.subreddit') = 'VARCHAR' THEN json_extract_string(o, '$.subreddit') END AS subreddit,
    CASE WHEN json_type(o, '$.controversiality') = 'BOOLEAN' THEN CAST(json_extract(o, '$.controversiality') AS BOOLEAN)
         WHEN json_type(o, '$.controversiality') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(o, '$.controversiality') AS BIGINT) = 1 THEN true
         WHEN json_type(o, '$.controversiality') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(o, '$.controversiality') AS BIGINT) = 0 THEN false
    END AS controversiality,
    CASE WHEN json_type(o, '$.cleaned') = 'VARCHAR' THEN json_extract_string(o, '$.cleaned') END AS cleaned,
    CASE WHEN json_type(o, '$.sentiment') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.sentiment') AS DOUBLE) END AS sentiment,
    CASE WHEN json_type(o, '$.nouns') = 'VARCHAR' THEN json_extract_string(o, '$.nouns') END AS nouns
FROM j
"""

DECODE_PROCESSED_MESSAGES_SQL = f"""
SELECT "partition", "offset", id, author, created_utc, score, subreddit, controversiality, cleaned, sentiment, nouns
FROM ({DECODED_PROCESSED_MESSAGES_SQL})
"""

SCORABLE_ROWS_SQL = f"""
SELECT "partition", "offset", id, cleaned FROM ({DECODED_PROCESSED_MESSAGES_SQL}) WHERE length(cleaned) > 0
"""

TRAINABLE_ROWS_SQL = f"""
SELECT "partition", "offset", id, cleaned, sentiment FROM ({DECODED_PROCESSED_MESSAGES_SQL})
WHERE length(cleaned) > 0 AND sentiment IS NOT NULL
"""


def _mentions_sql(processed: str) -> str:
    return f"""
    SELECT "timestamp", "partition", "offset", sentiment, CAST(i - 1 AS INTEGER) AS pos,
           lower(regexp_replace(parts[i], '^{_WS}+|{_WS}+$', '', 'g')) AS keyword
    FROM (
        SELECT *, unnest(generate_series(1, len(parts))) AS i
        FROM (SELECT *, string_split(nouns, ',') AS parts FROM ({processed}) WHERE length(cleaned) > 0 AND nouns IS NOT NULL)
    )
    WHERE parts[i] <> ''
    """


MENTIONS_SQL = _mentions_sql(DECODED_PROCESSED_MESSAGES_SQL)

EXPLODE_KEYWORDS_SQL = f'SELECT "partition", "offset", pos, keyword FROM ({MENTIONS_SQL})'

KEYWORD_TOTALS_SQL = f"""
SELECT keyword, CAST(count_if(sentiment >= 0.5) AS BIGINT) AS positive, count(*) AS total
FROM ({MENTIONS_SQL}) WHERE sentiment IS NOT NULL GROUP BY keyword
"""


def _percent_sql(p: str, t: str) -> str:
    """Half-to-even rounding of 100 p / t to two places, on integers."""
    return (
        f"CASE WHEN {t} = 0 THEN NULL ELSE "
        f"((20000 * {p} + {t}) // (2 * {t}) - CASE WHEN (20000 * {p} + {t}) % (4 * {t}) = 2 * {t} THEN 1 ELSE 0 END) / 100.0::DOUBLE END"
    )


PERCENT_POSITIVE_SQL = f"""
SELECT keyword, positive, total - positive AS negative, total, {_percent_sql('positive', 'total')} AS percent_positive
FROM ({KEYWORD_TOTALS_SQL})
"""

RUNNING_KEYWORD_TOTALS_SQL = f"""
SELECT "partition", "offset", pos, keyword, positive, total, {_percent_sql('positive', 'total')} AS percent_positive
FROM (
    SELECT "partition", "offset", pos, keyword,
        CAST(sum(CASE WHEN sentiment >= 0.5 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS positive,
        CAST(count(*) OVER w AS BIGINT) AS total
    FROM ({MENTIONS_SQL}) WHERE sentiment IS NOT NULL
    WINDOW w AS (PARTITION BY keyword ORDER BY "timestamp", "partition", "offset", pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

UPSERT_PROCESSED_TABLE_SQL = f"""
SELECT id, author, created_utc, score, subreddit, controversiality, cleaned, sentiment, nouns
FROM ({DECODED_PROCESSED_MESSAGES_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition" DESC, "offset" DESC) = 1
"""

_KEYED_VIEW_SQL = f"""
SELECT * FROM ({DECODED_PROCESSED_MESSAGES_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition" DESC, "offset" DESC) = 1
"""

DEDUPLICATED_KEYWORD_TOTALS_SQL = f"""
SELECT keyword, positive, total, {_percent_sql('positive', 'total')} AS percent_positive FROM (
    SELECT keyword, CAST(count_if(sentiment >= 0.5) AS BIGINT) AS positive, count(*) AS total
    FROM ({_mentions_sql(_KEYED_VIEW_SQL)}) WHERE sentiment IS NOT NULL GROUP BY keyword
)
"""
