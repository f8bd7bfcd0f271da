"""Jobs of the serving side: snapshot decoding, the latest-snapshot view and keyword lookups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.helpers import register_helpers
from ..functions.text import apply_step, canonical_keyword as canonical_sql
from ..operators.serving import compare, latest_per_canonical, lookup, mentions_in_window, rejected_requests
from ..session import run_folder
from ..sources.sinks import read_back, write_table
from ..sources.tables import read_table
from ..sources.topics import decode_snapshot_fields
from .common import messages, processed_log
from .keyword_jobs import counted_mentions

log = logging.getLogger(__name__)

SNAPSHOT_COLUMNS = ["partition", "offset", "timestamp", "keyword", "canonical", "positive", "total", "ts"]


def with_canonical(df: DataFrame, column: str = "keyword", out: str = "canonical") -> DataFrame:
    register_helpers(df.sparkSession)
    return apply_step(df, column, canonical_sql, out)


def decoded_snapshots(messages: DataFrame) -> DataFrame:
    """All snapshot messages with ``kept`` and, for kept ones, the canonical keyword."""
    return with_canonical(decode_snapshot_fields(messages))


def kept_snapshots(spark: SparkSession, base: str) -> DataFrame:
    snaps = decoded_snapshots(messages(spark, base, "snapshot_messages"))
    return snaps.where("kept").select(*SNAPSHOT_COLUMNS)


def decode_snapshot_messages(spark: SparkSession, base: str) -> DataFrame:
    """Kept snapshot messages; the skipped ones are written aside and counted."""
    folder = run_folder(spark, "decode_snapshot_messages")
    snaps = decoded_snapshots(messages(spark, base, "snapshot_messages"))
    write_table(snaps, f"{folder}/decoded")
    decoded = read_back(spark, f"{folder}/decoded")
    skipped = decoded.where(~F.col("kept")).count()
    log.info("snapshot messages skipped: %d", skipped)
    return decoded.where("kept").select(*SNAPSHOT_COLUMNS)


def latest_snapshot_per_keyword(spark: SparkSession, base: str) -> DataFrame:
    return latest_per_canonical(kept_snapshots(spark, base)).select("canonical", "positive", "total", "ts")


def requests_with_canonical(spark: SparkSession, base: str) -> DataFrame:
    return with_canonical(read_table(spark, base, "lookup_requests"))


def answers(spark: SparkSession, base: str) -> DataFrame:
    return lookup(requests_with_canonical(spark, base), kept_snapshots(spark, base))


def lookup_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Each valid request answered from the view as it stood at request time."""
    return answers(spark, base).select(
        "request_id", "keyword", "positive", "negative", "percent_positive", "num_samples_total"
    )


def compare_keywords(spark: SparkSession, base: str) -> DataFrame:
    return compare(answers(spark, base))


def keyword_sentiment_in_window(spark: SparkSession, base: str) -> DataFrame:
    """Each valid request answered from the mentions of its last minutes, by message time."""
    mentions = counted_mentions(processed_log(spark, base), keep=["timestamp"])
    moments = mentions.groupBy("keyword", F.unix_micros("timestamp").alias("micros")).agg(
        F.count_if("is_positive").alias("positive"), F.count(F.lit(1)).alias("total")
    )
    return mentions_in_window(requests_with_canonical(spark, base), with_canonical(moments))


def reject_invalid_requests(spark: SparkSession, base: str) -> DataFrame:
    return rejected_requests(read_table(spark, base, "lookup_requests"))


def canonical_keyword(spark: SparkSession, base: str) -> DataFrame:
    requests = read_table(spark, base, "lookup_requests").where(F.col("keyword").isNotNull())
    return with_canonical(requests).select("request_id", "keyword", "canonical")


# DuckDB reference SQL over the same tables, one view per table name. ``strip_accents`` stands in
# for NFKD here; it agrees on the snapshot keywords but not on ligatures.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _count_sql(name: str) -> str:
    f = f"'$.{name}'"
    return f"""CASE WHEN json_type(o, {f}) IS NULL THEN 0
        WHEN json_type(o, {f}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, {f}) AS BIGINT)
        WHEN json_type(o, {f}) = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(o, {f}) AS DOUBLE)) AS BIGINT)
        WHEN json_type(o, {f}) = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(o, {f}) AS BOOLEAN) THEN 1 ELSE 0 END
        WHEN json_type(o, {f}) = 'VARCHAR' AND regexp_full_match(json_extract_string(o, {f}), '{_WS}*[+-]?[0-9]+{_WS}*')
        THEN TRY_CAST(regexp_replace(json_extract_string(o, {f}), '^{_WS}+|{_WS}+$', '', 'g') AS BIGINT) END"""


_TS_SQL = f"""CASE WHEN json_type(o, '$.timestamp') IS NULL THEN epoch_us("timestamp") / 1000000.0
        WHEN json_type(o, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.timestamp') AS DOUBLE)
        WHEN json_type(o, '$.timestamp') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(o, '$.timestamp') AS BOOLEAN) THEN 1.0 ELSE 0.0 END
        WHEN json_type(o, '$.timestamp') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(o, '$.timestamp'), '{_WS}*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{_WS}*')
        THEN TRY_CAST(regexp_replace(json_extract_string(o, '$.timestamp'), '^{_WS}+|{_WS}+$', '', 'g') AS DOUBLE) END"""

DECODE_SNAPSHOT_MESSAGES_SQL = rf"""
WITH m AS (
    SELECT "partition", "offset", "timestamp", decode(value) AS v FROM snapshot_messages
), j AS (
    SELECT *, CASE WHEN regexp_matches(v, '^[ \t\n\r]*\{{') AND json_valid(v) THEN v END AS o FROM m
), f AS (
    SELECT "partition", "offset", "timestamp",
        CASE WHEN o IS NULL THEN NULL WHEN json_type(o, '$.keyword') IS NULL THEN ''
             WHEN json_type(o, '$.keyword') = 'VARCHAR' THEN json_extract_string(o, '$.keyword') END AS keyword,
        CASE WHEN o IS NOT NULL THEN {_count_sql('positive')} END AS positive,
        CASE WHEN o IS NOT NULL THEN {_count_sql('total')} END AS total,
        CASE WHEN o IS NOT NULL THEN {_TS_SQL} END AS ts
    FROM j
)
SELECT "partition", "offset", "timestamp", keyword,
    regexp_replace(lower(strip_accents(keyword)), '[^a-z0-9_]', '', 'g') AS canonical, positive, total, ts
FROM f WHERE keyword IS NOT NULL AND positive IS NOT NULL AND total IS NOT NULL AND ts IS NOT NULL
"""

LATEST_SNAPSHOT_PER_KEYWORD_SQL = f"""
SELECT canonical, positive, total, ts FROM ({DECODE_SNAPSHOT_MESSAGES_SQL})
QUALIFY row_number() OVER (PARTITION BY canonical ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

REJECT_INVALID_REQUESTS_SQL = """
SELECT request_id, keyword, minutes,
    CASE WHEN keyword IS NULL OR length(keyword) = 0 THEN 'keyword' ELSE 'minutes' END AS reason
FROM lookup_requests
WHERE keyword IS NULL OR length(keyword) = 0 OR coalesce(minutes, 60) < 1 OR coalesce(minutes, 60) > 1440
"""
