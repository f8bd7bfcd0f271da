"""The serving side: latest snapshot per canonical keyword, keyword lookups and comparisons.

A snapshot message carries absolute counts, so the serving view keeps only the last message to
arrive per canonical keyword, in ``(timestamp, partition, offset)`` order, whatever the
snapshot's own ``ts``. Spellings with the same canonical form overwrite each other.

Lookups read the view as it stood at request time: an as-of join of requests against snapshot
arrivals. Both are put in one order, by keyword and time, and dealt over tasks by ranges of it. A hot
keyword or a popular request is thus split like any other rows; each range passes on one row per keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.percent import percent_positive
from ..session import shared_root
from ..sources.topics import message_seconds
from .keywords import running_sums

DEFAULT_MINUTES = 60
MAX_MINUTES = 1440


def arrival_order() -> Column:
    return F.struct("timestamp", "partition", "offset")


def latest_per_canonical(snapshots: DataFrame) -> DataFrame:
    """``canonical, positive, total, ts`` of the last snapshot to arrive per canonical keyword."""
    last = F.max_by(F.struct("positive", "total", "ts"), arrival_order())
    return snapshots.groupBy("canonical").agg(last.alias("s")).select("canonical", "s.positive", "s.total", "s.ts")


def effective_minutes() -> Column:
    return F.coalesce(F.col("minutes"), F.lit(DEFAULT_MINUTES))


def rejection_reason() -> Column:
    """Why a request is refused: ``keyword`` (NULL or zero characters; blank is allowed) or
    ``minutes`` (outside 1 to 1440, NULL meaning 60); NULL for a valid request."""
    m = effective_minutes()
    return (
        F.when(F.col("keyword").isNull() | (F.length("keyword") == 0), F.lit("keyword"))
        .when((m < 1) | (m > MAX_MINUTES), F.lit("minutes"))
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull()).select(
        "request_id", "keyword", "minutes", "reason"
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    return requests.where(rejection_reason().isNull())


def snapshot_as_of(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each request (``request_id, canonical, as_of`` and any other columns) the last snapshot
    to arrive at or before ``as_of`` with the same canonical keyword, as a struct ``snap`` (NULL
    when none). Request columns ride along, so no join back is needed and the snapshot side is read once.
    """
    spark = requests.sparkSession
    shared_root(spark)
    snap = F.struct("positive", "total", "ts")
    asked = requests.withColumn("__t", F.col("as_of")).withColumn("__kind", F.lit(1))
    arrived = snapshots.select(
        "canonical", message_seconds(F.col("timestamp")).alias("__t"), F.lit(0).alias("__kind"), F.col("partition").alias("__p"), F.col("offset").alias("__o"), snap.alias("snap")
    )
    order = ["__t", "__kind", "__p", "__o"]
    events = arrived.unionByName(asked, allowMissingColumns=True)
    ranged = events.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "canonical", *order, "request_id")
    ranged = ranged.withColumn("__range", F.spark_partition_id()).checkpoint()
    # What each range passes on to later ones: one row per keyword and range.
    is_snap = F.col("__kind") == 0
    ends = ranged.groupBy("canonical", "__range").agg(F.max_by(F.when(is_snap, F.col("snap")), F.when(is_snap, F.struct(*order))).alias("end"))
    earlier = Window.partitionBy("canonical").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("canonical", "__range", F.last("end", ignorenulls=True).over(earlier).alias("__carried"))
    upto = Window.partitionBy("canonical", "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranged.withColumn("__found", F.last("snap", ignorenulls=True).over(upto)).where(F.col("__kind") == 1)
    return found.join(carried, ["canonical", "__range"]).select(*requests.columns, F.coalesce("__found", "__carried").alias("snap"))


def lookup(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Answer valid requests; requests must carry ``canonical``.

    A snapshot answers when it exists, its ``ts >= as_of - 60 * minutes`` and its total is
    positive; otherwise the answer is 0, 0, NULL, 0. The keyword is echoed as typed.
    """
    answered = snapshot_as_of(valid_requests(requests), snapshots)
    cutoff = F.col("as_of") - F.lit(60.0) * effective_minutes()
    ok = F.col("snap").isNotNull() & (F.col("snap.ts") >= cutoff) & (F.col("snap.total") > 0)
    positive = F.when(ok, F.col("snap.positive")).otherwise(F.lit(0)).cast("bigint")
    total = F.when(ok, F.col("snap.total")).otherwise(F.lit(0)).cast("bigint")
    out = answered.select(
        "request_id", "session_id", "position", "keyword", positive.alias("positive"), total.alias("total")
    )
    return out.select(
        "request_id",
        "session_id",
        "position",
        "keyword",
        "positive",
        (F.col("total") - F.col("positive")).alias("negative"),
        percent_positive("positive", "total").alias("percent_positive"),
        F.col("total").alias("num_samples_total"),
    )


def mentions_in_window(requests: DataFrame, mentions: DataFrame) -> DataFrame:
    """Answer valid requests from the mentions of their last ``minutes`` alone.

    ``mentions`` has ``canonical, micros, positive, total``: counts at a moment in epoch microseconds. The answer is the
    counts up to ``as_of`` less those before the window. Both are running sums over one sorted list of mentions and
    moments asked for, which is dealt over tasks by ranges, so hot keywords and popular requests are split.
    """
    asked = valid_requests(requests).withColumn("upto", F.round(F.col("as_of") * 1_000_000).cast("bigint"))
    ends = F.array(
        F.struct(F.col("upto").alias("micros"), F.lit(1).alias("side")),
        F.struct((F.col("upto") - effective_minutes().cast("bigint") * 60_000_000).alias("micros"), F.lit(-1).alias("side")),
    )
    probes = asked.select("canonical", "request_id", "keyword", F.explode(ends).alias("end")).select(
        "canonical", "request_id", "keyword", "end.micros", "end.side", *(F.lit(0).cast("bigint").alias(c) for c in ("positive", "total"))
    )
    # At one moment the start of a window comes before the mentions, and its end after them.
    counted = mentions.select("canonical", "micros", F.lit(0).alias("side"), "positive", "total")
    wanted = counted.join(asked.select("canonical").distinct(), "canonical", "left_semi")
    summed = running_sums(probes.unionByName(wanted, allowMissingColumns=True), ["positive", "total"], ["micros", "side", "request_id"], "canonical")
    answers = summed.where("side <> 0").groupBy("request_id", "keyword").agg(
        *(F.sum(F.col(c) * F.col("side")).alias(c) for c in ("positive", "total"))
    )
    return answers.select(
        "request_id",
        "keyword",
        "positive",
        (F.col("total") - F.col("positive")).alias("negative"),
        percent_positive("positive", "total").alias("percent_positive"),
        F.col("total").alias("num_samples_total"),
    )


def compare(answers: DataFrame) -> DataFrame:
    """Side-by-side rows per dashboard session, in request order; a NULL percentage shows as 0.0."""
    return answers.select(
        "session_id",
        "position",
        "keyword",
        F.coalesce("percent_positive", F.lit(0.0)).alias("percent_positive"),
        "num_samples_total",
    ).orderBy("session_id", "position")
