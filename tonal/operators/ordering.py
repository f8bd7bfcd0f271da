"""Global order: a 1-based sequence number by a sort key, computed without one big task.

``row_number()`` over a window with no partitioning moves every row into one task. Instead the
rows are range-partitioned and sorted on the key (Spark samples the key to balance the ranges, so
a hot value is split like any other), the sorted partitions are checkpointed so that their
contents are fixed, and each row's number is its position in its partition plus the row count of
all earlier partitions. Only one count per partition reaches the small offsets table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..session import shared_root


def global_sequence(df: DataFrame, order: list[str], name: str = "seq", partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    with_ids = ranged.withColumn("__pid", pid).withColumn(
        "__row", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    )
    counts = with_ids.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = with_ids.join(F.broadcast(offsets), "__pid")
    return numbered.withColumn(name, (F.col("__offset") + F.col("__row") + 1).cast("bigint")).drop(
        "__pid", "__row", "__offset"
    )
