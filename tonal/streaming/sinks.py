"""Exactly-once folder sinks for micro-batches, and a restart policy for stream runs.

Every micro-batch is written to its own folder named by the batch id, replacing that folder when
the batch is replayed. Spark replays an uncommitted batch with the same id and the same source
offsets after a failure or a restart, so the sink ends up with each row exactly once. Reading the
sink reads every batch folder.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch-{batch_id:012d}"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(sink, batch_id))


def read_batches(spark: SparkSession, sink: str, schema=None) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(sink)


def run_with_restarts(
    start: Callable[[], StreamingQuery],
    attempts: int = 3,
    delay_seconds: float = 30.0,
    sleep: Callable[[float], None] = time.sleep,
) -> StreamingQuery:
    """Run a query to its end; after a failure, restart it from its checkpoint up to ``attempts``
    more times, ``delay_seconds`` apart (a fixed-delay restart policy)."""
    for attempt in range(attempts + 1):
        query = start()
        try:
            query.awaitTermination()
            return query
        except StreamingQueryException:
            if attempt == attempts:
                raise
            log.warning("stream %s failed; restart %d of %d in %.0f s", query.name, attempt + 1, attempts, delay_seconds)
            sleep(delay_seconds)
    raise AssertionError("unreachable")


def _list_folders(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]


def batch_ids(spark: SparkSession, root: str, prefix: str = "batch-") -> list[int]:
    """Ids of the batch folders under ``root`` that carry the given prefix."""
    return sorted(int(n[len(prefix):]) for n in _list_folders(spark, root) if n.startswith(prefix) and n[len(prefix):].isdigit())
