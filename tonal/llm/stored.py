"""Intermediate tables in the shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tonal.session import run_folder


#: Setting that deletes the shuffle files of a query when it ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Setting that bounds the rows sent to a Python process at a time by their bytes, not only by their number.
BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


@contextmanager
def sparing(spark: SparkSession) -> Iterator[None]:
    """Run queries so that shuffle files go with them, and long texts reach Python a few at a time."""
    settings = {CLEANUP: "true", BATCH: str(BATCH_BYTES)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stored(df: DataFrame, name: str, **options: int) -> DataFrame:
    """Write ``df`` as a new Parquet table of this run, with the writer's ``options``, and read it back."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    with sparing(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_turn(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """Write tables with equal columns one after another as one new table of this run, and read it back.

    The shuffle files of a part are gone before the next part is written, so a large step that is cut
    into parts needs the disk of one of them.
    """
    path = None
    for df in parts:
        spark = df.sparkSession
        path = path or run_folder(spark, name)
        with sparing(spark):
            df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote in this run and nothing reads any more."""
    jvm = df.sparkSession.sparkContext._jvm
    for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder))
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def unused_name(df: DataFrame) -> str:
    """A name that no column of ``df`` has."""
    return max((*df.columns, "_"), key=len) + "_"
