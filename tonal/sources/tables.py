"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. Every job takes the
folder as an argument; nothing here knows where a folder lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.json_fields import accept_repeated_keys


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the folder, read with its declared schema when it has one."""
    from .schemas import TABLE_SCHEMAS

    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: every file that lands in the dataset is picked up once.

    A dataset may be a single file or a folder of files; the stream watches the parent folder and
    keeps only files of this dataset.
    """
    from .schemas import TABLE_SCHEMAS

    accept_repeated_keys(spark)
    path = table_path(base, name)
    schema = TABLE_SCHEMAS.get(name) or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(base)
