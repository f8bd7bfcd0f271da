"""Topics that stream jobs publish to and read from.

A job hands over each micro-batch with its id, and a topic takes every id once: Spark repeats a micro-batch
that a stop or failure cut short, with the same id and the same rows.

* ``FolderTopic``: a folder of Parquet files. A batch is written aside and then renamed, so readers see
  all of it or nothing, and a repeated id changes nothing.
* ``BrokerTopic``: a broker behind Spark's connector, or any other format that appends. Ids sent are noted in a
  folder. Only a job that dies between sending and noting sends a batch twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_path
from ..sources.topics import MESSAGE_SCHEMA, read_topic_stream
from .sinks import batch_folder


@dataclass(frozen=True)
class FolderTopic:
    path: str

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of broker-shaped messages (``MESSAGE_SCHEMA``)."""
        spark = messages.sparkSession
        target, files = shared_path(spark, batch_folder(self.path, batch_id))
        if files.exists(target):
            return
        written = f"{self.path}/_written/{uuid.uuid4().hex}"
        messages.select(*MESSAGE_SCHEMA.names).write.parquet(written)
        if not files.rename(shared_path(spark, written)[0], target) and not files.exists(target):
            raise OSError(f"could not publish {written}")

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """All messages, past and future."""
        path, files = shared_path(spark, self.path)
        files.mkdirs(path)
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path)


@dataclass(frozen=True)
class BrokerTopic:
    servers: str
    name: str
    #: Folder that notes the batches sent.
    sent: str
    format: str = "kafka"
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Send the keys and values of a micro-batch."""
        noted, files = shared_path(messages.sparkSession, batch_folder(self.sent, batch_id))
        if files.exists(noted):
            return
        writer = messages.select("key", "value").write.format(self.format).mode("append")
        writer.option("kafka.bootstrap.servers", self.servers).option("topic", self.name).options(**self.options).save()
        files.mkdirs(noted)

    def stream(self, spark: SparkSession, max_per_trigger: int | None = None) -> DataFrame:
        return read_topic_stream(spark, self.servers, self.name, max_per_trigger=max_per_trigger, options=self.options)
