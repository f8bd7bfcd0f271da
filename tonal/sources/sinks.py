"""Writing tables and topics.

A topic sink is either a broker (``format="kafka"`` with the connector's options) or a folder of
Parquet files holding ``key, value`` messages, which is what tests and batch backfills use.
Writes of a folder are whole-folder overwrites, so rerunning a job leaves the same content.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TopicSink:
    target: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def write_in_order(self, messages: DataFrame, order: str) -> None:
        """Write ``messages`` with all of one key from one task, in ``order``.

        A broker keeps the order in which a task sends the messages of a key, so their versions never arrive
        out of order.
        """
        dealt = messages.repartition("key").sortWithinPartitions(order)
        self.write(dealt.select("key", "value"))

    def write(self, messages: DataFrame) -> None:
        if self.format == "kafka":
            (
                messages.select("key", "value")
                .write.format("kafka")
                .options(**self.options)
                .option("topic", self.target)
                .save()
            )
        else:
            messages.write.mode("overwrite").format(self.format).options(**self.options).save(self.target)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
