"""Reading the topics from Kafka with Spark's Kafka source.

The connector jar is not bundled; on a cluster that has it, these builders
give ``spark.read.format("kafka")`` (a bounded range, S6) and
``spark.readStream.format("kafka")`` (a stream starting from saved positions
or from a checkpoint) the options they need. The resulting DataFrames have
the columns every job here expects: topic, partition, offset, key, value,
timestamp. Only the option building is exercised by the tests: no broker
runs in the test environment.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

KAFKA_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def range_options(topic: str, partition: int, start: int | None, until: int | None) -> dict[str, str]:
    """Options for a batch read of ``[start, until)`` of one topic partition."""
    assign = json.dumps({topic: [partition]})
    starting = json.dumps({topic: {str(partition): -2 if start is None else start}})
    ending = json.dumps({topic: {str(partition): -1 if until is None else until}})
    return {"assign": assign, "startingOffsets": starting, "endingOffsets": ending}


def starting_offsets(saved_rows: list[tuple[str, int, int]], topic: str,
                     partitions: list[int]) -> dict[str, str]:
    """``assign`` and ``startingOffsets`` for a stream resuming at saved positions.

    Partitions without a saved row start at the earliest offset (-2); saved
    rows naming partitions the topic does not have are ignored. The saved
    table holds one row per topic partition, so it is small enough to read
    on the driver.
    """
    saved = {p: o for t, p, o in saved_rows if t == topic}
    start = {str(p): saved.get(p, -2) for p in partitions}
    return {"assign": json.dumps({topic: partitions}),
            "startingOffsets": json.dumps({topic: start})}


def read_range(spark: SparkSession, servers: str, topic: str, partition: int,
               start: int | None = None, until: int | None = None) -> DataFrame:
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
    return reader.options(**range_options(topic, partition, start, until)).load().select(*KAFKA_COLUMNS)


def stream_from_saved(spark: SparkSession, servers: str, saved: DataFrame, topic: str,
                      partitions: list[int], max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka stream starting at saved positions; use with a fresh checkpoint folder.

    Spark only honours ``startingOffsets`` when the checkpoint is new, so a
    resumed query keeps reading from its checkpoint instead.
    """
    rows = [tuple(r) for r in saved.where(saved.topic == topic).select("topic", "partition", "offset")
            .dropDuplicates(["topic", "partition"]).collect()]
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .options(**starting_offsets(rows, topic, partitions)))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*KAFKA_COLUMNS)


def stream_from_checkpoint(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """A Kafka stream from the earliest offsets; a checkpoint resumes it where it stopped."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
            .load().select(*KAFKA_COLUMNS))
