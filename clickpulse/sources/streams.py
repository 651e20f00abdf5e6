"""Streaming sources: Kafka topics, sockets and replays of stored tables.

A replay reads a stored table (a Parquet file or folder of files) as a file
stream.  Each file is offered once and the consumed files are recorded in the
query's checkpoint, so a restarted query resumes where it stopped.
``max_files_per_trigger`` splits a folder of files into several micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stream_glob(path: str) -> str:
    """A glob naming exactly ``path`` when it is one local file.

    The file source lists folders; a one-file table is named by a pattern whose
    last character is a class matching only itself.
    """
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def replay_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(path))


def kafka_options(
    bootstrap_servers: str, topic: str, starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None
) -> dict[str, str]:
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def topic_records(raw: DataFrame) -> DataFrame:
    """Broker records (``partition, offset, timestamp, value``) in the ``ads_log`` layout.

    Offsets repeat between partitions, so ``log_offset`` holds the partition in
    its high bits.  It is unique for offsets below 2^40 in up to 2^23 partitions,
    rises with the offset, and is the same whenever a record is read again.
    """
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("log_offset"),
        F.col("partition").alias("log_shard"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a Kafka topic in the ``ads_log`` layout.

    Starts from the latest offset when the checkpoint holds none; afterwards
    the checkpoint's offsets win.  Needs the Spark Kafka connector on the
    classpath.
    """
    options = kafka_options(bootstrap_servers, topic, starting_offsets, max_offsets_per_trigger)
    return topic_records(spark.readStream.format("kafka").options(**options).load())


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket, stamped with its arrival time."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", "true")
        .load()
        .select(F.col("timestamp").alias("arrival_ts"), "value")
    )


def text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files dropped into ``path``, stamped with processing time."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(F.current_timestamp().alias("arrival_ts"), "value")
