"""Message topics: a Kafka topic, or landed message files standing in for one.

Both give the same columns: `value` (the message text), `log_partition`,
`log_offset` and `ingest_ts` (the broker's append time).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_MESSAGE_SCHEMA = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


@dataclass(frozen=True)
class Topic:
    """Where messages are read from or published to.

    `fmt="kafka"` uses `options` (bootstrap servers and so on) and `name` as the
    topic; a file format such as "parquet" or "text" uses `path`.
    """

    name: str
    fmt: str = "kafka"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("log_partition"),
        F.col("offset").cast("bigint").alias("log_offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("value").cast("string").alias("value"))


def _from_text(df: DataFrame) -> DataFrame:
    """Published text lines have no topic position; they count as landed when their file was written."""
    return df.select(F.lit(None).cast("int").alias("log_partition"), F.lit(None).cast("bigint").alias("log_offset"),
                     F.col("_metadata.file_modification_time").alias("ingest_ts"), "value")


def kafka_read_options(topic: Topic, starting_offsets: str = "latest", spread: int | None = None,
                       batch: bool = False, skip_lost: bool = False) -> dict[str, str]:
    """Options for subscribing to a Kafka topic. A stream fails on lost offsets unless `skip_lost` says to go on."""
    opts = {**topic.options, "subscribe": topic.name,
            "startingOffsets": "earliest" if batch else starting_offsets}
    if not batch:
        opts["failOnDataLoss"] = "false" if skip_lost else "true"
    if spread:
        opts["minPartitions"] = str(spread)
    return opts


def kafka_write_options(topic: Topic) -> dict[str, str]:
    """Options for publishing unkeyed messages to a Kafka topic."""
    return {**topic.options, "topic": topic.name}


def read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of a topic as a batch DataFrame."""
    if topic.fmt == "kafka":
        return _from_kafka(spark.read.format("kafka").options(**kafka_read_options(topic, batch=True)).load())
    if topic.fmt == "text":
        return _from_text(spark.read.text(topic.path))
    return spark.read.format(topic.fmt).schema(LANDED_MESSAGE_SCHEMA).load(topic.path)


def read_message_stream(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None,
                        starting_offsets: str = "latest", spread: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream; landed files are picked up as they arrive.

    `spread` asks for at least that many tasks per micro-batch: Kafka splits
    large offset ranges (`minPartitions`); landed files, which a single large
    file would otherwise feed to one task, are hash-spread by topic position.
    """
    if topic.fmt == "kafka":
        opts = kafka_read_options(topic, starting_offsets, spread)
        return _from_kafka(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.format(topic.fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if topic.fmt == "text":
        stream = _from_text(reader.load(topic.path))
        return stream.repartition(spread) if spread else stream
    stream = reader.schema(LANDED_MESSAGE_SCHEMA).load(topic.path)
    return stream.repartition(spread, "log_partition", "log_offset") if spread else stream


def publish_messages(df: DataFrame, topic: Topic) -> None:
    """Append the `value` column of a batch DataFrame to a topic, one message per row."""
    values = df.select(F.col("value").cast("string").alias("value"))
    if topic.fmt == "kafka":
        values.write.format("kafka").options(**kafka_write_options(topic)).save()
    else:
        values.write.mode("append").format(topic.fmt).save(topic.path)
