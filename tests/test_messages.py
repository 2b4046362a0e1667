"""Topic options: the Kafka paths are built from plain option dictionaries."""

from __future__ import annotations

from encore.sources.messages import Topic, kafka_read_options, kafka_write_options


def test_kafka_options():
    topic = Topic(name="listens", options={"kafka.bootstrap.servers": "broker:9092"})
    stream = kafka_read_options(topic, spread=64)
    assert stream == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "listens",
                      "startingOffsets": "latest", "failOnDataLoss": "true", "minPartitions": "64"}
    assert kafka_read_options(topic, skip_lost=True)["failOnDataLoss"] == "false"
    batch = kafka_read_options(topic, batch=True)
    assert batch["startingOffsets"] == "earliest" and "failOnDataLoss" not in batch
    assert kafka_write_options(Topic(name="processed", options={"kafka.bootstrap.servers": "b:1"})) == {
        "kafka.bootstrap.servers": "b:1", "topic": "processed"}
