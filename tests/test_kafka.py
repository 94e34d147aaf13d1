"""Options that the jobs hand to Spark's Kafka connector, recorded without a broker."""

from types import SimpleNamespace

from adpulse.schemas import WIRE_SCHEMA
from adpulse.sources.wire import kafka_wire_stream, publish_to_kafka


class Recorder:
    """Stands in for a reader or writer and remembers its settings."""

    def __init__(self):
        self.options = {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return SimpleNamespace(select=lambda *columns: columns)

    def save(self):
        self.options["saved"] = True


def test_source_subscribes_and_tolerates_lost_data():
    reader = Recorder()
    columns = kafka_wire_stream(SimpleNamespace(readStream=reader), "broker:9092", "events", starting_offsets="latest", max_offsets_per_trigger=500)
    assert list(columns) == WIRE_SCHEMA.fieldNames()
    assert reader.options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }


def test_sink_waits_for_all_replicas():
    writer = Recorder()
    publish_to_kafka(SimpleNamespace(select=lambda *columns: SimpleNamespace(write=writer)), "broker:9092", "clean")
    assert writer.options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "clean",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.max.block.ms": "10000",
        "saved": True,
    }
