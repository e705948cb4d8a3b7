"""Fake Spark data source with the Kafka connector's options and schema. Its bootstrap server is a local directory."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Mapping
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

MESSAGE_TIMESTAMP = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)


class FakeKafkaDataSource(DataSource):
    def schema(self) -> str:
        return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

    def writer(self, schema, overwrite) -> DataSourceWriter:
        assert not overwrite
        return FakeKafkaWriter(self.options, "topic")

    def reader(self, schema) -> DataSourceReader:
        return FakeKafkaBatchReader(self.options, "subscribe")

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        assert (
            self.options["startingOffsets"] == "earliest"
            and int(self.options["maxOffsetsPerTrigger"]) > 0
        )
        return FakeKafkaStreamReader(self.options, "subscribe")


class FakeKafkaClient:
    def __init__(self, options: Mapping[str, str], topic_option: str) -> None:
        assert options["kafka.security.protocol"] == "SSL"
        self.log = Path(options["kafka.bootstrap.servers"], options[topic_option])

    def records(self) -> list[tuple]:
        messages = map(json.loads, self.log.read_text().splitlines())
        return [
            (key.encode(), value.encode(), self.log.name, 0, offset, MESSAGE_TIMESTAMP)
            for offset, (key, value) in enumerate(messages)
        ]


class FakeKafkaWriter(FakeKafkaClient, DataSourceWriter):
    def write(self, iterator) -> WriterCommitMessage:
        with self.log.open("a") as log_file:
            log_file.write(
                "".join(
                    json.dumps([row.key.decode(), row.value.decode()]) + "\n"
                    for row in iterator
                )
            )
        return WriterCommitMessage()


class FakeKafkaBatchReader(FakeKafkaClient, DataSourceReader):
    def read(self, partition) -> Iterator[tuple]:
        return iter(self.records())


class FakeKafkaStreamReader(FakeKafkaClient, SimpleDataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"next": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = {"next": len(self.records())}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter(self.records()[start["next"] : end["next"]])
