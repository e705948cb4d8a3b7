"""Tests for the ingestion stages on real files: limits, quarantine, restarts and retries. Malformed inputs are synthetic."""

from __future__ import annotations

import json
import os
import time
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.errors import AnalysisException, StreamingQueryException

from clickmart.config import IngestLimits, RetryPolicy
from clickmart.ingest import jobs
from clickmart.plans import ingest_cycle
from clickmart.schemas import EVENT_FIELDS, FILE_LINE_SCHEMA, TOPIC_RECORD_SCHEMA
from clickmart.session import default_settings
from clickmart.sources.exports import read_numbered_lines, write_exports
from clickmart.sources.streams import drain, start_foreach_batch
from clickmart.sources.tables import Table
from clickmart.sources.topic import FolderTopic, KafkaTopic
from tests import broker
from tests.compare import assert_rows_equal, collect_rows
from tests.failures import list_data_files, stopped
from tests.rows import START, csv_line, make_df, raw, write_export

NO_DELAY = RetryPolicy(delay_seconds=0)


@pytest.fixture
def exports(tmp_path) -> Path:
    return tmp_path / "exports"


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "topic"))


def send_messages(spark, topic: FolderTopic, payloads: list[bytes | None]) -> None:
    records = [
        (0, offset, START, b"key", payload) for offset, payload in enumerate(payloads)
    ]
    topic.table.append(make_df(spark, records, TOPIC_RECORD_SCHEMA).coalesce(1))


def read_inbox_lines(inbox: Path) -> list[str]:
    return sorted(
        line
        for file in list_data_files(inbox)
        for line in file.read_text().splitlines()
    )


def test_malformed_lines_are_quarantined_and_valid_lines_are_published(
    spark, exports, topic, lake
):
    edge_case_event = raw(brand=' say "hi", \\ ', category_code="", user_id="")
    write_export(
        exports / "a.csv",
        [csv_line(raw()), '"open,b', "", "too,few", csv_line(edge_case_event)],
        line_end="\r\n",
    )
    assert jobs.publish_exports(spark, str(exports), topic, lake)
    messages = sorted(collect_rows(topic.read(spark).select("msg_key", "msg_value")))
    assert [(key, list(json.loads(value).items())) for key, value in messages] == [
        (event["user_id"].encode(), [(name, event[name]) for name in EVENT_FIELDS])
        for event in (edge_case_event, raw())
    ]
    assert_rows_equal(
        jobs.export_rejects_table(lake).read(spark).drop("run_no"),
        [
            ("a.csv", 3, "bad_quoting", None, '"open,b'),
            ("a.csv", 5, "too_few_fields", 2, "too,few"),
        ],
    )


def test_missing_exports_directory_raises_and_empty_directory_is_noop(
    spark, exports, topic, lake
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.publish_exports(spark, str(exports), topic, lake)
    exports.mkdir()
    assert not jobs.publish_exports(spark, str(exports), topic, lake)


def test_export_with_old_modification_time_is_loaded(spark, exports, lake):
    write_export(exports / "today.csv", [csv_line(raw())])
    jobs.load_exports(spark, str(exports), lake, run_no=1)
    write_export(exports / "restored.csv", [csv_line(raw())])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(exports / "restored.csv", (one_year_ago, one_year_ago))
    jobs.load_exports(spark, str(exports), lake, run_no=2)
    stored_df = jobs.export_events_table(lake).read(spark)
    assert_rows_equal(
        stored_df.select("file_name", "run_no"), [("today.csv", 1), ("restored.csv", 2)]
    )


def test_line_numbers_are_preserved_across_input_splits(spark, exports, lake):
    write_export(
        exports / "large.csv",
        [csv_line(raw(product_id=str(line_no))) for line_no in range(2, 500)],
    )
    with default_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        jobs.load_exports(spark, str(exports), lake, run_no=1)
    table = jobs.export_events_table(lake)
    assert len(list_data_files(table.path)) > 8
    assert_rows_equal(
        table.read(spark).select("line_no", "product_id"),
        [(n, str(n)) for n in range(2, 500)],
    )


def test_exports_round_trip_when_written_in_chunks(spark, exports):
    lines = [
        (name, n, f" {n}\r,é ")
        for name in ("a b+%=é.csv", "_in/folder", "")
        for n in range(1, 9)
    ]
    write_exports(
        make_df(spark, lines, FILE_LINE_SCHEMA), str(exports), lines_per_piece=3
    )
    assert_rows_equal(read_numbered_lines(spark, str(exports)), lines)


def test_load_limits_batch_size_and_resumes_after_failure(spark, exports, lake):
    for name in "abc":
        write_export(exports / f"{name}.csv", [csv_line(raw()), "reject"])
    single_file_limits = IngestLimits(export_events_per_batch=1)
    with stopped(Table, "append_once", on_call=3):
        jobs.load_exports(spark, str(exports), lake, 1, single_file_limits)
    assert jobs.load_exports(spark, str(exports), lake, 2, single_file_limits)
    assert not jobs.load_exports(spark, str(exports), lake, 3, single_file_limits)
    for table in (jobs.export_events_table(lake), jobs.export_rejects_table(lake)):
        assert_rows_equal(
            table.read(spark).select("file_name"), [("a.csv",), ("b.csv",), ("c.csv",)]
        )
        assert_rows_equal(table.read(spark).select("run_no"), [(1,), (2,), (2,)])


def test_inbox_files_are_capped_at_1000_events(spark, topic, inbox, lake):
    send_messages(spark, topic, [b"{}"] * 2_500)
    jobs.drain_topic_to_inbox(spark, topic, str(inbox), lake)
    assert sorted(
        len(file.read_text().splitlines()) for file in list_data_files(inbox)
    ) == [500, 1_000, 1_000]


def test_dead_letters_preserve_raw_bytes_and_do_not_block_valid_messages(
    spark, topic, inbox, lake
):
    send_messages(spark, topic, [None, b"\xff", b"{cut", b"[]", b'{"unknown":\r\n1}'])
    jobs.drain_topic_to_inbox(spark, topic, str(inbox), lake)
    assert list(map(json.loads, read_inbox_lines(inbox))) == [{"unknown": 1}]
    assert_rows_equal(
        jobs.dead_letters_table(lake)
        .read(spark)
        .select("offset_no", "reason", "msg_key", "msg_value"),
        [
            (0, "empty", b"key", None),
            (1, "not_utf8", b"key", b"\xff"),
            (2, "not_json", b"key", b"{cut"),
            (3, "not_object", b"key", b"[]"),
        ],
    )


@pytest.mark.parametrize("after_storing", [False, True])
def test_drain_writes_exactly_once_and_preserves_files_after_failure(
    spark, tmp_path, inbox, lake, after_storing
):
    topic = FolderTopic(str(tmp_path / "topic"), records_per_file=2)
    limits = IngestLimits(topic_records_per_batch=2)
    payloads = [json.dumps({"product_id": str(n)}) for n in range(6)]
    send_messages(spark, topic, [payload.encode() for payload in payloads])
    with stopped(Table, "append_once", after_storing, on_call=4):
        jobs.drain_topic_to_inbox(spark, topic, str(inbox), lake, limits)
    files_before_restart = list_data_files(inbox)
    assert len(read_inbox_lines(inbox)) == (4 if after_storing else 2)
    jobs.drain_topic_to_inbox(spark, topic, str(inbox), lake, limits)
    assert read_inbox_lines(inbox) == payloads
    assert files_before_restart < list_data_files(inbox)


def test_bronze_loads_each_inbox_file_once_and_preserves_raw_values(spark, inbox, lake):
    inbox.mkdir()
    (inbox / "1.json").write_text('{"brand": " A ", "price": 1}\n \t\n{"brand": "cut\n')
    assert jobs.load_inbox(spark, str(inbox), lake)
    assert not jobs.load_inbox(spark, str(inbox), lake)
    (inbox / "2.json").write_text('{"brand": " A ", "price": 1}\r\n{"brand": ""}')
    assert jobs.load_inbox(spark, str(inbox), lake)
    bronze_df = jobs.bronze_table(lake).read(spark).dropna(subset=["loaded_at"])
    assert_rows_equal(
        bronze_df.select("brand", "price"),
        [(" A ", "1"), (" A ", "1"), (None, None), ("", None)],
    )


def test_cycle_runs_through_the_kafka_interface(spark, exports, inbox, lake, tmp_path):
    cloudpickle.register_pickle_by_value(broker)
    spark.dataSource.register(broker.FakeKafkaDataSource)
    kafka_topic = KafkaTopic(
        str(tmp_path),
        "events",
        {"kafka.security.protocol": "SSL"},
        broker.FakeKafkaDataSource.name(),
    )
    for user_id in "ab":
        write_export(exports / f"{user_id}.csv", [csv_line(raw(user_id=user_id))])
        assert ingest_cycle.run_ingest_cycle(
            spark,
            str(exports),
            kafka_topic,
            str(inbox),
            lake,
            retry=RetryPolicy(retries=0),
        )
    assert [json.loads(line)["user_id"] for line in read_inbox_lines(inbox)] == [
        "a",
        "b",
    ]
    records_df = kafka_topic.read(spark)
    assert records_df.dtypes == make_df(spark, [], TOPIC_RECORD_SCHEMA).dtypes
    assert_rows_equal(
        records_df.drop("msg_value"), [(0, 0, START, b"a"), (0, 1, START, b"b")]
    )


def test_cycle_retries_stage_without_publishing_duplicates(
    spark, exports, topic, inbox, lake, monkeypatch
):
    write_export(exports / "a.csv", [csv_line(raw())] * 2)
    original_publish = FolderTopic.publish
    pending_errors = [OSError("no answer"), OSError("no answer")]

    def publish_with_lost_ack(*args):
        original_publish(*args)
        if pending_errors:
            raise pending_errors.pop()

    monkeypatch.setattr(FolderTopic, "publish", publish_with_lost_ack)
    assert ingest_cycle.run_ingest_cycle(
        spark, str(exports), topic, str(inbox), lake, retry=NO_DELAY
    )
    assert not ingest_cycle.run_ingest_cycle(
        spark, str(exports), topic, str(inbox), lake, retry=NO_DELAY
    )
    assert len(read_inbox_lines(inbox)) == 2


def test_cycle_fails_after_two_retries_and_skips_drain(
    spark, exports, topic, inbox, lake, monkeypatch
):
    attempts = []

    def fail_publish(*_):
        attempts.append("publish")
        raise OSError("broker down")

    send_messages(spark, topic, [b"{}"])
    monkeypatch.setattr(ingest_cycle, "publish_exports", fail_publish)
    with pytest.raises(OSError, match="broker down"):
        ingest_cycle.run_ingest_cycle(
            spark, str(exports), topic, str(inbox), lake, retry=NO_DELAY
        )
    assert (len(attempts), read_inbox_lines(inbox)) == (3, [])


def test_streaming_query_is_stopped_on_timeout(spark, topic, lake):
    send_messages(spark, topic, [b"{}"])
    query = start_foreach_batch(
        topic.stream(spark, 1),
        lambda batch_df, batch: time.sleep(2),
        lake.checkpoint("slow"),
    )
    with pytest.raises(TimeoutError):
        drain(query, timeout_seconds=0.5)
    assert not query.isActive


def test_stream_failure_stops_other_long_running_stream(spark, topic, lake):
    def fail_batch(batch_df, batch):
        raise OSError("disk full")

    send_messages(spark, topic, [b"{}"])
    long_running_query = start_foreach_batch(
        topic.stream(spark, 1),
        lambda batch_df, batch: None,
        lake.checkpoint("endless"),
        "1 second",
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        drain(
            long_running_query,
            start_foreach_batch(
                topic.stream(spark, 1), fail_batch, lake.checkpoint("failing")
            ),
        )
    assert not long_running_query.isActive
