"""Sources and sinks that need no running service: Kafka options and record
projections, bulk bodies and transports, text log folders."""

from __future__ import annotations

import io
import json
import os
import subprocess
import sys

import pytest

from logrank.plans import files
from logrank.sources import kafka
from logrank.sources.logs import read_log_text, write_log_lines


def test_consumer_and_producer_options():
    opts = kafka.consumer_options("broker:9092", "test-top10")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "test-top10",
                    "startingOffsets": "latest"}
    assert kafka.producer_options("broker:9092")["kafka.acks"] == "all"
    assert kafka.producer_options("broker:9092", **{"kafka.acks": "1"})["kafka.acks"] == "1"


def test_starting_offsets_json(spark):
    positions = spark.createDataFrame([(0, 17), (3, 5)], "partition INT, start_offset BIGINT")
    assert json.loads(kafka.starting_offsets_json(positions, "t")) == {"t": {"0": 17, "3": 5}}


def test_live_job_starts_at_stored_positions(spark, scratch, monkeypatch):
    """The command line hands the group's positions to the broker source."""
    from logrank import __main__ as command_line

    rows = [("readers", "t", 1, 70), ("readers", "other", 0, 5), ("others", "t", 0, 9)]
    spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset long"
                          ).write.parquet(os.path.join(scratch, "group_offsets.parquet"))
    started = {}

    class Query:
        def awaitTermination(self):
            pass

    def run_live_job(session, servers, out, checkpoint, search_url, topic, start, **extra):
        started.update(topic=topic, start=json.loads(start))
        return Query()

    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    monkeypatch.setattr(command_line.streams, "run_live_job", run_live_job)
    command_line.main(["live", "--servers", "b:1", "--out", "o", "--checkpoint", "c", "--topic", "t",
                       "--group", "readers", "--stored-positions", scratch, "--partitions", "3"])
    assert started == {"topic": "t", "start": {"t": {"0": -1, "1": 70, "2": -1}}}


def test_producer_records_projection(spark, sf_small):
    recs = files.mock_log_publish(spark, sf_small)
    assert recs.columns == ["topic", "key", "value"]
    row = recs.first()
    assert row.topic == "test-top10" and row.key is None
    replay = files.replay_log_files_to_topic(spark, sf_small)
    assert replay.where("key IS NULL").count() < replay.count()


class _Reply(io.BytesIO):
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_text_scan_keeps_carriage_returns(spark, scratch):
    path = os.path.join(scratch, "access.log")
    with open(path, "wb") as out:
        out.write(b"1.1.1.1 5 /k\r\n1.1.1.1 6 /a\rb\n")
    assert [r.value for r in read_log_text(spark, path).collect()] == [
        "1.1.1.1 5 /k\r", "1.1.1.1 6 /a\rb"]


def test_bounded_topic_read_cannot_start_at_the_end(spark):
    with pytest.raises(ValueError, match="latest"):
        kafka.read_kafka_records(spark, "broker:9092", "t", "latest", streaming=False)


def test_job_on_a_session_without_any_setting(sf_small, scratch):
    """A fresh process with an empty Spark configuration runs a batch and a streaming job."""
    code = (f"from logrank.session import build_session\nfrom logrank.plans import streams, topic\n"
            f"spark = build_session('local[2]', shuffle_partitions=2)\n"
            f"assert topic.consumer_group_lag(spark, {sf_small!r}).count()\n"
            f"assert streams.stream_url_totals(spark, {sf_small!r}).count()\n")
    env = {**os.environ, "SPARK_CONF_DIR": scratch, "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", code], env=env, check=True, timeout=300)


def test_text_log_folder_round_trip(spark, sf_small, scratch):
    target = os.path.join(scratch, "logs")
    lines = files.format_access_log(spark, sf_small)
    write_log_lines(lines, target)
    write_log_lines(lines.limit(3), target)
    back = read_log_text(spark, target)
    assert back.count() == 3
    with open(os.path.join(target, sorted(f for f in os.listdir(target)
                                          if f.startswith("part-"))[0]), "rb") as fh:
        assert fh.read().endswith(b"\n")


def test_read_log_files_numbers_lines(spark, scratch):
    from logrank.sources.logs import read_log_files

    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    # Made-up log files: a CRLF line, an empty line, no final newline, an empty file.
    contents = {
        "a.log": b"10.0.0.1 5 /x\r\n\n10.0.0.2 6 /y\n",
        "b.log": b"10.0.0.3 7 /z",
        "c.log": b"",
    }
    for name, data in contents.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.value)
                 for r in read_log_files(spark, folder).collect())
    assert got == [("a.log", 1, "10.0.0.1 5 /x\r"), ("a.log", 2, ""),
                   ("a.log", 3, "10.0.0.2 6 /y"), ("b.log", 1, "10.0.0.3 7 /z")]


def test_log_folder_is_replaced(spark, sf_small, scratch):
    target = os.path.join(scratch, "target")
    write_log_lines(spark.createDataFrame([("stale",)], "line string"), target)
    lines = [r.line for r in files.mock_log_file_write(spark, sf_small, target).collect()]
    assert "stale" not in lines
    assert sorted(lines) == sorted(r.line for r in files.format_access_log(spark, sf_small).collect())


def test_written_log_folder_parses_back(spark, sf_small):
    from logrank.operators import parsing
    from logrank.sources.logs import read_log_files

    lines = files.mock_log_file_write(spark, sf_small)
    assert lines.count() == files.file_events(spark, sf_small).count()
    folder = os.path.dirname(lines.inputFiles()[0])
    back = parsing.accepted_events(read_log_files(spark, folder)).select("ip", "event_ms", "url")
    events = files.file_events(spark, sf_small).where("url != ''").select("ip", "event_ms", "url")
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_command_line_file_job_on_text_logs(spark, scratch, capsys):
    from logrank.__main__ import job_named, main, parse_args

    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    # Made-up log file: two requests in the hour ending 2020-07-23 09:00 UTC.
    with open(os.path.join(folder, "access.log"), "w") as fh:
        fh.write("10.0.0.1 1595491200000 /a\n10.0.0.1 1595491200001 /a\nbad line\n")
    main(["file-job", folder, "--text"])
    out = capsys.readouterr().out
    assert out == "时间：2020-07-23 09:00:00.0\nNO1: URL=/a 访问量=2\n" + "=" * 29 + "\n"
    assert job_named("trending_urls") is not None
    args = parse_args(["live", "--servers", "b:9092", "--out", "o", "--checkpoint", "c"])
    assert args.topic == "test-top10" and args.starting_offsets == "latest"


def test_kafka_records_take_the_table_layout(spark):
    from logrank.sources.tables import RECORD_SCHEMA

    # A frame shaped like the Kafka source's output, made up for the test.
    rows = [(b"k", b"10.0.0.1 5 /a", "test-top10", 0, 7, None, 0)]
    raw = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, "
                                      "offset BIGINT, timestamp TIMESTAMP, timestampType INT")
    records = kafka._as_records(raw)
    assert records.columns == RECORD_SCHEMA.fieldNames()
    assert [f.dataType for f in records.schema.fields] == [f.dataType for f in RECORD_SCHEMA.fields]


def test_publishing_jobs_write_to_the_brokers(spark, sf_small, monkeypatch):
    sent = []
    monkeypatch.setattr(files.kafka, "write_kafka_lines",
                        lambda records, servers: sent.append((records, servers)))
    files.mock_log_publish(spark, sf_small)
    assert not sent
    for job in (files.mock_log_publish, files.replay_log_files_to_topic):
        records = job(spark, sf_small, servers="broker:9092")
        assert sent.pop() == (records, "broker:9092")
        assert records.columns == ["topic", "key", "value"]
