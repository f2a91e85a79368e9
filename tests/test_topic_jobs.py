"""Topic jobs checked against plain-Python versions of the same rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from logrank.plans import files, topic
from tests import brute


@pytest.fixture(scope="module")
def records(sf_small) -> pd.DataFrame:
    return pd.read_parquet(f"{sf_small}/log_messages.parquet")


@pytest.fixture(scope="module")
def offsets_table(sf_small) -> pd.DataFrame:
    return pd.read_parquet(f"{sf_small}/group_offsets.parquet")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_trending_urls_matches_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    recs = pd.read_parquet(f"{folder}/log_messages.parquet")
    expected = brute.sliding_top(brute.topic_events(recs), 10)
    got = sorted(tuple(r) for r in topic.trending_urls(spark, folder).collect())
    assert got == expected


def test_parse_kafka_records_one_row_per_record(spark, sf_small, records):
    parsed = topic.parse_kafka_records(spark, sf_small)
    assert parsed.count() == int((records.topic == "test-top10").sum())
    accepted = parsed.where("error IS NULL").count()
    assert accepted == len(brute.topic_events(records))


def test_consumer_group_lag(spark, sf_small, records, offsets_table):
    bounds = records.groupby(["topic", "partition"]).offset.agg(["min", "max"]).reset_index()
    m = offsets_table.merge(bounds, on=["topic", "partition"], how="left")
    got = {(r.group_id, r.topic, r.partition): r
           for r in topic.consumer_group_lag(spark, sf_small).collect()}
    assert len(got) == len(offsets_table)
    for row in m.itertuples():
        g = got[(row.group_id, row.topic, row.partition)]
        if pd.isna(row.min):
            assert g.first_offset is None and g.lag is None and g.out_of_range is None
            continue
        end = int(row.max) + 1
        assert (g.first_offset, g.end_offset, g.lag) == (int(row.min), end,
                                                         end - row.committed_offset)
        assert g.out_of_range == (row.committed_offset < row.min or row.committed_offset > end)


def test_resume_from_committed_offsets(spark, sf_small, records, offsets_table):
    recs = records[records.topic == "test-top10"]
    stored = offsets_table[(offsets_table.group_id == "consumer-group")
                           & (offsets_table.topic == "test-top10")]
    expected = []
    for part, group in recs.groupby("partition"):
        first, last = group.offset.min(), group.offset.max()
        c = stored[stored.partition == part].committed_offset
        start = int(c.iloc[0]) if len(c) and first <= c.iloc[0] <= last + 1 else last + 1
        for r in group[group.offset >= start].itertuples():
            line = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
            expected.append((part, r.offset, line))
    got = sorted(tuple(r) for r in topic.resume_from_committed_offsets(spark, sf_small).collect())
    assert got == sorted(expected)


def test_late_events_hourly(spark, sf_small, records):
    ev = brute.topic_events(records).sort_values(["timestamp", "partition", "offset"])
    prior = ev.ms.cummax().shift(1)
    ev = ev.assign(watermark=prior - 5000, window_end=brute.window_end(ev.ms, 3600000))
    late = ev[ev.window_end <= ev.watermark]
    expected = sorted(zip(late.partition, late.offset, late.window_end,
                          late.watermark.astype(np.int64)))
    got = sorted((r.partition, r.offset, r.window_end, r.watermark_ms)
                 for r in topic.late_events_hourly(spark, sf_small).collect())
    assert got == expected
    assert len(expected) > 0


def test_late_events_with_many_partitions(spark, sf_small, records):
    from logrank.operators import lateness

    events = topic.topic_events(spark, sf_small).select(
        "partition", "offset", "broker_time", "event_ms")
    order = ["broker_time", "partition", "offset"]
    few = lateness.late_events(events.repartition(1), order, 3600000)
    many = lateness.late_events(events.repartition(37), order, 3600000)
    assert sorted(few.collect()) == sorted(many.collect())


def test_heavy_hitters_bounds(spark, sf_small):
    got = files.approx_hourly_heavy_hitters(spark, sf_small).toPandas()
    counts = files.tumbling_url_counts(spark, sf_small).toPandas()
    n = counts.groupby("window_end")["count"].sum().rename("n")
    merged = counts.join(n, on="window_end").merge(got, on=["window_end", "url"], how="left")
    required = merged[merged["count"] > 0.01 * merged.n]
    forbidden = merged[merged["count"] < 0.005 * merged.n]
    assert required.estimate.notna().all()
    assert forbidden.estimate.isna().all()
    shown = merged[merged.estimate.notna()]
    assert len(shown) == len(got)
    assert ((shown.estimate - shown["count"]).abs() <= 0.001 * shown.n).all()


def test_heavy_hitters_small_summaries(spark):
    from logrank.operators.heavy_hitters import heavy_hitters

    # 1000 events in one hour: "/hot" 400, "/warm" 150, and 450 singletons.
    rows = [("/hot", i) for i in range(400)] + [("/warm", i) for i in range(150)]
    rows += [(f"/u{i}", i) for i in range(450)]
    events = spark.createDataFrame(rows, "url STRING, event_ms BIGINT").repartition(7)
    got = {r.url: r.estimate
           for r in heavy_hitters(events, 3600000, support=0.1, error=0.05).collect()}
    assert set(got) == {"/hot", "/warm"}
    assert 400 - 50 <= got["/hot"] <= 400 and 150 - 50 <= got["/warm"] <= 150


def test_late_events_do_not_depend_on_later_steps(spark):
    from logrank.operators import lateness

    events = spark.range(0, 100, 1, 10).selectExpr("id AS arrived", "(100 - id) * 3600000 AS event_ms")
    late = lateness.late_events(events, ["arrived"], 3600000)
    assert late.count() == late.coalesce(1).count() == late.repartition(3).count() == 98
    assert late.union(late).coalesce(2).count() == 196


def test_running_maximum_across_seconds_and_hours(spark):
    """Arrivals over three days, some in the same second, checked row by row."""
    from logrank.operators import lateness

    rng = np.random.default_rng(4)
    arrived = np.sort(rng.choice(np.concatenate([rng.integers(0, 3 * 86400000, 300),
                                                 86400000 + rng.integers(0, 3000, 300)]), 600,
                                 replace=False))
    times = arrived - rng.integers(0, 5 * 3600000, 600)
    events = spark.createDataFrame(pd.DataFrame({"arrived": arrived, "n": range(600), "event_ms": times,
                                                 "fine": rng.random(600) < 0.8}))
    marked = lateness.watermark_before(events, ["arrived", "n"], accepted="fine").toPandas()
    rows = events.toPandas().query("fine").sort_values(["arrived", "n"])
    expected = rows.event_ms.cummax().shift(1) - 5000
    got = marked.set_index("n").watermark_ms.loc[rows.n]
    assert got.isna().tolist() == [True] + [False] * (len(rows) - 1)
    assert got.iloc[1:].astype("int64").tolist() == expected.iloc[1:].astype("int64").tolist()


def test_late_events_per_hour(spark, sf_small):
    late = topic.late_events_hourly(spark, sf_small).toPandas()
    late["behind"] = late.watermark_ms - late.window_end
    expected = late.groupby("window_end").agg(n=("behind", "size"), worst=("behind", "max"))
    got = {r.window_end: (r.late_events, r.max_late_ms)
           for r in topic.late_events_per_hour(spark, sf_small).collect()}
    assert got == {w: (int(r.n), int(r.worst)) for w, r in expected.iterrows()}


def test_heavy_hitters_keep_the_bound_with_more_keys_than_tracked(spark):
    from logrank.operators.heavy_hitters import heavy_hitters

    rng = np.random.default_rng(3)
    keys = np.concatenate([np.repeat(["/hot"], 3000), np.repeat(["/warm"], 900),
                           rng.integers(0, 20000, 36100).astype(str)])
    rng.shuffle(keys)
    frame = pd.DataFrame({"event_ms": np.repeat([1, 3600001], 20000), "url": keys})
    truth = frame.groupby(["event_ms", "url"]).size()
    assert truth.groupby("event_ms").size().min() > 8000
    events = spark.createDataFrame(frame).repartition(7)
    found = heavy_hitters(events, 3600000, support=0.01, error=0.003).collect()
    assert sorted((r.window_end, r.url) for r in found) == [
        (end, url) for end in (3600000, 7200000) for url in ("/hot", "/warm")]
    for r in found:
        assert abs(r.estimate - truth[(r.window_end - 3599999, r.url)]) <= 0.003 * 20000


def _position(row: tuple) -> tuple:
    return row[0], row[1]


def test_parse_kafka_records_fields(spark, sf_small, records):
    recs = records[records.topic == "test-top10"]
    expected = []
    for r in recs.itertuples():
        line = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        ip, ms, url, error = brute.parse(line)
        expected.append((r.partition, r.offset, ip, ms, url, error))
    parsed = topic.parse_kafka_records(spark, sf_small).selectExpr(
        "partition", "offset", "ip", "unix_millis(event_time)", "url", "error")
    assert sorted((tuple(r) for r in parsed.collect()), key=_position) == sorted(expected, key=_position)


def test_trending_report_and_documents(spark, sf_small, records):
    import json

    ranked = brute.sliding_top(brute.topic_events(records), 10)
    by_window: dict[int, list] = {}
    for end, rank, url, count in ranked:
        by_window.setdefault(end, []).append((rank, url, count))
    expected = {}
    for end, rows in by_window.items():
        stamp = pd.Timestamp(end, unit="ms", tz="UTC").strftime("%Y-%m-%d %H:%M:%S")
        lines = "".join(f"NO{r}: URL={u} 访问量={c}\n" for r, u, c in sorted(rows))
        expected[end] = f"时间：{stamp}.0\n" + lines
    got = {r.window_end: r.report for r in topic.trending_report(spark, sf_small).collect()}
    assert got == expected
    for doc in topic.search_documents(spark, sf_small).collect():
        body = json.loads(doc.doc)
        assert list(body) == ["data", "create_time"]
        assert body["data"] == expected[doc.window_end] == doc.data
        iso = pd.Timestamp(doc.window_end, unit="ms", tz="UTC").strftime("%Y-%m-%dT%H:%M:%S.000Z")
        assert body["create_time"] == iso


def test_published_lines_parse_back(spark, sf_small):
    from logrank.operators import parsing

    published = files.mock_log_publish(spark, sf_small)
    back = parsing.accepted_events(published.select("value"))
    events = files.file_events(spark, sf_small)
    assert published.count() == events.count()
    a = back.where("url != ''").select("ip", "event_ms", "url")
    b = events.where("url != ''").select("ip", "event_ms", "url")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replay_keys_by_host(spark, sf_small):
    lines = pd.read_parquet(f"{sf_small}/log_lines.parquet")
    manifest = pd.read_parquet(f"{sf_small}/log_files.parquet")
    merged = lines[lines.value.notna()].merge(manifest[["file_name", "source_host"]],
                                              on="file_name", how="left")
    expected = sorted(zip(merged.source_host.where(merged.source_host.notna(), None),
                          merged.value), key=repr)
    got = sorted(((r.key, r.value) for r in files.replay_log_files_to_topic(spark, sf_small)
                  .collect()), key=repr)
    assert got == expected


def test_heavy_hitters_with_empty_partitions(spark):
    from logrank.operators.heavy_hitters import heavy_hitters

    rows = [("/a", 1), ("/a", 2), ("/b", 3600001)]
    events = spark.createDataFrame(rows, "url STRING, event_ms BIGINT").repartition(16)
    got = sorted((r.window_end, r.url, r.estimate) for r in heavy_hitters(events, 3600000).collect())
    assert got == [(3600000, "/a", 2), (7200000, "/b", 1)]
