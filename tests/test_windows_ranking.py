"""Window edges, ties at the top-N cut, short windows, and report text."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from logrank.operators import ranking, windows

T = 1595491200000  # 2020-07-23 08:00:00 UTC
H = 3600000


def _events(spark, rows):
    return spark.createDataFrame(rows, "url STRING, event_ms BIGINT")


def _ties_input(spark):
    offsets = [("/a", 0), ("/a", 1), ("/a", H - 1), ("/b", 10), ("/b", 11), ("/c", 20),
               ("/c", 21), ("/d", 30), ("/e", 40), ("/f", 50), ("/k", H)]
    return _events(spark, [(u, T + o) for u, o in offsets])


def test_tumbling_top_five_ties_and_short_window(spark):
    top = ranking.top_n(windows.tumbling_counts(_ties_input(spark), "1 hour"), 5)
    got = sorted((r.window_end - T, r.rank, r.url, r["count"]) for r in top.collect())
    assert got == [
        (H, 1, "/a", 3), (H, 2, "/c", 2), (H, 3, "/b", 2), (H, 4, "/f", 1), (H, 5, "/e", 1),
        (2 * H, 1, "/k", 1),
    ]


def test_sliding_edges(spark):
    counts = windows.sliding_counts(_events(spark, [("/x", T + H)]), "1 hour", "5 minutes")
    ends = sorted(r.window_end - T for r in counts.collect())
    assert ends == [H + 300000 * i for i in range(1, 13)]


def test_tumbling_edge_before_epoch(spark):
    counts = windows.tumbling_counts(_events(spark, [("/x", -1), ("/x", 0)]), "1 hour")
    assert sorted(r.window_end for r in counts.collect()) == [0, H]


def test_panes_equal_direct_expansion(spark, sf_small):
    from logrank.plans import files

    events = files.file_events(spark, sf_small)
    paned = windows.sliding_counts(events, "1 hour", "5 minutes", panes=True)
    direct = windows.sliding_counts(events, "1 hour", "5 minutes", panes=False)
    assert paned.exceptAll(direct).count() == 0
    assert direct.exceptAll(paned).count() == 0
    total = paned.agg(F.sum("count")).first()[0]
    assert total == 12 * events.count()


def test_uneven_slide_without_panes(spark):
    counts = windows.sliding_counts(_events(spark, [("/x", 0)]), "10 minutes", "3 minutes")
    ends = sorted(r.window_end for r in counts.collect())
    assert ends == [180000, 360000, 540000]


def test_top_n_array_and_overall(spark):
    top = ranking.top_n(windows.tumbling_counts(_ties_input(spark), "1 hour"), 5)
    arrays = {r.window_end - T: [(x["count"], x.url) for x in r.top]
              for r in ranking.top_n_array(top).collect()}
    assert arrays[H] == [(3, "/a"), (2, "/c"), (2, "/b"), (1, "/f"), (1, "/e")]
    assert arrays[2 * H] == [(1, "/k")]
    overall = ranking.top_overall(windows.count_by_key(_ties_input(spark)), 3)
    assert [(r.rank, r.url, r["count"]) for r in overall.orderBy("rank").collect()] == [
        (1, "/a", 3), (2, "/c", 2), (3, "/b", 2)]


REPORT = (
    "时间：2020-07-23 09:00:00.0\n"
    "NO1: URL=/a 访问量=3\n"
    "NO2: URL=/c 访问量=2\n"
    "NO3: URL=/b 访问量=2\n"
    "NO4: URL=/f 访问量=1\n"
    "NO5: URL=/e 访问量=1\n"
)


def test_balanced_ranking_equals_window_ranking(spark, sf_small):
    from logrank.plans import files

    counts = files.sliding_url_counts(spark, sf_small)
    plain = ranking.rank_per_window(counts)
    for parts in (1, 13):
        balanced = ranking.rank_per_window_balanced(counts, partitions=parts)
        assert balanced.exceptAll(plain).count() == 0
        assert plain.exceptAll(balanced).count() == 0


def test_balanced_ranking_splits_a_hot_window(spark):
    # One window with 5000 keys and a few small ones: the big window must be
    # spread over several partitions and still get ranks 1..5000.
    rows = [(1, f"/u{i:05d}", i % 7) for i in range(5000)] + [(2, "/a", 1), (3, "/b", 2)]
    counts = spark.createDataFrame(rows, "window_end BIGINT, url STRING, count BIGINT")
    balanced = ranking.rank_per_window_balanced(counts, partitions=8)
    plain = ranking.rank_per_window(counts)
    assert sorted(balanced.collect()) == sorted(plain.collect())


def test_sliding_counts_stay_together_until_the_end(spark):
    """Windows with equal counts are one row, and few of them are spread out for a top N."""
    rows = [(f"/u{i:03d}", T + 1) for i in range(200)] + [("/u007", T + 2), ("/u007", T + 2 * H)]
    runs = windows.sliding_runs(_events(spark, rows), "1 hour", "5 minutes")
    assert runs.count() == 201
    assert ranking.top_runs(runs, 3).count() == 4
    counts = windows.sliding_counts(_events(spark, rows), "1 hour", "5 minutes", panes=False)
    got = ranking.top_n_sliding(runs, 3, "5 minutes")
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, ranking.top_n(counts, 3).collect()))
