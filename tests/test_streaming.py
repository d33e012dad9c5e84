"""Incremental jobs over small landed files: each file once across runs, and final
results equal to the batch jobs whatever the batching."""

from __future__ import annotations

import csv as pycsv
import io
import json
import os
import uuid

import pytest

from peerlens.config import KeywordRules
from peerlens.operators import clean, cohort, dedup, marts
from peerlens.schemas import FEED_COLUMNS, RAW_COMPETITOR_COLUMNS, SELF_DAILY_COLUMNS
from peerlens.streaming import merge_table
from peerlens.streaming import jobs
from tests import fixture_tables as fx


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


class Landing:
    """A landing folder of feed files in ``source_file=`` folders, with line numbers."""

    def __init__(self, root: str):
        self.root = root
        self.clock = 1_000_000_000

    def land(self, source_file: str, lines: list[tuple]) -> None:
        folder = os.path.join(self.root, f"source_file={source_file}")
        os.makedirs(folder, exist_ok=True)
        buf = io.StringIO()
        w = pycsv.writer(buf, lineterminator="\n")
        w.writerow(list(FEED_COLUMNS) + ["line_no"])
        for i, line in enumerate(lines, start=1):
            w.writerow([("" if v is None else v) for v in line] + [i])
        path = os.path.join(folder, "part-0.csv")
        with open(path, "w", encoding="utf-8") as f:
            f.write(buf.getvalue())
        self.clock += 10
        os.utime(path, (self.clock, self.clock))


def feed_lines():
    return [r[:12] for r in fx._rows(fx.COMPETITOR_CSV, FEED_COLUMNS)]


@pytest.fixture()
def work(scratch):
    return str(scratch / f"stream-{uuid.uuid4().hex}")


def landed_files(work):
    """The worked example's feed split over four files, the last one late."""
    landing = Landing(f"{work}/landing")
    lines = feed_lines()
    landing.land("feed-001.csv", lines[0:4])
    landing.land("feed-002.csv", lines[4:7])
    landing.land("feed-003.csv", lines[7:10])
    landing.land("feed-004.csv", lines[10:])
    return landing


def raw_from(spark, work):
    lines = feed_lines()
    files = [("feed-001.csv", lines[0:4]), ("feed-002.csv", lines[4:7]), ("feed-003.csv", lines[7:10]),
             ("feed-004.csv", lines[10:])]
    data = [tuple(line) + (name, i) for name, chunk in files for i, line in enumerate(chunk, start=1)]
    schema = ", ".join(f"`{c}` string" for c in FEED_COLUMNS) + ", source_file string, line_no bigint"
    return spark.createDataFrame(data, schema)


def test_ingest_each_file_once_across_runs(spark, work):
    landing = Landing(f"{work}/landing")
    lines = feed_lines()
    landing.land("feed-001.csv", lines[0:6])
    landing.land("feed-002.csv", lines[6:9])
    target, checkpoint = f"{work}/raw", f"{work}/checkpoint"
    first = jobs.ingest_incremental(spark, landing.root, target, checkpoint, max_files_per_trigger=1)
    assert first.count() == 9
    assert jobs.ingest_incremental(spark, landing.root, target, checkpoint).count() == 9
    landing.land("feed-003.csv", lines[9:])
    final = jobs.ingest_incremental(spark, landing.root, target, checkpoint, max_files_per_trigger=1)
    assert final.columns == list(RAW_COMPETITOR_COLUMNS)
    expected = [tuple(line) + (f, i) for f, chunk in
                [("feed-001.csv", lines[0:6]), ("feed-002.csv", lines[6:9]), ("feed-003.csv", lines[9:])]
                for i, line in enumerate(chunk, start=1)]
    assert rows(final) == sorted(expected, key=str)


@pytest.mark.parametrize("per_batch", [1, 3])
def test_stream_first_seen_equals_batch(spark, work, per_batch):
    landed_files(work)
    out = jobs.stream_first_seen(spark, f"{work}/landing", f"{work}/out", f"{work}/cp", per_batch)
    assert rows(out) == rows(dedup.dedup_first_seen(raw_from(spark, work)), out.columns)
    again = jobs.stream_first_seen(spark, f"{work}/landing", f"{work}/out", f"{work}/cp", per_batch)
    assert again.count() == out.count()


@pytest.mark.parametrize("per_batch", [1, 4])
def test_stream_segment_stats_equals_batch(spark, work, per_batch):
    landed_files(work)
    rules = KeywordRules.from_table(fx.rules_table(spark))
    out = jobs.stream_segment_stats(spark, f"{work}/landing", f"{work}/mart", f"{work}/cp", rules, per_batch)
    expected = marts.competitor_segment(cohort.competitor_cohort(clean.clean_competitor(raw_from(spark, work)), rules))
    assert rows(out) == rows(expected, out.columns)


@pytest.mark.parametrize("per_batch", [1, 2])
def test_snapshot_merge_equals_latest_snapshot(spark, work, per_batch):
    landed_files(work)
    out = jobs.upsert_competitor_snapshot(spark, f"{work}/landing", f"{work}/snap", f"{work}/cp", per_batch)
    assert rows(out) == rows(clean.latest_snapshot(raw_from(spark, work)), out.columns)


def test_stream_self_weekly_takes_late_days(spark, work):
    import pyarrow as pa
    import pyarrow.parquet as pq

    daily = fx.raw_daily(spark).collect()
    landing = f"{work}/daily"
    os.makedirs(landing)
    # The newest days land first and the oldest ones months later.
    for i, chunk in enumerate([daily[3:], daily[:3]]):
        table = pa.table({c: [r[c] for r in chunk] for c in SELF_DAILY_COLUMNS})
        path = f"{landing}/part-{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_000_000_000 + i, 1_000_000_000 + i))
    out = jobs.stream_self_weekly(spark, landing, f"{work}/weekly", f"{work}/cp", 1)
    assert rows(out) == rows(marts.self_weekly(clean.clean_self_daily(fx.raw_daily(spark))), out.columns)


def _forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit record, as if the driver died after the sink wrote
    a batch but before the stream recorded it; the restart replays that batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def test_ingest_replayed_batch_is_not_repeated(spark, work):
    landed_files(work)
    target, checkpoint = f"{work}/raw", f"{work}/cp"
    first = rows(jobs.ingest_incremental(spark, f"{work}/landing", target, checkpoint, 1))
    _forget_last_commit(checkpoint)
    again = rows(jobs.ingest_incremental(spark, f"{work}/landing", target, checkpoint, 1))
    assert again == first and len(first) == 13


def test_first_seen_replayed_batch_is_not_repeated(spark, work):
    landed_files(work)
    out, checkpoint = f"{work}/out", f"{work}/cp"
    first = rows(jobs.stream_first_seen(spark, f"{work}/landing", out, checkpoint, 1))
    _forget_last_commit(checkpoint)
    again = rows(jobs.stream_first_seen(spark, f"{work}/landing", out, checkpoint, 1))
    assert again == first


def test_snapshot_replayed_batch_changes_nothing(spark, work):
    landed_files(work)
    snap, checkpoint = f"{work}/snap", f"{work}/cp"
    first = rows(jobs.upsert_competitor_snapshot(spark, f"{work}/landing", snap, checkpoint, 1))
    _forget_last_commit(checkpoint)
    again = rows(jobs.upsert_competitor_snapshot(spark, f"{work}/landing", snap, checkpoint, 1))
    assert again == first


def test_seen_videos_are_kept_in_the_checkpoint_not_in_the_output(spark, work):
    landing, lines = Landing(f"{work}/landing"), feed_lines()
    landing.land("feed-001.csv", lines[0:4])
    first = jobs.stream_first_seen(spark, landing.root, f"{work}/out", f"{work}/cp")
    landing.land("feed-002.csv", lines[0:4] + lines[4:])
    later = jobs.stream_first_seen(spark, landing.root, f"{work}/other", f"{work}/cp")
    assert {r.video_id for r in first.collect()} == {"v1", "v2", "v3", "v4"}
    assert {r.video_id for r in later.collect()} == {"v5", "v6", "v7", "v8", "v9", "v10"}


def test_segment_stats_replayed_batch_counts_once(spark, work):
    landed_files(work)
    rules = KeywordRules.from_table(fx.rules_table(spark))
    run = lambda: rows(jobs.stream_segment_stats(spark, f"{work}/landing", f"{work}/mart", f"{work}/cp", rules, 1))
    first = run()
    _forget_last_commit(f"{work}/cp")
    assert run() == first


def test_segment_stats_keep_no_titles_in_the_state(spark, work):
    landed_files(work)
    rules = KeywordRules.from_table(fx.rules_table(spark))
    jobs.stream_segment_stats(spark, f"{work}/landing", f"{work}/mart", f"{work}/cp", rules, 2)
    state = spark.read.format("statestore").load(f"{work}/cp")
    assert "title" not in state.schema.simpleString()
    assert {r.strategy_segment for r in state.select("key.strategy_segment").collect()} == {"own_strategy", "mainstream"}


@pytest.mark.parametrize("column, value", [("collected_at", "yesterday"), ("duration", "ten minutes")])
def test_segment_stats_check_the_first_line_of_each_video(spark, work, column, value):
    """The malformed values and the title that no rule matches are made up for the test."""
    rules = KeywordRules.from_table(fx.rules_table(spark))
    landing, good = Landing(f"{work}/landing"), list(feed_lines()[0])
    run = lambda: rows(jobs.stream_segment_stats(spark, landing.root, f"{work}/mart", f"{work}/cp", rules))
    bad = list(good)
    bad[FEED_COLUMNS.index(column)], bad[FEED_COLUMNS.index("title")] = value, "no keyword"
    landing.land("feed-001.csv", [good])
    first = run()
    landing.land("feed-002.csv", [bad])
    assert run() == first
    landing.land("feed-003.csv", [["new", *bad[1:]]])
    with pytest.raises(Exception, match="malformed"):
        run()


def test_weekly_totals_replayed_batch_counts_once(spark, work):
    fx.raw_daily(spark).repartition(3).write.parquet(f"{work}/daily")
    run = lambda: rows(jobs.stream_self_weekly(spark, f"{work}/daily", f"{work}/weekly", f"{work}/cp", 1))
    first = run()
    _forget_last_commit(f"{work}/cp")
    assert run() == first == rows(marts.self_weekly(clean.clean_self_daily(fx.raw_daily(spark))))


def test_snapshot_rewrites_only_touched_buckets(spark, work):
    landing, lines = Landing(f"{work}/landing"), feed_lines()
    landing.land("feed-001.csv", lines)
    run = lambda: jobs.upsert_competitor_snapshot(spark, landing.root, f"{work}/snap", f"{work}/cp", buckets=16)
    versions = lambda: sorted(os.path.relpath(folder, f"{work}/snap/snapshot/rows") for folder, _, names in os.walk(f"{work}/snap/snapshot/rows")
                              if any(n.endswith(".parquet") for n in names))
    assert run().count() == 11
    before = versions()
    changed = list(lines[0])
    changed[6], changed[11] = "123456", "2026-04-01T00:00:00"
    landing.land("feed-002.csv", [tuple(changed)])
    after = run()
    assert {(r.video_id, r.view_count) for r in after.where("strategy_segment = 'own_strategy' and video_id in ('v1', 'v2')").collect()} == {("v1", 123456), ("v2", 2001)}
    assert after.count() == 11 and len(before) > 4
    assert set(before) < set(versions()) and len(versions()) == len(before) + 1


def test_feed_from_responses_reads_only_touched_ranges(spark, work):
    schema = "work_key string, work_seq bigint, page_no int, strategy_segment string, collected_at string, body string"
    kinds = ("search", "videos", "channels")

    def land(seq: int) -> None:
        video = {"id": {"videoId": f"v{seq}"}, "snippet": {"channelId": "c", "title": "Orbit", "publishedAt": "2026-01-01T00:00:00Z"}}
        items = {"search": [video], "videos": [{"id": f"v{seq}", "statistics": {"viewCount": "7"}, "contentDetails": {"duration": "PT5S"}}],
                 "channels": [{"id": "c", "statistics": {"subscriberCount": "3"}}]}
        for kind in kinds:
            row = (f"mainstream|q|{seq}", seq, 1, "mainstream", "2026-03-01T00:00:00", json.dumps({"items": items[kind]}))
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{work}/{kind}")

    def run():
        out = jobs.stream_feed_from_responses(spark, *[f"{work}/{kind}" for kind in kinds], f"{work}/feed", f"{work}/cp", ("Orbit",), 1)
        return sorted((r.video_id, r.view_count, r.channel_subscriber_count) for r in out.collect())

    land(1)
    assert run() == [("v1", 7, 3)]
    _forget_last_commit(f"{work}/cp")
    assert run() == [("v1", 7, 3)]
    # A page file that cannot be read lies in the first search's range; made up for this test.
    with open(f"{work}/feed/pages/batch_id=0/searches=0/part-broken.parquet", "w") as file:
        file.write("not a table")
    land(5 * jobs.SEARCHES_PER_RANGE)
    assert run() == [("v1", 7, 3), ("v5000", 7, 3)]
    land(2)
    with pytest.raises(Exception):
        run()


def test_changes_take_no_file_per_bucket(spark, tmp_path):
    root = str(tmp_path / "table")
    for version, value in enumerate("ab"):
        rows = spark.createDataFrame([(i, value) for i in range(40)], "id int, value string").coalesce(1)
        merge_table.merge_rows(root, version, rows, ["id"], ["value"], 16)
        assert len(list((tmp_path / "table" / "changes").rglob(f"batch_id={version}/**/*.parquet"))) <= 8
    assert {tuple(r)[:2] for r in merge_table.merged_rows(spark, root).select("id", "value").collect()} == {(i, "b") for i in range(40)}
