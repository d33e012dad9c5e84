"""Hand-written results for values at the edges of the rules. All rows are made up."""

import os
import time

import pytest
from pyspark.sql import functions as F

from peerlens.config import KeywordRules
from peerlens.functions.durations import iso_duration_seconds
from peerlens.functions.typing import is_valid
from peerlens.operators import clean, reports
from peerlens.schemas import RAW_COMPETITOR_COLUMNS
from peerlens.streaming import sources
from peerlens.streaming.batches import run_available


def test_long_numbers(spark):
    df = spark.createDataFrame([("PT0000000000000005S", "00000000000000000000005"), ("PT99999999999999999999S", "99999999999999999999")], "d string, n string")
    assert [r[0] for r in df.select(iso_duration_seconds("d", "null")).collect()] == [5, None]
    assert [r[0] for r in df.select(is_valid("n", "integer")).collect()] == [True, False]
    with pytest.raises(Exception, match="malformed duration"):
        df.select(iso_duration_seconds("d")).collect()


def test_clean_competitor_keeps_every_titled_line(spark):
    row = ("合計", "t", "2024-01-01", "UC1", "", "1", "2", "3", "4", "PT5S", "mainstream", "2026-03-01T00:00:00", "f", 1)
    raw = spark.createDataFrame([row], ", ".join(f"{c} string" for c in RAW_COMPETITOR_COLUMNS[:-1]) + ", line_no bigint")
    got = clean.clean_competitor(raw).first()
    assert (got.video_id, got.channel_title, got.duration_seconds) == ("合計", None, 5)
    assert clean.drop_non_records(raw).count() == 0


def test_empty_segment_id_and_title(spark):
    def line(video, title, segment, views, number):
        return (video, title, "2024-01-01", "UC1", "c", "1", views, "3", "4", "PT5S", segment, f"2026-03-0{number}T00:00:00", "f", number)

    rows = [line("a", "t", "", "10", 1), line("a", "t", None, "20", 2), line("", "t", "mainstream", "30", 3), line("b", "", "mainstream", "40", 4), line("b", " ", "mainstream", "50", 5)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COMPETITOR_COLUMNS[:-1]) + ", line_no bigint")
    values = lambda df: sorted((r.video_id, r.strategy_segment or "-", r.view_count) for r in df.collect())
    assert values(clean.clean_competitor(raw)) == [("a", "-", 10), ("b", "mainstream", 50)]
    assert values(clean.latest_snapshot(raw)) == [("a", "-", 20), ("b", "mainstream", 50)]
    history = reports.view_history(raw).orderBy("video_id", "collected_at").collect()
    assert [(r.video_id, r.view_count, r.views_gained, r.views_per_day) for r in history] == [("a", 10, None, None), ("a", 20, 10, 10.0), ("b", 50, None, None)]


def test_footage_keyword_without_segment():
    assert KeywordRules.from_rows([(1, "footage", None, "clip"), (2, "footage", "footage_search", "cam")]).footage_keywords() == ("clip", "cam")


def test_old_files_still_arrive_once(spark, tmp_path):
    def land(value, days_ago):
        folder = tmp_path / f"new{value}"
        spark.range(value, value + 1).coalesce(1).write.parquet(str(folder))
        (tmp_path / "landing").mkdir(exist_ok=True)
        target = tmp_path / "landing" / f"{value}.parquet"
        next(folder.glob("part-*")).rename(target)
        os.utime(target, (time.time() - days_ago * 86_400,) * 2)

    def ingest():
        stream = sources.parquet_file_stream(spark, str(tmp_path / "landing"), "id bigint", 1)
        run_available(stream.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "checkpoint"))
        return sorted(r.id for r in spark.read.parquet(str(tmp_path / "out")).select(F.col("id")).collect())

    land(1, 0)
    assert ingest() == [1]
    land(2, 30)
    assert ingest() == [1, 2] == ingest()
