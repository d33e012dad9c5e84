"""Small invented input tables with known results: a game 'Orbit', two own-channel
exports and a competitor feed covering the 60/61, 600/601 and 400/401 borders,
NULL against zero, repeated videos and totals lines. All content is made up for
the tests."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession

from peerlens.schemas import FEED_COLUMNS, SELF_CONTENT_COLUMNS, SELF_DAILY_COLUMNS

DAILY_CSV = """date_raw,views,watch_time_hours,subscribers_gained,subscribers_lost,engaged_views,impressions,impression_ctr,likes,shares,comments_added,channel_subscribers
2024-12-28,10,0.5,2,0,8,100,4.5,1,0,0,198
2024-12-29,20,1.2345,1,3,15,200,5.25,2,1,0,196
2024-12-30,30,0.0001,5,0,25,0,,3,0,1,201
2025-01-01,,,1,,,,,,,,
2025-01-13,5,0.25,0,0,4,50,2,0,0,0,
合計,65,1.9846,9,3,52,350,4.57,6,1,1,
"""

CONTENT_CSV = """video_id,title,published_at,duration_seconds,view_count,like_count,comment_count,shares,engaged_views,subscribers_gained,subscribers_lost,impressions,impression_ctr
合計,,,,2201,15,3,1,1740,5,2,3000,3.9
s1,first,"Sep 4, 2024",60,900,8,1,0,700,3,1,1000,4.5
s2,second,"Oct 14, 2024",30,701,,0,1,500,2,,800,3
s3,third,"Jan 2, 2025",61,500,6,2,0,450,0,0,900,5
s4,too long,"Jan 9, 2025",601,100,1,0,0,90,0,1,300,1
s5,draft,,,,,,,,,,,
,no id,"Jan 9, 2025",30,1,0,0,0,0,0,0,0,0
"""

COMPETITOR_CSV = '''video_id,title,published_at,channel_id,channel_title,channel_subscriber_count,view_count,like_count,comment_count,duration,strategy_segment,collected_at
v1,Orbit fast aim clip,2024-07-01,c1,One,400,1000,10,1,PT1M1S,own_strategy,2026-03-01T09:00:00
v2,"Orbit FAST flick, ""best""",2024-06-30,c2,Two,401,2001,,3,PT10M,own_strategy,2026-03-01T09:00:00
v3,Orbit 高速 aim,2023-01-05,c1,One,400,300,3,0,PT1M,own_strategy,2026-03-01T09:00:00
v4,Orbit fast aim on iPad,2023-02-01,c1,One,400,77,1,0,PT30S,own_strategy,2026-03-01T09:00:00
v5,Orbit fast aim stream,2023-03-01,c2,Two,401,88,1,0,PT10M1S,own_strategy,2026-03-01T09:00:00
v9,Orbit slow aim,2025-04-01,c4,Four,5000,1000,10,1,PT30S,own_strategy,2026-03-01T09:00:00
v1,Orbit fast aim clip,2024-07-01,c1,One,400,9999,10,1,PT1M1S,own_strategy,2026-03-02T09:00:00
v6,Orbit slow aim montage,2025-01-01,c3,Three,0,50,1,0,PT2M,mainstream,2026-03-02T09:00:00
v7,Orbit slow flick,2025-02-01,c4,Four,5000,7000,70,7,P0D,mainstream,2026-03-02T09:00:00
v8,Orbit slow aim removed,2025-03-01,c4,Four,5000,,,,,mainstream,2026-03-02T09:00:00
v9,Orbit slow aim,2025-04-01,c4,Four,5000,1000,10,1,PT30S,mainstream,2026-03-02T09:00:00
v1,Orbit fast aim clip,2024-07-01,c1,One,400,1000,10,1,PT1M1S,footage_search,2026-03-02T09:00:00
v10,,2025-05-01,c4,Four,5000,1,0,0,PT5S,mainstream,2026-03-02T09:00:00
'''

# (rule_id, role, segment, keyword)
RULES = [
    (1, "game", None, "Orbit"),
    (2, "topic", None, "Orbit"),
    (3, "attribute", "own_strategy", "fast"),
    (4, "attribute", "own_strategy", "高速"),
    (5, "attribute", "mainstream", "slow"),
    (6, "skill", None, "aim"),
    (7, "skill", None, "flick"),
    (8, "exclude", None, "pad"),
    (9, "exclude", None, "aimbot"),
    (10, "genre", None, "clip"),
    (11, "genre", None, "montage"),
    (12, "footage", "footage_search", "handcam"),
    (13, "period", "baseline", "2019-01-01/2024-06-30"),
    (14, "period", "active", "2024-07-01/2026-02-28"),
]


def _rows(text: str, layout: tuple[str, ...]) -> list[tuple]:
    reader = csv.DictReader(io.StringIO(text))
    out = []
    for rec in reader:
        out.append(tuple((rec.get(c) or None) for c in layout))
    return out


def _text_table(spark: SparkSession, rows: list[tuple], layout: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in layout))


def raw_daily(spark: SparkSession) -> DataFrame:
    return _text_table(spark, _rows(DAILY_CSV, SELF_DAILY_COLUMNS), SELF_DAILY_COLUMNS)


def raw_content(spark: SparkSession) -> DataFrame:
    return _text_table(spark, _rows(CONTENT_CSV, SELF_CONTENT_COLUMNS), SELF_CONTENT_COLUMNS)


def raw_competitor(spark: SparkSession) -> DataFrame:
    rows = _rows(COMPETITOR_CSV, FEED_COLUMNS)
    tagged = [r + ("feed-000.csv", i + 1) for i, r in enumerate(rows)]
    schema = ", ".join(f"`{c}` string" for c in FEED_COLUMNS) + ", source_file string, line_no bigint"
    return spark.createDataFrame(tagged, schema)


def rules_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RULES, "rule_id bigint, role string, segment string, keyword string")
