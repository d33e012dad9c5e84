"""Hand-written results of the analysts' tables and of exact medians. All rows are made up."""

import random
import statistics

from peerlens.config import KeywordRules
from peerlens.operators import reports
from peerlens.operators.medians import exact_medians
from tests.fixture_tables import RULES

COHORT = "video_id string, strategy_segment string, video_type string, title string, channel_id string, view_count bigint"


def test_medians_of_many_sizes(spark):
    draw = random.Random(5)
    groups = {f"g{n}": [draw.choice([-1, 1, 1]) * draw.randrange(10 ** draw.randrange(1, 12)) for _ in range(n)] for n in (1, 2, 3, 50, 501)}
    groups |= {None: [7, 7, 7, 8], "zero": [0, 0], "one value": [5] * 40}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in [*values, None]], "k string, v bigint")
    got = {r.k: (r.row_count, r.median, r.largest) for r in exact_medians(rows, ["k"], "v").collect()}
    assert got == {k: (len(v), float(statistics.median(v)), max(v)) for k, v in groups.items()}
    assert exact_medians(rows.where("v > 1e15"), ["k"], "v").count() == 0


def test_views_against_the_channel(spark):
    rows = [("a", 10), ("b", 30), ("c", None)]
    cohort = spark.createDataFrame([(v, "mainstream", "shorts", "t", "UC1", n) for v, n in rows] + [("d", "mainstream", "shorts", "t", None, 0)], COHORT)
    got = {r.video_id: (r.channel_video_count, r.channel_median_views, r.view_ratio) for r in reports.views_vs_channel_norm(cohort).collect()}
    assert got == {"a": (2, 20.0, 0.5), "b": (2, 20.0, 1.5), "d": (1, 0.0, None)}


def test_view_history_ignores_repeats_and_file_order(spark):
    lines = [("v", "t", "2026-03-03T12:00:00", "400"), ("v", "t", "2026-03-01T00:00:00", "100"), ("v", "t", "2026-03-01T00:00:00", "150"),
             ("v", None, "2026-03-02T00:00:00", "999"), ("v", "t", "2026-03-02T00:00:00", None), ("w", "t", "2026-03-01T00:00:00", "5")]
    raw = spark.createDataFrame(lines * 2, "video_id string, title string, collected_at string, view_count string")
    got = [(r.video_id, r.view_count, r.previous_view_count, r.views_gained, r.views_per_day)
           for r in reports.view_history(raw).orderBy("video_id", "collected_at").collect()]
    assert got == [("v", 150, None, None, None), ("v", 400, 150, 250, 100.0), ("w", 5, None, None, None)]


def test_search_yield(spark):
    def page(*videos):
        items = ",".join(f'{{"id": {{"videoId": "{v}"}}, "snippet": {{"title": "{t}"}}}}' for v, t in videos)
        return f'{{"items": [{items}]}}'

    first = ("own_strategy|x|p", 1, 1, "own_strategy", "t", page(("a", "Orbit fast aim"), ("b", "Orbit fast flick"), ("c", "orbit fast aim")))
    second = ("own_strategy|y|p", 2, 1, "own_strategy", "t", page(("a", "Orbit fast aim"), ("d", "Orbit fast aim iPad")))
    empty = ("mainstream|z|p", 3, 1, "mainstream", "t", page())
    pages = spark.createDataFrame([first, first, second, empty], "work_key string, work_seq bigint, page_no int, strategy_segment string, collected_at string, body string")
    got = {r[0]: tuple(r)[1:] for r in reports.search_yield(pages, KeywordRules.from_rows(RULES)).collect()}
    assert got == {"own_strategy|x|p": (1, 3, 2, 1), "own_strategy|y|p": (1, 2, 1, 0), "mainstream|z|p": (1, 0, 0, 0)}
