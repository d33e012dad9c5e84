"""Laws of the jobs: idempotent dedup, partitioning independence, weekly sums,
the fused comparison aggregate, approximation bounds, and plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from peerlens.operators import analysis, clean, cohort, dedup, marts
from peerlens.plans import comparison, competitor, inputs, warehouse


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_dedup_is_idempotent_and_ignores_partitioning(spark, odd_folder):
    raw = inputs.raw_competitor(spark, odd_folder)
    once = dedup.dedup_first_seen(raw)
    assert rows(dedup.dedup_first_seen(once)) == rows(once)
    shuffled = raw.repartition(13, F.rand(3))
    assert rows(dedup.dedup_first_seen(shuffled)) == rows(once)
    per_seg = dedup.dedup_per_segment(raw)
    assert rows(dedup.dedup_per_segment(per_seg)) == rows(per_seg)
    assert rows(dedup.dedup_per_segment(raw.repartition(5, "line_no"))) == rows(per_seg)


def test_weekly_sums_equal_daily_sums(spark, small_folder):
    daily = inputs.clean_self_daily_of(spark, small_folder)
    weekly = marts.self_weekly(daily)
    day = daily.agg(F.sum("views"), F.sum("watch_time_minutes"), F.sum("likes")).first()
    week = weekly.agg(F.sum("total_views"), F.sum("total_watch_time_minutes"), F.sum("total_likes")).first()
    assert tuple(day) == tuple(week)
    assert weekly.where(F.dayofweek("week_start") != 2).count() == 0


def test_fused_peer_stats_equal_join_of_two_aggregates(spark, odd_folder):
    comparable = inputs.cohort_of(spark, odd_folder)
    fused = marts.segment_peer_stats(comparable).select(
        "strategy_segment", "video_type", "avg_view_count", "video_count",
        "similar_scale_avg_view_count", "similar_scale_video_count")
    joined = marts.attach_peer_stats(marts.competitor_segment(comparable), marts.similar_scale_stats(comparable))
    joined = joined.select(*fused.columns)
    assert rows(fused) == rows(joined)


def test_accumulated_segment_mart_equals_direct_one(spark, odd_folder):
    comparable = inputs.cohort_of(spark, odd_folder)
    halves = comparable.randomSplit([0.5, 0.5], seed=11)
    acc = marts.segment_accumulators(halves[0]).unionByName(marts.segment_accumulators(halves[1]))
    merged = marts.segment_from_accumulators(marts.merge_accumulators(acc))
    assert rows(merged) == rows(marts.competitor_segment(comparable))


def test_approx_distinct_channels_within_five_percent(spark, odd_folder):
    comparable = inputs.cohort_of(spark, odd_folder)
    exact = {(r.strategy_segment, r.video_type): r.n for r in
             comparable.groupBy("strategy_segment", "video_type").agg(F.count_distinct("channel_id").alias("n")).collect()}
    for r in analysis.approx_distinct_channels(comparable).collect():
        e = exact[(r.strategy_segment, r.video_type)]
        assert abs(r.channel_count - e) <= 0.05 * e


def test_approx_median_rank_within_one_percent(spark, odd_folder):
    clean_rows = inputs.clean_competitor_of(spark, odd_folder)
    values = {}
    for r in clean_rows.where(F.col("channel_subscriber_count").isNotNull()).select(
            "strategy_segment", "channel_subscriber_count").collect():
        values.setdefault(r.strategy_segment, []).append(r.channel_subscriber_count)
        values.setdefault(None, []).append(r.channel_subscriber_count)
    for r in analysis.approx_audience_profile(clean_rows).collect():
        vs = sorted(values[r.strategy_segment])
        n = len(vs)
        assert r.video_count == n and r.max_subscribers == vs[-1]
        ranks = [i for i, v in enumerate(vs) if v == r.median_subscribers]
        assert ranks, "approximate median must be a present value"
        middle = (n - 1) / 2
        assert min(abs(i - middle) for i in ranks) <= 0.01 * n + 1


def test_exact_median_matches_brute_force(spark, odd_folder):
    import statistics

    clean_rows = inputs.clean_competitor_of(spark, odd_folder)
    got = {r.strategy_segment: r.median_subscribers for r in analysis.audience_profile(clean_rows).collect()}
    values = {}
    for r in clean_rows.where(F.col("channel_subscriber_count").isNotNull()).collect():
        values.setdefault(r.strategy_segment, []).append(r.channel_subscriber_count)
        values.setdefault(None, []).append(r.channel_subscriber_count)
    for seg, vs in values.items():
        assert got[seg] == float(statistics.median(vs))


def _plan_text(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_comparison_plan_scans_feed_once_and_stays_in_the_jvm(spark, small_folder):
    plan = _plan_text(comparison.strategy_comparison(spark, small_folder))
    assert plan.count("raw_competitor.parquet]") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_segment_filter_reaches_the_scan(spark, small_folder):
    df = competitor.competitor_segment(spark, small_folder)
    plan = _plan_text(df)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("In(strategy_segment" in line for line in pushed)


def test_cohort_never_relabels_segments(spark, odd_folder):
    clean_rows = inputs.clean_competitor_of(spark, odd_folder)
    rules = inputs.keyword_rules(spark, odd_folder)
    chosen = cohort.competitor_cohort(clean_rows, rules)
    joined = chosen.join(clean_rows.select("video_id", "strategy_segment"), ["video_id", "strategy_segment"], "left_anti")
    assert joined.count() == 0
    assert chosen.where(~F.col("strategy_segment").isin("own_strategy", "mainstream")).count() == 0
    assert clean.clean_competitor(inputs.raw_competitor(spark, odd_folder)).count() == clean_rows.count()


def test_duplicate_appends_on_invented_files(spark):
    from peerlens.operators.quality import duplicate_appends
    from peerlens.schemas import FEED_COLUMNS

    def line(vid, views):
        return (vid, f"title {vid}", "2024-01-01", "UCx", "ch", "10", views, "1", "0", "PT1S",
                "own_strategy", "2026-03-01T00:00:00")

    base = [line("a", "1"), line("b", None), line("c", "3")]
    files = {
        "f1": base,
        "f2": base,                                   # a repeat of f1
        "f3": [base[0], line("b", "2"), base[2]],     # NULL against a value: not a repeat
        "f4": [base[1], base[0], base[2]],            # same lines, another order: not a repeat
        "f5": base,                                   # repeats f1 (and f2); f1 is the earliest
        "f6": base[:2],                               # shorter: not a repeat
    }
    rows = [l + (f, i) for f, ls in files.items() for i, l in enumerate(ls, start=1)]
    schema = ", ".join(f"`{c}` string" for c in FEED_COLUMNS) + ", source_file string, line_no bigint"
    raw = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in duplicate_appends(raw).collect())
    assert got == [("f2", "f1", 3), ("f5", "f1", 3)]


def test_duplicate_appends_shuffles_no_line(spark, small_folder):
    plan = _plan_text(warehouse.duplicate_appends(spark, small_folder))
    exchanges = [step for step in plan.split("\n\n") if "Exchange" in step.strip().partition("\n")[0] and "Input" in step]
    assert exchanges and not any("title" in step or "line_no" in step for step in exchanges)


def test_dedup_reduces_before_its_shuffle(spark, small_folder):
    plan = _plan_text(competitor.clean_competitor(spark, small_folder))
    physical = plan.split("== Physical Plan ==")[-1]
    assert "partial_min(struct(source_file" in physical
    assert physical.count("Arguments: hashpartitioning(video_id") == 1
    assert physical.count("Arguments: hashpartitioning(") == 1
    # A narrow sample scan may be spread round-robin first; nothing else shuffles.
    exchanges = sum(1 for line in physical.splitlines() if line.strip().startswith("+- Exchange"))
    assert exchanges - physical.count("Arguments: RoundRobinPartitioning") == 1
    assert "Window" not in physical
