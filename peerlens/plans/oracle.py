"""The DuckDB statements of the jobs' results, by query name."""

from __future__ import annotations

from peerlens.plans import comparison, competitor, own_channel, reports, warehouse
from peerlens.streaming import jobs


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the input tables registered as views."""
    return {
        "strategy_comparison": comparison.STRATEGY_COMPARISON_SQL,
        "comparison_report": comparison.COMPARISON_REPORT_SQL,
        "comparison_first_seen": comparison.COMPARISON_FIRST_SEEN_SQL,
        "responses_to_comparison": comparison.RESPONSES_TO_COMPARISON_SQL,
        "stack_segments": comparison.STACK_SEGMENTS_SQL,
        "self_summary": comparison.SELF_SUMMARY_SQL,
        "attach_own_audience": comparison.ATTACH_OWN_AUDIENCE_SQL,
        "normalize_by_audience": comparison.NORMALIZE_BY_AUDIENCE_SQL,
        "lift_vs_self": comparison.LIFT_VS_SELF_SQL,
        "type_columns": competitor.TYPE_COLUMNS_SQL,
        "normalize_durations": competitor.NORMALIZE_DURATIONS_SQL,
        "drop_non_records": competitor.DROP_NON_RECORDS_SQL,
        "dedup_first_seen": competitor.DEDUP_FIRST_SEEN_SQL,
        "dedup_per_segment": competitor.DEDUP_PER_SEGMENT_SQL,
        "clean_competitor": competitor.CLEAN_COMPETITOR_SQL,
        "latest_snapshot": competitor.LATEST_SNAPSHOT_SQL,
        "exclude_keywords": competitor.EXCLUDE_KEYWORDS_SQL,
        "match_segment_rules": competitor.MATCH_SEGMENT_RULES_SQL,
        "classify_video_type": competitor.CLASSIFY_VIDEO_TYPE_SQL,
        "competitor_cohort": competitor.COMPETITOR_COHORT_SQL,
        "competitor_segment": competitor.COMPETITOR_SEGMENT_SQL,
        "similar_scale_stats": competitor.SIMILAR_SCALE_STATS_SQL,
        "attach_peer_stats": competitor.ATTACH_PEER_STATS_SQL,
        "filter_genre": competitor.FILTER_GENRE_SQL,
        "genre_subset_stats": competitor.GENRE_SUBSET_STATS_SQL,
        "keyword_hit_rate": competitor.KEYWORD_HIT_RATE_SQL,
        "audience_profile": competitor.AUDIENCE_PROFILE_SQL,
        "segment_size_pivot": competitor.SEGMENT_SIZE_PIVOT_SQL,
        "assign_period": competitor.ASSIGN_PERIOD_SQL,
        "comparison_by_period": competitor.COMPARISON_BY_PERIOD_SQL,
        "channel_roster": competitor.CHANNEL_ROSTER_SQL,
        "segment_overlap": competitor.SEGMENT_OVERLAP_SQL,
        "competitor_weekly": competitor.COMPETITOR_WEEKLY_SQL,
        "channel_concentration": competitor.CHANNEL_CONCENTRATION_SQL,
        "analyst_handover": reports.ANALYST_HANDOVER_SQL,
        "competitor_view_history": reports.COMPETITOR_VIEW_HISTORY_SQL,
        "search_yield": reports.SEARCH_YIELD_SQL,
        "self_video_ranking": reports.SELF_VIDEO_RANKING_SQL,
        "views_vs_channel_norm": reports.VIEWS_VS_CHANNEL_NORM_SQL,
        "footage_bottleneck": reports.FOOTAGE_BOTTLENECK_SQL,
        "new_search_terms": reports.NEW_SEARCH_TERMS_SQL,
        "keep_dated_rows": own_channel.KEEP_DATED_ROWS_SQL,
        "derive_activity_metrics": own_channel.DERIVE_ACTIVITY_METRICS_SQL,
        "clean_self_daily": own_channel.CLEAN_SELF_DAILY_SQL,
        "clean_self_content": own_channel.CLEAN_SELF_CONTENT_SQL,
        "self_weekly": own_channel.SELF_WEEKLY_SQL,
        "latest_subscribers": own_channel.LATEST_SUBSCRIBERS_SQL,
        "null_audit": own_channel.NULL_AUDIT_SQL,
        "row_counts": warehouse.ROW_COUNTS_SQL,
        "refresh_warehouse": warehouse.REFRESH_WAREHOUSE_SQL,
        "refresh_table": warehouse.REFRESH_TABLE_SQL,
        "key_violations": warehouse.KEY_VIOLATIONS_SQL,
        "duplicate_keys": warehouse.DUPLICATE_KEYS_SQL,
        "cast_failures": warehouse.CAST_FAILURES_SQL,
        "duplicate_appends": warehouse.DUPLICATE_APPENDS_SQL,
        "stream_self_weekly": jobs.STREAM_SELF_WEEKLY_SQL,
        "stream_feed_from_responses": jobs.STREAM_FEED_FROM_RESPONSES_SQL,
    }
