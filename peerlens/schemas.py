"""Column layouts of the raw feeds and the clean and mart tables."""

from __future__ import annotations

# The 12-column competitor feed, in file order.
FEED_COLUMNS = (
    "video_id", "title", "published_at", "channel_id", "channel_title",
    "channel_subscriber_count", "view_count", "like_count", "comment_count",
    "duration", "strategy_segment", "collected_at",
)
# The legacy 13-column layout carries a retired flag before collected_at.
LEGACY_FEED_COLUMNS = FEED_COLUMNS[:11] + ("has_footage",) + FEED_COLUMNS[11:]
# Landing position of a raw line: its file, and its data line from 1.
ARRIVAL_COLUMNS = ("source_file", "line_no")
RAW_COMPETITOR_COLUMNS = FEED_COLUMNS + ARRIVAL_COLUMNS

# The own channel's daily export, 34 text columns in export order.
SELF_DAILY_COLUMNS = (
    "date_raw", "core_viewers", "engaged_views", "channel_subscribers", "avg_playback_pct",
    "videos_added", "videos_published", "impressions", "impression_ctr", "retention_pct",
    "unique_viewers", "avg_views_per_viewer", "new_viewers", "returning_viewers",
    "light_viewers", "subscribers_gained", "subscribers_lost", "likes", "dislikes",
    "like_rate_pct", "shares", "comments_added", "card_clicks", "card_impressions",
    "card_ctr", "teaser_clicks", "teaser_impressions", "teaser_ctr", "endscreen_clicks",
    "endscreen_impressions", "endscreen_ctr", "views", "watch_time_hours",
    "avg_view_duration",
)

# The own channel's per-video export, 20 text columns.
SELF_CONTENT_COLUMNS = (
    "video_id", "title", "published_at", "duration_seconds", "subscribers_gained",
    "subscribers_lost", "like_count", "dislike_count", "like_rate_pct", "shares",
    "comment_count", "engaged_views", "avg_playback_pct", "retention_pct", "view_count",
    "watch_time_hours", "channel_subscribers", "avg_view_duration", "impressions",
    "impression_ctr",
)

CLEAN_COMPETITOR_COLUMNS = (
    "video_id", "title", "published_at", "channel_id", "channel_title",
    "channel_subscriber_count", "view_count", "like_count", "comment_count",
    "duration_seconds", "strategy_segment", "collected_at",
)
CLEAN_SELF_DAILY_COLUMNS = (
    "date", "views", "watch_time_minutes", "subscribers_net", "engaged_views",
    "impressions", "impression_ctr", "likes", "shares", "comments_added",
)
CLEAN_SELF_CONTENT_COLUMNS = (
    "video_id", "title", "published_at", "duration_seconds", "view_count", "like_count",
    "comment_count", "shares", "engaged_views", "subscribers_net", "impressions",
    "impression_ctr",
)
COMPARISON_COLUMNS = (
    "segment", "video_type", "avg_view_count", "avg_like_count", "avg_comment_count",
    "avg_duration_seconds", "video_count", "avg_channel_subscriber_count",
    "normalized_avg_view_count", "similar_scale_avg_view_count", "similar_scale_video_count",
)

# Keys of the clean and mart tables.
TABLE_KEYS = {
    "clean.self_daily": ("date",),
    "clean.self_content": ("video_id",),
    "clean.competitor": ("video_id", "strategy_segment"),
    "mart.self_weekly": ("week_start",),
    "mart.competitor_segment": ("strategy_segment", "video_type"),
    "mart.strategy_comparison": ("segment", "video_type"),
}


def feed_schema_ddl(columns: tuple[str, ...] = FEED_COLUMNS) -> str:
    """An all-text DDL schema for the given feed columns."""
    return ", ".join(f"`{c}` string" for c in columns)
