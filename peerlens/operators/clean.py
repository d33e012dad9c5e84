"""Raw text feeds to typed clean tables.

Every function here maps rows independently except the dedup in
``clean_competitor``; they run inside the scan's whole-stage-codegen span.

Typing is two steps. With ``on_error="fail"`` (the default) one filter checks
every typed column of every kept line and fails the job on the first malformed
value; the projection then casts text that is known to be valid. The check is a
filter, so it stays in the plan even when a downstream job reads only a few
columns and Catalyst prunes the rest of the projection. With ``on_error="null"``
there is no filter and malformed values become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.config import TOTALS_LABEL
from peerlens.functions.durations import (
    duration_seconds_checked,
    duration_seconds_or_null,
    is_valid_duration,
    iso_duration_seconds,
)
from peerlens.functions.typing import (
    blank_to_null,
    DATE_SHAPE,
    ON_ERROR_MODES,
    cast_checked,
    cast_or_null,
    is_valid,
    require_all_valid,
)
from peerlens.operators.dedup import dedup_per_segment, keep_extreme
from peerlens.schemas import CLEAN_COMPETITOR_COLUMNS, CLEAN_SELF_CONTENT_COLUMNS, CLEAN_SELF_DAILY_COLUMNS

COUNTER_COLUMNS = ("channel_subscriber_count", "view_count", "like_count", "comment_count")
ARRIVAL_ORDER = ("source_file", "line_no")

# Typed feed columns and the kind of text each one holds.
TYPED_KINDS = {
    "published_at": "date",
    "collected_at": "timestamp",
    "channel_subscriber_count": "integer",
    "view_count": "integer",
    "like_count": "integer",
    "comment_count": "integer",
}

# Typed columns of the own channel's exports: source column -> (kind, decimal type).
DAILY_KINDS = {
    "date_raw": ("date", None),
    "views": ("integer", None),
    "watch_time_hours": ("decimal", "decimal(24,10)"),
    "subscribers_gained": ("integer", None),
    "subscribers_lost": ("integer", None),
    "engaged_views": ("integer", None),
    "impressions": ("integer", None),
    "impression_ctr": ("decimal", "decimal(18,6)"),
    "likes": ("integer", None),
    "shares": ("integer", None),
    "comments_added": ("integer", None),
}
CONTENT_KINDS = {
    "published_at": ("month_day_year", None),
    "duration_seconds": ("integer", None),
    "view_count": ("integer", None),
    "like_count": ("integer", None),
    "comment_count": ("integer", None),
    "shares": ("integer", None),
    "engaged_views": ("integer", None),
    "subscribers_gained": ("integer", None),
    "subscribers_lost": ("integer", None),
    "impressions": ("integer", None),
    "impression_ctr": ("decimal", "decimal(18,6)"),
}


def _mode(on_error: str) -> bool:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    return on_error == "fail"


def _validated(df: DataFrame, kinds: dict[str, tuple[str, str | None]], on_error: str,
               durations: tuple[str, ...] = ()) -> DataFrame:
    """``df``, failing the job on a malformed value in any typed column when strict.

    One condition covers every column, so each row pays for a single branch.
    """
    if not _mode(on_error):
        return df
    checks = [(c, F.col(c), is_valid(c, kind, dtype or "decimal(18,6)")) for c, (kind, dtype) in kinds.items()]
    checks += [(c, F.col(c), is_valid_duration(c)) for c in durations]
    return df.where(require_all_valid(checks))


def _caster(on_error: str):
    strict = _mode(on_error)

    def cast(c: str, kind: str, dtype: str | None = None) -> Column:
        dt = dtype or "decimal(18,6)"
        return cast_checked(c, kind, dt) if strict else cast_or_null(c, kind, dt)

    return cast


def keep_dated_rows(df: DataFrame, col: str = "date_raw") -> DataFrame:
    """Rows whose text is exactly 'YYYY-MM-DD' in ASCII digits.

    Tests the shape only: '2024-02-30' passes here and fails when typed.
    """
    return df.where(F.col(col).rlike(DATE_SHAPE))


def drop_non_records(
    df: DataFrame,
    required: tuple[str, ...] = ("video_id", "title"),
    id_col: str = "video_id",
    total_label: str | None = TOTALS_LABEL,
) -> DataFrame:
    """Drop lines missing a required field (NULL or empty) and, if it has a label, the totals line."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(""))
    return df.where(cond if total_label is None else cond & (F.col(id_col) != F.lit(total_label)))


def type_columns(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Type the competitor feed: dates, a naive timestamp and 64-bit counters.

    Empty text is NULL. Other columns, the duration text included, are unchanged.
    A malformed value fails the job, or becomes NULL with ``on_error="null"``.
    """
    kinds = {c: (k, None) for c, k in TYPED_KINDS.items()}
    cast = _caster(on_error)
    checked = _validated(raw, kinds, on_error)
    return checked.select(
        *[cast(c, TYPED_KINDS[c]).alias(c) if c in TYPED_KINDS else F.col(c) for c in raw.columns]
    )


def normalize_durations(df: DataFrame, col: str = "duration", out: str = "duration_seconds",
                        on_error: str = "fail") -> DataFrame:
    """Add ``out``: the ISO 8601 duration in ``col`` as whole seconds."""
    return df.withColumn(out, iso_duration_seconds(col, on_error))


def _net_and_minutes(cast) -> dict[str, Column]:
    return {
        "subscribers_net": cast("subscribers_gained", "integer") - cast("subscribers_lost", "integer"),
        "watch_time_minutes": F.round(cast("watch_time_hours", "decimal", "decimal(24,10)") * F.lit(60), 2)
        .cast("decimal(18,2)"),
    }


def derive_activity_metrics(df: DataFrame, on_error: str = "fail") -> DataFrame:
    """Add net subscribers and, where hours are present, watch minutes.

    ``subscribers_net`` = gained - lost, NULL if either is NULL or blank.
    ``watch_time_minutes`` = hours x 60 rounded half away from zero to 2 places,
    per row, so weekly sums add already rounded days.
    """
    kinds = {c: DAILY_KINDS[c] for c in ("subscribers_gained", "subscribers_lost", "watch_time_hours")
             if c in df.columns}
    derived = _net_and_minutes(_caster(on_error))
    if "watch_time_hours" not in df.columns:
        derived.pop("watch_time_minutes")
    checked = _validated(df, kinds, on_error)
    return checked.select("*", *[v.alias(k) for k, v in derived.items()])


def clean_self_daily(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """The daily export as one typed row per dated line.

    The totals line and other undated lines drop out; an impossible date fails. A
    repeated date is kept, for the warehouse's key check to refuse.
    """
    cast = _caster(on_error)
    dated = _validated(keep_dated_rows(raw), DAILY_KINDS, on_error)
    derived = _net_and_minutes(cast)
    return dated.select(
        cast("date_raw", "date").alias("date"),
        cast("views", "integer").alias("views"),
        derived["watch_time_minutes"].alias("watch_time_minutes"),
        derived["subscribers_net"].alias("subscribers_net"),
        cast("engaged_views", "integer").alias("engaged_views"),
        cast("impressions", "integer").alias("impressions"),
        cast("impression_ctr", "decimal", "decimal(18,6)").alias("impression_ctr"),
        cast("likes", "integer").alias("likes"),
        cast("shares", "integer").alias("shares"),
        cast("comments_added", "integer").alias("comments_added"),
    ).select(*CLEAN_SELF_DAILY_COLUMNS)


def clean_self_content(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """The per-video export as one typed row per video.

    Drops the totals line and lines without an id; draft lines stay with NULLs.
    Publish dates read like 'Sep 4, 2024'.
    """
    cast = _caster(on_error)
    kept = _validated(drop_non_records(raw, required=("video_id",)), CONTENT_KINDS, on_error)
    return kept.select(
        F.col("video_id"),
        F.col("title"),
        cast("published_at", "month_day_year").alias("published_at"),
        cast("duration_seconds", "integer").alias("duration_seconds"),
        cast("view_count", "integer").alias("view_count"),
        cast("like_count", "integer").alias("like_count"),
        cast("comment_count", "integer").alias("comment_count"),
        cast("shares", "integer").alias("shares"),
        cast("engaged_views", "integer").alias("engaged_views"),
        (cast("subscribers_gained", "integer") - cast("subscribers_lost", "integer")).alias("subscribers_net"),
        cast("impressions", "integer").alias("impressions"),
        cast("impression_ctr", "decimal", "decimal(18,6)").alias("impression_ctr"),
    ).select(*CLEAN_SELF_CONTENT_COLUMNS)


def typed_competitor_lines(raw: DataFrame, on_error: str = "fail",
                           order: tuple[str, ...] = ARRIVAL_ORDER,
                           keep: tuple[str, ...] | None = None) -> DataFrame:
    """Record lines of the feed, typed, with duration seconds and the ``order`` columns.

    ``keep`` narrows the clean columns returned; every typed column is still
    checked on every line when ``on_error`` is ``fail``, so a narrow read fails
    exactly where the full one does.
    """
    strict = _mode(on_error)
    kinds = {c: (k, None) for c, k in TYPED_KINDS.items()}
    lines = _validated(drop_non_records(raw, total_label=None), kinds, on_error, durations=("duration",))
    cast = _caster(on_error)
    seconds = duration_seconds_checked("duration") if strict else duration_seconds_or_null("duration")
    typed = {c: cast(c, kind) for c, kind in TYPED_KINDS.items()}
    typed["duration_seconds"] = seconds
    typed |= {c: blank_to_null(c) for c in ("channel_id", "channel_title", "strategy_segment")}
    cols = [c for c in CLEAN_COMPETITOR_COLUMNS if keep is None or c in keep]
    return lines.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in cols],
        *[F.col(c) for c in order],
    )


def clean_competitor(raw: DataFrame, on_error: str = "fail",
                     order: tuple[str, ...] = ARRIVAL_ORDER,
                     keep: tuple[str, ...] | None = None) -> DataFrame:
    """Typed competitor videos, one row per (video_id, strategy_segment).

    The earliest line in arrival order wins. Footage searches and long videos stay;
    the cohort selects later. Text is kept exactly. ``keep`` returns only those
    clean columns; the dedup shuffle then carries only them, while every typed
    column is still validated.
    """
    typed = typed_competitor_lines(raw, on_error, order, keep)
    first = dedup_per_segment(typed, order)
    return first.select(*[c for c in CLEAN_COMPETITOR_COLUMNS if keep is None or c in keep])


def latest_snapshot(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """The most recently collected values of each (video_id, strategy_segment).

    Greatest ``collected_at`` wins; equal times go to the later line in arrival
    order, so a late file with older values never replaces newer ones.
    """
    typed = typed_competitor_lines(raw, on_error)
    latest = keep_extreme(
        typed, ["video_id", "strategy_segment"], ["collected_at", *ARRIVAL_ORDER], latest=True
    )
    return latest.select(*CLEAN_COMPETITOR_COLUMNS)
