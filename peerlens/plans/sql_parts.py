"""Building blocks of the DuckDB SQL that states what each job returns.

Each relation below is the body of a common table expression over the input
tables, registered as views under their names. ``with_relations`` prepends the
relations a final SELECT needs, dependencies first. The SQL is a second, plain
statement of each job's result, used by the tests to check the Spark jobs.
"""

from __future__ import annotations

# DuckDB's RE2 has no look-ahead, so the duration shape is checked without it;
# it captures weeks, days, hours, minutes and seconds.
DURATION_SQL_PATTERN = r"^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$"


def exact_mean_sql(x: str) -> str:
    """Mean of non-NULL ``x`` rounded half away from zero to 2 places, as DECIMAL(18,2)."""
    s = f"sum(({x})::HUGEINT)"
    n = f"count({x})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"(sign({s}) * ((200 * abs({s}) + {n}) // (2 * {n})))::DECIMAL(38,0) * 0.01 END)::DECIMAL(18,2)"
    )


def rounded_ratio_sql(num_units: str, den_units: str, places: int = 2) -> str:
    """round(num / den, places) half away from zero for non-negative integer units."""
    scale = 10**places
    return (
        f"(CASE WHEN ({den_units}) IS NULL OR ({den_units}) <= 0 OR ({num_units}) IS NULL THEN NULL ELSE "
        f"((2 * {scale} * ({num_units})::HUGEINT + ({den_units})) // (2 * ({den_units})))::DECIMAL(38,0)"
        f" / {scale} END)"
    )


def duration_seconds_sql(col: str) -> str:
    parts = [
        f"coalesce(nullif(regexp_extract({col}, '{DURATION_SQL_PATTERN}', {g}), '')::BIGINT, 0) * {w}"
        for g, w in zip(range(1, 6), (604800, 86400, 3600, 60, 1))
    ]
    return f"(CASE WHEN nullif({col}, '') IS NULL THEN NULL ELSE {' + '.join(parts)} END)"


def contains_keyword_sql(text: str, role: str, segment_expr: str | None = None) -> str:
    """EXISTS a trimmed, non-blank keyword of ``role`` inside lower-cased ``text``."""
    seg = f" AND k.segment = {segment_expr}" if segment_expr else ""
    return (
        f"EXISTS (SELECT 1 FROM kw k WHERE k.role = '{role}'{seg} "
        f"AND contains(lower({text}), lower(k.keyword)))"
    )


TYPED_COMPETITOR_COLUMNS = """
    video_id, title,
    CAST(nullif(published_at, '') AS DATE) AS published_at,
    nullif(channel_id, '') AS channel_id, nullif(channel_title, '') AS channel_title,
    CAST(nullif(channel_subscriber_count, '') AS BIGINT) AS channel_subscriber_count,
    CAST(nullif(view_count, '') AS BIGINT) AS view_count,
    CAST(nullif(like_count, '') AS BIGINT) AS like_count,
    CAST(nullif(comment_count, '') AS BIGINT) AS comment_count,
    {duration} AS duration_seconds,
    strategy_segment,
    CAST(nullif(collected_at, '') AS TIMESTAMP) AS collected_at
""".format(duration=duration_seconds_sql("duration"))

RELATIONS: dict[str, tuple[tuple[str, ...], str]] = {
    "kw": ((), "SELECT role, segment, trim(keyword) AS keyword FROM keyword_rules WHERE trim(keyword) <> ''"),
    "periods": (("kw",), """
        SELECT segment AS period, CAST(split_part(keyword, '/', 1) AS DATE) AS lo,
               CAST(split_part(keyword, '/', 2) AS DATE) AS hi
        FROM kw WHERE role = 'period'"""),
    "record_lines": ((), """
        SELECT * FROM raw_competitor
        WHERE video_id IS NOT NULL AND video_id <> '' AND title IS NOT NULL AND title <> ''
          AND video_id <> '合計'"""),
    "titled_lines": ((), """
        SELECT * FROM raw_competitor WHERE video_id <> '' AND title <> ''"""),
    "first_lines": (("titled_lines",), """
        SELECT * FROM titled_lines
        QUALIFY row_number() OVER (PARTITION BY video_id, strategy_segment ORDER BY source_file, line_no) = 1"""),
    "clean_comp": (("first_lines",), f"SELECT {TYPED_COMPETITOR_COLUMNS} FROM first_lines"),
    "cohort": (("clean_comp", "kw"), f"""
        SELECT c.*, CASE WHEN duration_seconds <= 60 THEN 'shorts' ELSE 'regular' END AS video_type
        FROM clean_comp c
        WHERE NOT {contains_keyword_sql('c.title', 'exclude')}
          AND c.strategy_segment IN ('own_strategy', 'mainstream')
          AND {contains_keyword_sql('c.title', 'attribute', 'c.strategy_segment')}
          AND {contains_keyword_sql('c.title', 'skill')}
          AND c.duration_seconds IS NOT NULL AND c.duration_seconds <= 600"""),
    "segment_stats": (("cohort",), f"""
        SELECT strategy_segment, video_type,
          {exact_mean_sql('view_count')} AS avg_view_count,
          {exact_mean_sql('like_count')} AS avg_like_count,
          {exact_mean_sql('comment_count')} AS avg_comment_count,
          {exact_mean_sql('duration_seconds')} AS avg_duration_seconds,
          count(*) AS video_count,
          {exact_mean_sql('channel_subscriber_count')} AS avg_channel_subscriber_count
        FROM cohort GROUP BY strategy_segment, video_type"""),
    "similar_stats": (("cohort",), f"""
        SELECT strategy_segment, video_type,
          {exact_mean_sql('view_count')} AS similar_scale_avg_view_count,
          count(*) AS similar_scale_video_count
        FROM cohort WHERE channel_subscriber_count <= 400
        GROUP BY strategy_segment, video_type"""),
    "latest_subs": ((), """
        SELECT date_raw, CAST(channel_subscribers AS BIGINT) AS own_subscribers
        FROM raw_self_daily
        WHERE channel_subscribers IS NOT NULL AND trim(channel_subscribers) <> ''
        ORDER BY date_raw DESC LIMIT 1"""),
    "clean_content": ((), """
        SELECT video_id, title,
          CAST(strptime(nullif(published_at, ''), '%b %d, %Y') AS DATE) AS published_at,
          CAST(nullif(duration_seconds, '') AS BIGINT) AS duration_seconds,
          CAST(nullif(view_count, '') AS BIGINT) AS view_count,
          CAST(nullif(like_count, '') AS BIGINT) AS like_count,
          CAST(nullif(comment_count, '') AS BIGINT) AS comment_count,
          CAST(nullif(shares, '') AS BIGINT) AS shares,
          CAST(nullif(engaged_views, '') AS BIGINT) AS engaged_views,
          CAST(nullif(subscribers_gained, '') AS BIGINT) - CAST(nullif(subscribers_lost, '') AS BIGINT)
            AS subscribers_net,
          CAST(nullif(impressions, '') AS BIGINT) AS impressions,
          CAST(nullif(impression_ctr, '') AS DECIMAL(18,6)) AS impression_ctr
        FROM raw_self_content
        WHERE video_id IS NOT NULL AND video_id <> '' AND video_id <> '合計'"""),
    "dated_daily": ((), """
        SELECT * FROM raw_self_daily WHERE regexp_full_match(date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"""),
    "clean_daily": (("dated_daily",), """
        SELECT CAST(date_raw AS DATE) AS date,
          CAST(nullif(views, '') AS BIGINT) AS views,
          round(CAST(nullif(watch_time_hours, '') AS DECIMAL(24,10)) * 60, 2)::DECIMAL(18,2)
            AS watch_time_minutes,
          CAST(nullif(subscribers_gained, '') AS BIGINT) - CAST(nullif(subscribers_lost, '') AS BIGINT)
            AS subscribers_net,
          CAST(nullif(engaged_views, '') AS BIGINT) AS engaged_views,
          CAST(nullif(impressions, '') AS BIGINT) AS impressions,
          CAST(nullif(impression_ctr, '') AS DECIMAL(18,6)) AS impression_ctr,
          CAST(nullif(likes, '') AS BIGINT) AS likes,
          CAST(nullif(shares, '') AS BIGINT) AS shares,
          CAST(nullif(comments_added, '') AS BIGINT) AS comments_added
        FROM dated_daily"""),
    "self_rows": (("clean_content", "latest_subs"), f"""
        SELECT 'self' AS segment, video_type,
          {exact_mean_sql('view_count')} AS avg_view_count,
          {exact_mean_sql('like_count')} AS avg_like_count,
          {exact_mean_sql('comment_count')} AS avg_comment_count,
          {exact_mean_sql('duration_seconds')} AS avg_duration_seconds,
          count(*) AS video_count,
          CAST((SELECT own_subscribers FROM latest_subs) AS DECIMAL(18,2)) AS avg_channel_subscriber_count,
          CAST(NULL AS DECIMAL(18,2)) AS normalized_avg_view_count,
          {exact_mean_sql('view_count')} AS similar_scale_avg_view_count,
          count(*) AS similar_scale_video_count
        FROM (SELECT *, CASE WHEN duration_seconds <= 60 THEN 'shorts' ELSE 'regular' END AS video_type
              FROM clean_content WHERE duration_seconds IS NOT NULL AND duration_seconds <= 600)
        WHERE EXISTS (SELECT 1 FROM latest_subs)
        GROUP BY video_type"""),
    "competitor_rows": (("segment_stats", "similar_stats", "latest_subs"), f"""
        SELECT s.strategy_segment AS segment, s.video_type, s.avg_view_count, s.avg_like_count,
          s.avg_comment_count, s.avg_duration_seconds, s.video_count, s.avg_channel_subscriber_count,
          CASE WHEN s.video_type = 'regular' THEN
            {rounded_ratio_sql('(s.avg_view_count * 100)::HUGEINT * l.own_subscribers',
                               '(s.avg_channel_subscriber_count * 100)::HUGEINT')}
          END::DECIMAL(18,2) AS normalized_avg_view_count,
          p.similar_scale_avg_view_count, p.similar_scale_video_count
        FROM segment_stats s
        JOIN latest_subs l ON TRUE
        LEFT JOIN similar_stats p USING (strategy_segment, video_type)
        WHERE s.strategy_segment IN ('own_strategy', 'mainstream')"""),
    "comparison": (("competitor_rows", "self_rows"), """
        SELECT * FROM competitor_rows UNION ALL SELECT * FROM self_rows"""),
    "search_pages": ((), "SELECT DISTINCT ON (work_seq, page_no) * FROM search_responses"),
    "video_pages": ((), "SELECT DISTINCT ON (work_seq, page_no) * FROM video_responses"),
    "channel_pages": ((), "SELECT DISTINCT ON (work_seq, page_no) * FROM channel_responses"),
    "hits": (("search_pages",), """
        SELECT work_key, work_seq, page_no, CAST(pos AS INTEGER) AS item_pos, it.id.videoId AS video_id,
          it.snippet.title AS title, left(it.snippet.publishedAt, 10) AS published_at,
          it.snippet.channelId AS channel_id, it.snippet.channelTitle AS channel_title,
          strategy_segment, collected_at
        FROM (SELECT work_key, work_seq, page_no, strategy_segment, collected_at,
                generate_subscripts(j.items, 1) - 1 AS pos, unnest(j.items) AS it
              FROM (SELECT *, from_json(body, '{"items":[{"id":{"videoId":"VARCHAR"},"snippet":{"publishedAt":"VARCHAR","channelId":"VARCHAR","title":"VARCHAR","channelTitle":"VARCHAR"}}]}') AS j
                    FROM search_pages))"""),
    "video_stats": (("video_pages",), """
        SELECT work_seq, work_key, video_id, view_count, like_count, comment_count, duration FROM (
          SELECT work_seq, work_key, page_no, pos, it.id AS video_id,
            CAST(coalesce(it.statistics.viewCount, '0') AS BIGINT) AS view_count,
            CAST(coalesce(it.statistics.likeCount, '0') AS BIGINT) AS like_count,
            CAST(coalesce(it.statistics.commentCount, '0') AS BIGINT) AS comment_count,
            it.contentDetails.duration AS duration
          FROM (SELECT work_seq, work_key, page_no, generate_subscripts(j.items, 1) AS pos, unnest(j.items) AS it
                FROM (SELECT *, from_json(body, '{"items":[{"id":"VARCHAR","statistics":{"viewCount":"VARCHAR","likeCount":"VARCHAR","commentCount":"VARCHAR"},"contentDetails":{"duration":"VARCHAR"}}]}') AS j
                      FROM video_pages)))
        QUALIFY row_number() OVER (PARTITION BY work_seq, video_id ORDER BY page_no DESC, pos DESC) = 1"""),
    "channel_stats": (("channel_pages",), """
        SELECT work_seq, work_key, channel_id, subscriber_count FROM (
          SELECT work_seq, work_key, page_no, pos, it.id AS channel_id,
            CAST(coalesce(it.statistics.subscriberCount, '0') AS BIGINT) AS subscriber_count
          FROM (SELECT work_seq, work_key, page_no, generate_subscripts(j.items, 1) AS pos, unnest(j.items) AS it
                FROM (SELECT *, from_json(body, '{"items":[{"id":"VARCHAR","statistics":{"subscriberCount":"VARCHAR"}}]}') AS j
                      FROM channel_pages)))
        QUALIFY row_number() OVER (PARTITION BY work_seq, channel_id ORDER BY page_no DESC, pos DESC) = 1"""),
    "finished": (("search_pages",), """
        SELECT DISTINCT work_seq FROM search_pages WHERE json_extract_string(body, '$.nextPageToken') IS NULL"""),
    "feed_rows": (("hits", "finished", "video_stats", "channel_stats", "kw"), """
        SELECT h.video_id, h.title, h.published_at, h.channel_id, h.channel_title,
          coalesce(c.subscriber_count, 0) AS channel_subscriber_count,
          v.view_count, v.like_count, v.comment_count, v.duration, h.strategy_segment, h.collected_at,
          h.work_seq, h.page_no, h.item_pos
        FROM hits h
        LEFT JOIN video_stats v ON v.work_seq = h.work_seq AND v.video_id = h.video_id
        LEFT JOIN channel_stats c ON c.work_seq = h.work_seq AND c.channel_id = h.channel_id
        WHERE h.work_seq IN (SELECT work_seq FROM finished)
          AND EXISTS (SELECT 1 FROM kw k WHERE k.role = 'topic' AND contains(h.title, k.keyword))
          AND h.video_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY h.video_id ORDER BY h.work_seq, h.page_no, h.item_pos) = 1"""),
}


def with_relations(final_select: str, *names: str,
                   overrides: dict[str, tuple[tuple[str, ...], str]] | None = None) -> str:
    """``final_select`` preceded by the named relations and their dependencies."""
    table = dict(RELATIONS)
    if overrides:
        table.update(overrides)
    ordered: list[str] = []

    def visit(name: str) -> None:
        if name in ordered:
            return
        deps, _ = table[name]
        for d in deps:
            visit(d)
        ordered.append(name)

    for n in names:
        visit(n)
    if not ordered:
        return final_select
    body = ",\n".join(f"{n} AS ({table[n][1]})" for n in ordered)
    return f"WITH {body}\n{final_select}"
