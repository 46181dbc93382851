-- The stored and the freshly landed videos, judged by the same rules.
-- uses: video_days, flatten_video_details
SELECT origin, snapshot_date, video_id,
    regexp_matches(coalesce(title, ''), replace('(?i)mv|m/v|music video|official|뮤직 비디오|공식', ' ', '[\s\pZ]*'))
        AS mv_title,
    regexp_matches(coalesce(title, ''), replace(
        '(?i)live|concert|tour|behind the scenes|making|interview|vlog|episode|ep\.? \p{Nd}|radio|podcast|reaction|'
        || 'highlight|full album|dance practice|choreography practice|scheduled|countdown|unboxing|fan cam|직캠',
        ' ', '[\s\pZ]*'
    )) AS excluded,
    coalesce(duration_sec BETWEEN 1 AND 600, false) AND NOT excluded
        AND (mv_title OR coalesce(category_id, '10') = '10')
        AS eligible,
    greatest(view_count, 0) / (greatest(coalesce(snapshot_date - published_at, 30), 0) + 7)
        * if(mv_title, 1.35, 1) * if(category_id = '10', 1.15, 1) AS velocity
FROM (
    SELECT 'stored' AS origin, * FROM video_days
    UNION ALL BY NAME
    SELECT 'landed' AS origin, * FROM flatten_video_details
)
