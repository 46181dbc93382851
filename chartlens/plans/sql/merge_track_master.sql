-- uses: canonical_track_groups, scored_videos, current_artists
WITH found AS (
    SELECT g.*, video_id, a.agency, a.sub_agency
    FROM (
        SELECT *, regexp_replace(lower(coalesce(track_name, '')), '[^a-z0-9]', '', 'g') AS track_key
        FROM canonical_track_groups
    ) g
    LEFT JOIN current_artists a USING (artist_name_en)
    LEFT JOIN scored_videos ON artist_name = artist_name_en AND length(track_key) >= 3
        AND contains(title_key, track_key)
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY score DESC, video_id DESC) = 1
), merged AS (
    SELECT track_id, f.artist_name_en, coalesce(t.track_name, f.track_name) AS track_name,
        coalesce(t.agency, f.agency) AS agency, coalesce(t.sub_agency, f.sub_agency) AS sub_agency, t.release_date,
        coalesce(t.track_type, 'chart') AS track_type, coalesce(t.status, 'active') AS status,
        coalesce(t.youtube_video_id, f.video_id) AS youtube_video_id, t.artwork_url,
        list_sort(list_distinct([p FOR p IN list_concat(f.platforms, t.platforms) IF p != ''])) AS platforms,

        [r FOR r IN list_concat(['chart:' || p FOR p IN f.platforms], t.selection_reason) IF r != '']
            AS selection_reason,
        least(t.first_seen, f.first_seen) AS first_seen, greatest(t.last_seen, f.last_seen) AS last_seen
    FROM found f LEFT JOIN tracks t USING (track_id)
), tagged AS (
    SELECT *,
        if(youtube_video_id IS NULL OR contains(selection_reason::VARCHAR, 'youtube'), [], ['youtube']) AS video_tag
    FROM merged
)
SELECT * EXCLUDE (video_tag) REPLACE (
    if(list_contains(platforms, 'youtube'), platforms, platforms || video_tag) AS platforms,
    list_filter(selection_reason, lambda r, i: list_position(selection_reason, r) = i) || video_tag AS selection_reason
)
FROM tagged
UNION ALL BY NAME
SELECT * FROM tracks ANTI JOIN found USING (track_id)
