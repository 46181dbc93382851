-- uses: current_streaming_rows, newest_snapshots
WITH portraits AS (
    SELECT artist_name_master AS artist_name_en,
        any_value(artist_image_url ORDER BY chart_id DESC, chart_rank DESC NULLS LAST) AS portrait
    FROM current_streaming_rows
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM line_chart)
    GROUP BY 1
), thumbnails AS (
    SELECT artist_name AS artist_name_en, any_value(youtube_channel_thumbnail ORDER BY row_id DESC) AS thumbnail
    FROM newest_snapshots
    GROUP BY 1
)
SELECT row_id, artist_name_en, coalesce(portrait, a.image_url, thumbnail) AS image_url,
    CASE
        WHEN portrait IS NOT NULL THEN 'chart'
        WHEN a.image_url IS NOT NULL THEN 'stored'
        WHEN thumbnail IS NOT NULL THEN 'channel'
    END AS image_source,
    coalesce(portrait, a.image_url, thumbnail) IS DISTINCT FROM a.image_url AS changed
FROM artists a LEFT JOIN portraits USING (artist_name_en) LEFT JOIN thumbnails USING (artist_name_en)
