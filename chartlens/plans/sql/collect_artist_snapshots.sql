-- uses: current_artists, channel_figures, article_views
SELECT r.run_date AS snapshot_date, a.artist_name_en AS artist_name, a.agency, a.sub_agency,
    c.subscribers AS youtube_subscribers, c.total_views AS youtube_total_views, c.video_count AS youtube_video_count,
    c.thumbnail_url AS youtube_channel_thumbnail,
    CASE WHEN isodow(r.run_date) = 1 THEN ja.views END AS wikipedia_pv_ja,
    CASE WHEN isodow(r.run_date) = 1 THEN en.views END AS wikipedia_pv_en
FROM current_artists a
CROSS JOIN (SELECT DISTINCT run_date FROM landed_files WHERE feed = 'channel_stats') r
LEFT JOIN channel_figures c ON c.snapshot_date = r.run_date AND c.youtube_channel_id = a.youtube_channel_id
LEFT JOIN article_views ja ON ja.run_date = r.run_date AND ja.lang = 'ja' AND ja.article = a.wikipedia_title_ja
LEFT JOIN article_views en ON en.run_date = r.run_date AND en.lang = 'en' AND en.article = a.wikipedia_title_en
