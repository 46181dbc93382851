-- uses: current_entries
SELECT platform, snapshot_date, chart_id, chart_rank, chart_date, country, external_artist_id, external_track_id,
    artist_name_local, track_name, artist_name_master, agency, in_genre, is_new, rank_variation, artwork_url,
    count(*) OVER (PARTITION BY platform, snapshot_date, chart_id) AS chart_size,
    CASE WHEN chart_rank IS NOT NULL THEN greatest(chart_size - chart_rank + 1, 1) END AS points
FROM current_entries
