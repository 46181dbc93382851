-- uses: current_snapshots
SELECT t.snapshot_date, t.agency, t.artist_name, t.sub_agency, t.youtube_subscribers, t.youtube_total_views,
    t.wikipedia_pv_ja, t.wikipedia_pv_en, t.youtube_subscribers - w.youtube_subscribers AS subscribers_delta_7d,
    t.youtube_total_views - w.youtube_total_views AS views_delta_7d
FROM current_snapshots t
LEFT JOIN current_snapshots w
    ON w.agency = t.agency AND w.artist_name = t.artist_name AND w.snapshot_date = t.snapshot_date - 7
