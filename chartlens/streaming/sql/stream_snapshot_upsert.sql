-- uses: current_snapshots
SELECT snapshot_date, agency, artist_name, row_id, sub_agency, youtube_subscribers, youtube_total_views,
    youtube_video_count, wikipedia_pv_ja, wikipedia_pv_en
FROM current_snapshots
WHERE agency IS NOT NULL
