-- uses: all_chart_rows, usable_artist_ids
SELECT platform, external_artist_id,
    any_value(artist_name_local ORDER BY snapshot_date DESC, row_id DESC) AS observed_name,
    min(chart_date) AS first_seen, max(chart_date) AS last_seen, min(chart_rank) AS best_rank
FROM all_chart_rows r ANTI JOIN usable_artist_ids USING (platform, external_artist_id)
WHERE external_artist_id IS NOT NULL AND NOT EXISTS (FROM artists a WHERE a.apple_artist_id = r.apple_artist_id)
GROUP BY platform, external_artist_id
