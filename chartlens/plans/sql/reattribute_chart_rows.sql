-- uses: current_entries, current_artists, usable_artist_ids
WITH owners AS (
    SELECT 'apple' AS platform, apple_artist_id AS external_artist_id, artist_name_en, agency, sub_agency
    FROM current_artists
    QUALIFY row_id = max(row_id) OVER (PARTITION BY apple_artist_id)
    UNION ALL
    SELECT * EXCLUDE (match_status) FROM usable_artist_ids WHERE platform != 'apple'
)
SELECT platform, snapshot_date, chart_id, chart_rank, e.artist_name_master AS old_name, e.agency AS old_agency,
    o.artist_name_en AS new_name, o.agency AS new_agency, o.sub_agency AS new_sub_agency
FROM current_entries e LEFT JOIN owners o USING (platform, external_artist_id)
WHERE (e.artist_name_master, e.agency, e.sub_agency) IS DISTINCT FROM (o.artist_name_en, o.agency, o.sub_agency)
