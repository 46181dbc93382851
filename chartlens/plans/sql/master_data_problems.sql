-- uses: current_artists, usable_artist_ids
WITH claims (problem, subject, detail) AS (
    SELECT 'shared_channel', artist_name_en, youtube_channel_id FROM current_artists
    UNION ALL
    SELECT 'shared_store_id', artist_name_en, apple_artist_id FROM current_artists
    UNION ALL
    SELECT 'ambiguous_name', artist_name_en, regexp_replace(lower(coalesce(artist_name_en, '')), '[^a-z0-9]', '', 'g')
    FROM current_artists
    UNION ALL
    SELECT 'shared_video', track_id, youtube_video_id FROM tracks
)
SELECT * FROM claims WHERE detail != '' QUALIFY count(*) OVER (PARTITION BY problem, detail) > 1
UNION ALL
SELECT 'unknown_agency', artist_name_en, agency
FROM current_artists ANTI JOIN agencies USING (agency)
WHERE agency IS NOT NULL
UNION ALL
SELECT 'track_of_unknown_artist', track_id, artist_name_en
FROM tracks ANTI JOIN artists USING (artist_name_en)
WHERE artist_name_en IS NOT NULL
UNION ALL
SELECT 'id_of_unknown_artist', platform || ':' || external_artist_id, artist_name_en
FROM usable_artist_ids ANTI JOIN artists USING (artist_name_en)
