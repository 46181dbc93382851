SELECT 'apple' AS platform, apple_artist_id AS external_artist_id, apple_track_id AS external_track_id,
    snapshot_date AS chart_date, *
FROM apple_chart
UNION ALL BY NAME
SELECT 'line' AS platform, line_artist_id AS external_artist_id, line_track_id AS external_track_id,
    album_image_url AS artwork_url, *
FROM line_chart
UNION ALL BY NAME
SELECT 'spaceshower' AS platform, spaceshower_artist_id AS external_artist_id, spaceshower_song_id AS external_track_id,
    snapshot_date AS chart_date, *
FROM weekly_chart
