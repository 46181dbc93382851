SELECT 'artist' AS entity, platform, match_status, count(*) AS ids, count(artist_name_en) AS named_ids
FROM artist_crosswalk
GROUP BY ALL
UNION ALL
SELECT 'track', platform, match_status, count(*), count(artist_name_en) FROM track_crosswalk GROUP BY ALL
