-- uses: artist_power_score, index_lists
SELECT s.*
FROM artist_power_score s ASOF LEFT JOIN index_lists ON snapshot_date >= as_of
WHERE agency IS DISTINCT FROM 'OTHER' OR list_contains(members, artist_name)
