-- uses: scoring_places, current_artists
SELECT d.as_of, a.artist_name_en AS artist_name, a.sub_agency, coalesce(sum(points), 0)::BIGINT AS chart_points,
    count(DISTINCT source)::INT AS platforms_hit
FROM current_artists a
CROSS JOIN (SELECT DISTINCT snapshot_date AS as_of FROM apple_chart) d
LEFT JOIN (FROM scoring_places WHERE platform != 'apple' OR in_genre OR agency IS NOT NULL) p
    ON p.as_of = d.as_of AND p.artist_name_master = a.artist_name_en
WHERE a.agency = 'OTHER'
GROUP BY ALL
