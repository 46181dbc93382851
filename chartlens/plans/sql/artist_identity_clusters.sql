-- uses: all_chart_rows
WITH RECURSIVE ties AS (
    SELECT platform, external_artist_id, platform || ':' || external_artist_id AS id, name
    FROM (
        SELECT platform, external_artist_id, artist_name_master AS name FROM all_chart_rows
        UNION
        SELECT platform, external_artist_id, if(match_status IN ('confirmed', 'candidate'), artist_name_en, NULL)
        FROM artist_crosswalk
    )
    WHERE external_artist_id IS NOT NULL
), reached (id, other) AS (
    SELECT id, id FROM ties
    UNION
    SELECT reached.id, far.id FROM reached JOIN ties near ON near.id = other JOIN ties far ON far.name = near.name
)
SELECT own.platform, own.external_artist_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_ids,
    count(DISTINCT far.name) AS cluster_names, cluster_names > 1 AS has_conflict
FROM ties own JOIN reached USING (id) JOIN ties far ON far.id = other
GROUP BY own.platform, own.external_artist_id
