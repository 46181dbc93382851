-- uses: pool_composite_scores
WITH RECURSIVE ranked AS (
    SELECT as_of, artist_name, pool_rank, dense_rank() OVER (ORDER BY as_of) AS day FROM pool_composite_scores
), lists AS (
    SELECT 0::BIGINT AS day, NULL::DATE AS as_of, []::VARCHAR[] AS members,
        NULL::DATE AS previous_as_of, []::VARCHAR[] AS previous_members
    UNION ALL
    SELECT r.day, r.as_of,
        list(artist_name ORDER BY (list_contains(l.members, artist_name) AND pool_rank <= 17) DESC, pool_rank)[1:15],
        l.as_of, l.members
    FROM lists l JOIN ranked r ON r.day = l.day + 1
    GROUP BY r.day, r.as_of, l.as_of, l.members
)
SELECT * EXCLUDE (day) FROM lists WHERE day > 0
