-- uses: first_scores, index_rebalance
WITH RECURSIVE ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY as_of) AS day FROM first_scores
), lists AS (
    SELECT 0::BIGINT AS day, []::VARCHAR[] AS members
    UNION ALL
    SELECT r.day,
        list(artist_name ORDER BY (list_contains(l.members, artist_name) AND pool_rank <= 17) DESC, pool_rank)[1:15]
    FROM lists l JOIN ranked r ON r.day = l.day + 1
    GROUP BY r.day
), published AS (
    SELECT as_of, artist_name, row_number() OVER (PARTITION BY as_of ORDER BY pool_rank)::INT AS index_rank, score
    FROM ranked JOIN lists USING (day)
    WHERE list_contains(members, artist_name)
)
SELECT as_of, artist_name, p.index_rank AS published_rank, r.index_rank AS restated_rank,
    p.score AS published_score, r.score AS restated_score,
    CASE
        WHEN p.index_rank IS NULL THEN 'added'
        WHEN r.index_rank IS NULL THEN 'removed'
        WHEN p.index_rank != r.index_rank THEN 'moved'
        ELSE 'same'
    END AS change
FROM published p FULL JOIN index_rebalance r USING (as_of, artist_name)
