-- uses: counted_scores
WITH ranked AS (
    SELECT snapshot_date, agency, count(*) AS artists, sum(score) AS total_score, list_sum(max(score, 3)) AS top3_score,
        first(artist_name ORDER BY round_even(score, 6) DESC, artist_name) AS top_artist,
        row_number() OVER (PARTITION BY snapshot_date ORDER BY round_even(total_score, 6) DESC, agency NULLS FIRST)::INT
            AS agency_rank
    FROM counted_scores
    GROUP BY snapshot_date, agency
)
SELECT r.snapshot_date, r.agency, r.agency_rank, w.agency_rank - r.agency_rank AS rank_change, r.artists, r.total_score,
    r.top3_score, r.top_artist
FROM ranked r
LEFT JOIN ranked w ON w.agency IS NOT DISTINCT FROM r.agency AND w.snapshot_date = r.snapshot_date - 7
