-- uses: artist_power_score
SELECT snapshot_date, agency, count(*) AS artists, sum(score) AS total_score, list_sum(max(score, 3)) AS top3_score,
    top3_score / nullif(total_score, 0) AS top3_share
FROM artist_power_score
GROUP BY snapshot_date, agency
