-- uses: newest_snapshots
WITH totals AS (
    SELECT coalesce(agency, 'OTHER') AS agency, count(*) AS artists,
        coalesce(sum(youtube_subscribers), 0)::BIGINT AS subscribers,
        coalesce(sum(youtube_total_views), 0)::BIGINT AS views
    FROM newest_snapshots
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY subscribers DESC, agency)::INT AS agency_rank, totals.*, logo_url
FROM totals LEFT JOIN agencies USING (agency)
