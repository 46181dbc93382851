-- uses: judged_responses
WITH marked AS (
    SELECT *, payload IS NOT NULL AS is_good, (request_key, locale) AS request,
        count(*) FILTER (payload IS NULL) OVER (PARTITION BY run_date, feed, request_key, locale ORDER BY file_id)
            AS failures_so_far
    FROM judged_responses
)
SELECT run_date, feed, count(*) AS responses,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (http_status = 200 AND NOT is_good) AS malformed,
    count(*) FILTER (is_good) AS good,
    count(DISTINCT request) AS requests,
    requests - count(DISTINCT request) FILTER (is_good) AS requests_lost,
    count(DISTINCT request) FILTER (is_good AND failures_so_far > 0) AS requests_recovered
FROM marked
GROUP BY run_date, feed
