-- One row per element of the list that each good response is about.
-- uses: good_responses
SELECT * EXCLUDE (items, body), unnest(items) AS item, generate_subscripts(items, 1)::INT AS position
FROM (
    SELECT *,
        CASE feed
            WHEN 'country_chart' THEN json_extract(payload, '$.feed.results[*]')
            WHEN 'daily_chart' THEN json_extract(payload, '$.response.result.chart.items.tracks[*]')
            WHEN 'weekly_issue' THEN json_extract(payload, '$.ranking[*]')
            ELSE json_extract(payload, '$.items[*]')
        END AS items
    FROM good_responses
)
