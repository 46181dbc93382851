-- uses: response_items
SELECT run_date, request_key AS article, locale AS lang,
    sum(coalesce(try_cast(item ->> 'views' AS BIGINT), 0))::BIGINT AS views
FROM response_items
WHERE feed = 'pageviews' AND is_last_of_locale
GROUP BY ALL
