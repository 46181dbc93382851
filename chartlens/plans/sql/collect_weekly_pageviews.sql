-- uses: current_artists, article_views
WITH articles AS (
    SELECT artist_name_en AS artist_name, agency, unnest(['ja', 'en']) AS lang,
        unnest([wikipedia_title_ja, wikipedia_title_en]) AS article
    FROM current_artists
)
SELECT run_date, artist_name, lang, agency, article, run_date - 8 AS period_start, run_date - 2 AS period_end,
    views, views IS NULL AS is_missing
FROM articles
CROSS JOIN (SELECT DISTINCT run_date FROM landed_files WHERE feed = 'pageviews')
LEFT JOIN article_views USING (run_date, article, lang)
WHERE article IS NOT NULL
