-- uses: judged_responses
SELECT *,
    file_id = max(file_id) OVER (PARTITION BY feed, request_key) AS is_last,
    file_id = max(file_id) OVER (PARTITION BY feed, request_key, run_date) AS is_last_of_run,
    file_id = max(file_id) OVER (PARTITION BY feed, request_key, run_date, locale) AS is_last_of_locale
FROM judged_responses
WHERE payload IS NOT NULL
