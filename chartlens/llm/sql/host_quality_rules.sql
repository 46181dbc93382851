-- uses: rule_counts
WITH ruled AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(100 * n_repeat_words > 50 * n_words, 'repeated_words', NULL),
        if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
        if(100 * n_dup_lines > 50 * n_lines, 'repeated_lines', NULL)) AS failed_rules
    FROM rule_counts),
hosts AS (
    SELECT host, count(*) AS size, count(*) FILTER (failed_rules != '') AS failures
    FROM ruled WHERE host IS NOT NULL GROUP BY host),
moments AS (
    SELECT sum(failures) / sum(size) AS mean,
        count(*) < 2 OR sum(size) = count(*) OR sum(failures) IN (0, sum(size)) AS is_uniform,
        ((sum(failures ** 2 / size) - sum(size) * mean ** 2) / (mean * (1 - mean)) - (count(*) - 1))
            / (sum(size) - sum(size ** 2) / sum(size) - (count(*) - 1)) AS correlation
    FROM hosts),
beta AS (
    SELECT if(is_uniform, 0.5, mean) AS centre,
        CASE WHEN is_uniform THEN 2 WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 1), 1e6) ELSE 1e6 END
            AS strength
    FROM moments),
rates AS (
    SELECT host, (failures + (SELECT centre * strength FROM beta)) / (size + (SELECT strength FROM beta)) AS rate
    FROM hosts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AND coalesce(rate <= 0.5, TRUE) AS kept,
    failed_rules, host, rate AS host_failure_rate, coalesce(rate > 0.5, FALSE) AS host_blocked
FROM ruled LEFT JOIN rates USING (host)
