-- uses: numbered_words
WITH triples AS (
    SELECT *, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
    FROM numbered_words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)),
judged AS (SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS recurs FROM triples),
marked AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_repeat FROM judged),
by_words AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(word) FILTER (is_repeat) AS n_repeat_words
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id),
by_lines AS (
    SELECT doc_id, source AS host, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents)
SELECT by_words.*, host, n_symbols, len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines
FROM by_words JOIN by_lines USING (doc_id)
