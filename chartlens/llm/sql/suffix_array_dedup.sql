WITH spelled AS (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS octets FROM documents),
numbered AS (
    SELECT doc_id, len(octets) AS n_bytes, unnest(octets) AS octet, unnest(range(1, len(octets) + 1)) AS place
    FROM spelled),
passages AS (
    SELECT *, string_agg(octet, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS passage
    FROM numbered),
judged AS (
    SELECT doc_id, place, octet, place + 49 <= n_bytes AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM passages),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM judged),
runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM marked)
SELECT doc_id, count(octet) AS n_bytes, count(octet) FILTER (is_removed) AS n_removed,
    count(octet) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
