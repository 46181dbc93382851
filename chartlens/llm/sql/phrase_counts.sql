WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
occurrences AS (
    SELECT lang, size,
        unnest([array_to_string(words[place + 1:place + size], ' ') FOR place IN range(len(words) - size + 1)]) AS phrase
    FROM worded, range(1, 5) AS sizes(size))
SELECT lang, phrase, size, count(*) AS occurrences FROM occurrences GROUP BY ALL
