-- uses: phrase_counts
WITH candidates AS (
    SELECT lang, phrase, size, occurrences AS a, string_split(phrase, ' ') AS words
    FROM phrase_counts WHERE size > 1 AND occurrences >= 30),
cuts AS (SELECT *, unnest(range(1, size)) AS cut FROM candidates),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.size, a, head.occurrences AS l, tail.occurrences AS r,
        (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN phrase_counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:cut], ' ')
    JOIN phrase_counts tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1),
sizes AS (SELECT lang, sum(occurrences)::BIGINT AS n FROM phrase_counts WHERE size = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = scored.lang AND longer.size > scored.size AND 100 * longer.a >= 80 * scored.a
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' '))
QUALIFY rank <= 2000
