-- uses: good_responses
WITH everyone AS (
    SELECT agency FROM agencies UNION SELECT agency FROM artists WHERE agency IS NOT NULL UNION SELECT 'OTHER'
), offered AS (
    SELECT *, CASE WHEN logo_url IS NULL THEN nullif(payload ->> '$.thumbnail.source', '') END AS found
    FROM everyone
    LEFT JOIN agencies USING (agency)
    LEFT JOIN good_responses ON feed = 'logo_summary' AND is_last AND request_key = wikipedia_title
)
SELECT agency, coalesce(found, logo_url) AS logo_url,
    if(found IS NULL, logo_source, 'wikipedia_summary') AS logo_source,
    if(found IS NULL, notes, wikipedia_title) AS notes, found IS NOT NULL AS filled
FROM offered
