-- uses: current_store_rows
WITH debuts AS (
    SELECT apple_track_id, country, min(snapshot_date) AS debut, min(debut) OVER (PARTITION BY country) AS first_day
    FROM current_store_rows
    WHERE apple_track_id IS NOT NULL
    GROUP BY apple_track_id, country
), fresh AS (
    SELECT * FROM debuts QUALIFY bool_and(debut > first_day) OVER (PARTITION BY apple_track_id)
), countries AS (
    SELECT DISTINCT country FROM debuts
)
SELECT a.country, b.country AS other_country, count(here.debut) AS tracks,
    count(*) FILTER (here.debut < there.debut) AS ahead, count(*) FILTER (here.debut = there.debut) AS same_day,
    count(*) FILTER (here.debut > there.debut) AS behind, count(here.debut) - count(there.debut) AS never_crossed,
    median(there.debut - here.debut) FILTER (here.debut < there.debut) AS median_lead_days
FROM countries a
JOIN countries b ON a.country != b.country
LEFT JOIN fresh here ON here.country = a.country
LEFT JOIN fresh there ON there.country = b.country AND there.apple_track_id = here.apple_track_id
GROUP BY a.country, b.country
