-- uses: current_entries, current_artists, roster_keys
-- Works out all three masters in full for every day, and then keeps the days on which an entry differs.
WITH days AS (
    SELECT DISTINCT snapshot_date AS today FROM current_entries
), sightings AS (
    SELECT *, unnest(['artist', 'track']) AS entity, unnest([external_artist_id, external_track_id]) AS entry_id
    FROM current_entries
), ids AS (
    SELECT today, entity, platform, entry_id, arg_max(track_name, (snapshot_date, row_id)) AS title,
        regexp_replace(lower(arg_max(artist_name_local, (snapshot_date, row_id))), '[^a-z0-9]', '', 'g') AS name_key,
        arg_max(artist_name_master, (snapshot_date, row_id)) AS credited
    FROM sightings JOIN days ON snapshot_date <= today
    WHERE entry_id IS NOT NULL
    GROUP BY today, entity, platform, entry_id
), store_ids AS (
    SELECT 'apple' AS platform, apple_artist_id AS entry_id, arg_max(artist_name_en, row_id) AS holder
    FROM current_artists GROUP BY apple_artist_id
), artist_offers AS (
    SELECT ids.*, coalesce(holder, spelt.names[1], told.names[1]) AS certain
    FROM ids
    LEFT JOIN store_ids USING (platform, entry_id)
    LEFT JOIN roster_keys spelt ON spelt.match_key = name_key AND len(spelt.names) = 1
    LEFT JOIN roster_keys told
        ON told.match_key = regexp_replace(lower(credited), '[^a-z0-9]', '', 'g') AND len(told.names) = 1
    WHERE entity = 'artist'
), artist_rows AS (
    SELECT 'artist_crosswalk' AS master, today, platform, entry_id, name_key,
        first_value(certain IGNORE NULLS) OVER so_far AS confirmed,
        last_value(credited IGNORE NULLS) OVER so_far AS candidate
    FROM artist_offers WINDOW so_far AS (PARTITION BY platform, entry_id ORDER BY today)
), aliases AS (
    SELECT *, unnest([name_key, regexp_replace(lower(coalesce(confirmed, candidate)), '[^a-z0-9]', '', 'g')]) AS alias
    FROM artist_rows WHERE coalesce(confirmed, candidate) IS NOT NULL
), links AS (
    SELECT today, platform, alias AS name_key, confirmed AS certain, candidate AS likely FROM aliases WHERE alias != ''
    QUALIFY row_number() OVER (PARTITION BY today, platform, alias ORDER BY entry_id DESC) = 1
), track_rows AS (
    SELECT 'track_crosswalk' AS master, today, platform, entry_id,
        first_value(title IGNORE NULLS) OVER so_far AS track_name,
        first_value(coalesce(credited, certain) IGNORE NULLS) OVER so_far AS confirmed,
        last_value(likely IGNORE NULLS) OVER so_far AS candidate
    FROM ids LEFT JOIN links USING (today, platform, name_key)
    WHERE entity = 'track' WINDOW so_far AS (PARTITION BY platform, entry_id ORDER BY today)
), crosswalks AS (
    SELECT master, platform, entry_id, today, coalesce(confirmed, candidate) AS artist_name_en, track_name,
        CASE WHEN confirmed IS NOT NULL THEN 'confirmed' WHEN candidate IS NULL THEN 'unmatched' ELSE 'candidate' END
            AS status
    FROM (FROM artist_rows UNION ALL BY NAME FROM track_rows)
), track_groups AS (
    SELECT today,
        'trk_' || sha1(regexp_replace(lower(artist_name_en), '[^a-z0-9]', '', 'g') || '|'
            || regexp_replace(lower(track_name), '[^a-z0-9]', '', 'g'))[1:12] AS track_id,
        last(artist_name_en ORDER BY platform, entry_id) AS artist,
        first(track_name ORDER BY length(track_name) DESC, track_name) AS title
    FROM crosswalks WHERE artist_name_en IS NOT NULL AND track_name IS NOT NULL
    GROUP BY today, track_id
), states AS (
    FROM crosswalks
    UNION ALL
    SELECT 'tracks', NULL, track_id, today, artist, first_value(title) OVER (PARTITION BY track_id ORDER BY today),
        'active'
    FROM track_groups
), versions AS (
    FROM states
    QUALIFY [artist_name_en, track_name, status] IS DISTINCT FROM
        lag([artist_name_en, track_name, status]) OVER (PARTITION BY master, platform, entry_id ORDER BY today)
)
SELECT master, platform, entry_id, today AS valid_from,
    lead(today) OVER (PARTITION BY master, platform, entry_id ORDER BY today) AS valid_to,
    artist_name_en, track_name, status
FROM versions
