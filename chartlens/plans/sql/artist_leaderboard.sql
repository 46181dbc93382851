-- uses: newest_snapshots, roster_images
WITH shown AS (
    SELECT row_id, artist_name, coalesce(agency, 'OTHER') AS agency, sub_agency,
        coalesce(youtube_subscribers, 0) AS youtube_subscribers,
        coalesce(youtube_total_views, 0) AS youtube_total_views,
        coalesce(wikipedia_pv_ja, 0) AS wikipedia_pv_ja, coalesce(wikipedia_pv_en, 0) AS wikipedia_pv_en,
        coalesce(artist_image_url, youtube_channel_thumbnail) AS image_url
    FROM newest_snapshots LEFT JOIN roster_images ON artist_name_en = artist_name
)
SELECT row_number() OVER (ORDER BY youtube_subscribers DESC, artist_name, row_id)::INT AS overall_rank,
    row_number() OVER (PARTITION BY agency ORDER BY youtube_subscribers DESC, artist_name, row_id)::INT AS agency_rank,
    shown.* EXCLUDE (row_id), logo_url AS agency_logo_url
FROM shown LEFT JOIN agencies USING (agency)
