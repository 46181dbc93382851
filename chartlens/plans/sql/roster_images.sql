SELECT artist_name_en, max_by(image_url, row_id) AS artist_image_url
FROM artists
WHERE image_url IS NOT NULL
GROUP BY artist_name_en
