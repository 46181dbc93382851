SELECT * FROM artists QUALIFY row_number() OVER (PARTITION BY artist_name_en ORDER BY row_id DESC) = 1
