-- uses: csv_records
SELECT request_key AS source_file, texts['artist_name_en'] AS artist_name_en, texts['agency'] AS agency,
    texts['sub_agency'] AS sub_agency, texts['youtube_channel_id'] AS youtube_channel_id,
    texts['apple_artist_id'] AS apple_artist_id, texts['status'] AS status, texts['notes'] AS notes,
    texts['debut_date'] AS debut_date, texts['artist_type'] AS artist_type
FROM csv_records
WHERE feed = 'csv_artist_master'
