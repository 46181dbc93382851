-- uses: collected_streaming_rows
SELECT * EXCLUDE (sub_agency, artist_image_url, album_image_url) FROM collected_streaming_rows
