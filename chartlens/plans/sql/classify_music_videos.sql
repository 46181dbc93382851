-- uses: judged_videos
SELECT * EXCLUDE (origin) FROM judged_videos WHERE origin = 'stored'
