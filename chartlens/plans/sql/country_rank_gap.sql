-- uses: current_store_rows
SELECT snapshot_date, apple_track_id,
    min(chart_rank) FILTER (country = 'jp') AS rank_jp,
    min(chart_rank) FILTER (country = 'kr') AS rank_kr,
    min(chart_rank) FILTER (country = 'us') AS rank_us,
    rank_jp - rank_kr AS gap_jp_kr, rank_jp - rank_us AS gap_jp_us, rank_kr - rank_us AS gap_kr_us,
    count(DISTINCT country)::INT AS countries
FROM current_store_rows
WHERE country IN ('jp', 'kr', 'us') AND apple_track_id IS NOT NULL
GROUP BY snapshot_date, apple_track_id
