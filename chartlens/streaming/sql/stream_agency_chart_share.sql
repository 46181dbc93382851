-- uses: current_store_rows
SELECT snapshot_date + days::INT AS window_end, country, agency, count(*) AS charted_rows,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY window_end, country) AS share_pct
FROM current_store_rows CROSS JOIN range(7) AS offsets (days)
GROUP BY window_end, country, agency
