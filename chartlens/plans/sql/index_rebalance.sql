-- uses: pool_composite_scores, index_lists
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY pool_rank)::INT AS index_rank, artist_name, sub_agency,
    pool_rank, score, NOT list_contains(previous_members, artist_name) AS is_new
FROM pool_composite_scores JOIN index_lists USING (as_of)
WHERE list_contains(members, artist_name)
