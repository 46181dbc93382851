-- uses: pool_composite_scores, index_lists
SELECT as_of, artist_name, if(list_contains(members, artist_name), 'entered', 'dropped') AS change, pool_rank
FROM pool_composite_scores JOIN index_lists USING (as_of)
WHERE list_contains(members, artist_name) != list_contains(previous_members, artist_name)
