-- uses: index_lists, current_artists
SELECT as_of, previous_as_of,
    list_sort([name FOR name IN members IF NOT list_contains(previous_members, name)]) AS entered,
    list_sort([name FOR name IN previous_members IF NOT list_contains(members, name)]) AS dropped,
    len(entered) + len(dropped) > 0 AS changed,
    (SELECT count(*) FROM current_artists WHERE agency = 'OTHER') AS pool_size
FROM index_lists
