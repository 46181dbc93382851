-- uses: chats
WITH members AS (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM chats),
nodes AS (
    SELECT turns[:depth] AS path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(turns)), '')) AS ends_sha256
    FROM members GROUP BY ALL),
parents AS (SELECT path[:depth - 1] AS path, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY ALL),
descendants AS (SELECT *, unnest(range(depth + 1)) AS top FROM nodes LEFT JOIN parents USING (path)),
subtrees AS (
    SELECT path[:top] AS path, count(*) FILTER (n_children IS NULL) AS n_leaves,
        sum((n_convs - 1) * coalesce(strlen(path[depth].text), 0))::BIGINT AS saved_tokens
    FROM descendants GROUP BY ALL)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, coalesce(n_children, 0) AS n_children,
    n_leaves, saved_tokens, node.ends_sha256
FROM nodes node
JOIN subtrees USING (path)
LEFT JOIN parents USING (path)
LEFT JOIN nodes parent ON parent.depth = node.depth - 1 AND parent.path = node.path[:node.depth - 1]
