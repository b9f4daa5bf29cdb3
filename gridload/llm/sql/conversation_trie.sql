-- Every node is spelt out as the digests of its turns, and a subtree is found by that prefix.
WITH turns AS (
    SELECT conv_id, turn, strlen(text) AS size,
           sha256(concat_ws(':', length(role), role, text)) AS digest
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
          FROM conversations WHERE conv_id IS NOT NULL)
), steps AS (
    SELECT conv_id, count(*) OVER so_far AS depth, size, string_agg(digest, '') OVER so_far AS path
    FROM turns
    WINDOW so_far AS (
        PARTITION BY conv_id ORDER BY turn NULLS FIRST, digest ROWS UNBOUNDED PRECEDING
    )
    UNION ALL
    SELECT DISTINCT conv_id, 0, 0, '' FROM conversations WHERE conv_id IS NOT NULL
), nodes AS (
    SELECT path, depth, size, min(conv_id) AS conv_id, count(*) AS n_convs,
           CASE WHEN depth > 0 THEN left(path, -64) END AS parent_path,
           string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = n_turns) AS ends
    FROM (SELECT *, max(depth) OVER (PARTITION BY conv_id) AS n_turns FROM steps)
    GROUP BY path, depth, size
), counted AS (
    SELECT *, (SELECT count(*) FROM nodes child WHERE child.parent_path = own.path) AS n_children
    FROM nodes own
)
SELECT own.conv_id, own.depth, parent.conv_id AS parent_conv_id, own.n_convs, own.n_children,
       count(*) FILTER (below.n_children = 0) AS n_leaves,
       sum((below.n_convs - 1) * below.size)::BIGINT AS saved_tokens,
       sha256(coalesce(own.ends, '')) AS ends_sha256
FROM counted own
JOIN counted below ON starts_with(below.path, own.path)
LEFT JOIN nodes parent ON parent.path = own.parent_path
GROUP BY ALL
