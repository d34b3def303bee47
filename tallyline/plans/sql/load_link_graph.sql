-- uses: link_lists
SELECT line_id, generate_subscripts(targets, 1)::INTEGER AS position, page AS src, unnest(targets) AS dst
FROM link_lists
UNION ALL
SELECT line_id, 0, page, NULL FROM link_lists WHERE len(targets) = 0
