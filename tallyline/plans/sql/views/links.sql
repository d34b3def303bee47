-- uses: link_lists
SELECT page AS src, unnest(targets) AS dst, delivered_at FROM link_lists
