-- uses: degrees
SELECT
    page,
    (SELECT min(delivered_at) FROM link_lists WHERE link_lists.page = degrees.page) AS declared_at,
    (SELECT min(delivered_at) FROM links WHERE dst = page) AS linked_at,
    in_degree,
    declared AND in_degree = 0 AS is_orphan
FROM degrees
