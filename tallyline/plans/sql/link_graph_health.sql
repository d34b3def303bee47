-- uses: degrees, edges
SELECT
    count(*) FILTER (declared) AS declared_pages,
    count(*) FILTER (NOT declared) AS undeclared_targets,
    (SELECT count(*) FROM links) AS links,
    (SELECT count(*) FROM links WHERE src = dst) AS self_links,
    (SELECT count(*) FROM links WHERE dst NOT IN (SELECT page FROM link_lists)) AS broken_links,
    (SELECT count(*) FROM edges) AS distinct_links,
    (SELECT count(*) FROM edges WHERE src < dst AND (dst, src) IN (SELECT (src, dst) FROM edges)) AS mutual_pairs,
    count(*) FILTER (declared AND in_degree = 0) AS orphans,
    count(*) FILTER (declared AND out_degree = 0) AS dead_ends,
    coalesce(max(in_degree), 0) AS max_in_degree,
    coalesce(max(out_degree), 0) AS max_out_degree
FROM degrees
