-- uses: links
SELECT
    page,
    page IN (SELECT page FROM link_lists) AS declared,
    (SELECT count(*) FROM links WHERE dst = page) AS in_degree,
    (SELECT count(*) FROM links WHERE src = page) AS out_degree
FROM (SELECT page FROM link_lists UNION SELECT dst FROM links)
