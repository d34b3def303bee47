-- uses: degrees, edges
WITH RECURSIVE
    -- Listing all paths is affordable only outside the giant component, so that of the best linked page is found first.
    hub AS (SELECT page FROM degrees ORDER BY least(in_degree, out_degree) DESC, page LIMIT 1),
    to_hub (page) AS (SELECT page FROM hub UNION SELECT src FROM to_hub JOIN edges ON dst = page),
    from_hub (page) AS (SELECT page FROM hub UNION SELECT dst FROM from_hub JOIN edges ON src = page),
    around_hub AS (SELECT page FROM to_hub INTERSECT SELECT page FROM from_hub),
    other_edges AS (SELECT * FROM edges WHERE dst NOT IN (SELECT page FROM around_hub)),
    paths (start, page) AS (
        SELECT page, page FROM degrees WHERE page NOT IN (SELECT page FROM around_hub)
        UNION
        SELECT start, dst FROM paths JOIN other_edges ON src = page
    ),
    component_sizes (page, size) AS (
        SELECT there.start, count(*)
        FROM paths AS there JOIN paths AS back ON back.start = there.page AND back.page = there.start
        GROUP BY there.start
        UNION ALL
        SELECT page, count(*) OVER () FROM around_hub
    ),
    centre AS (SELECT page FROM component_sizes ORDER BY size DESC, page LIMIT 1),
    upstream (page) AS (SELECT page FROM centre UNION SELECT src FROM upstream JOIN edges ON dst = page),
    downstream (page) AS (SELECT page FROM centre UNION SELECT dst FROM downstream JOIN edges ON src = page)
SELECT
    page,
    CASE
        WHEN page IN (SELECT page FROM upstream INTERSECT SELECT page FROM downstream) THEN 'core'
        WHEN page IN (SELECT page FROM upstream) THEN 'in'
        WHEN page IN (SELECT page FROM downstream) THEN 'out'
        ELSE 'aside'
    END AS region
FROM degrees
