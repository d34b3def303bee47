-- uses: edges, members
WITH RECURSIVE
    outward (origin, page, distance, paths) USING KEY (origin, page) AS (
        SELECT page, page, 0, 1::DOUBLE FROM members
        UNION ALL
        SELECT origin, dst, min(distance) + 1, sum(paths)
        FROM outward AS near JOIN edges ON src = page
        WHERE NOT EXISTS (SELECT 1 FROM recurring.outward AS seen WHERE seen.origin = near.origin AND seen.page = dst)
        GROUP BY origin, dst
    ),
    inward (goal, page, distance, paths) USING KEY (goal, page) AS (
        SELECT page, page, 0, 1::DOUBLE FROM members
        UNION ALL
        SELECT goal, src, min(distance) + 1, sum(paths)
        FROM inward AS near JOIN edges ON dst = page
        WHERE NOT EXISTS (SELECT 1 FROM recurring.inward AS seen WHERE seen.goal = near.goal AND seen.page = src)
        GROUP BY goal, src
    )
SELECT head.page, count(*) AS pairs, sum(head.paths * tail.paths / whole.paths) AS betweenness
FROM (SELECT * FROM outward SEMI JOIN members USING (page)) AS whole
JOIN outward AS head ON head.origin = whole.origin AND head.distance BETWEEN 1 AND whole.distance - 1
JOIN inward AS tail
    ON tail.goal = whole.page AND tail.page = head.page AND tail.distance = whole.distance - head.distance
GROUP BY head.page
