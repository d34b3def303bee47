-- uses: edges, members
WITH RECURSIVE found (page, distance, nearest_member) USING KEY (page) AS (
    SELECT page, 0, page FROM members
    UNION ALL
    SELECT src, min(distance) + 1, min(nearest_member)
    FROM found
    JOIN edges ON dst = page
    WHERE src NOT IN (SELECT page FROM recurring.found)
    GROUP BY src
)
SELECT page, distance, nearest_member FROM degrees LEFT JOIN found USING (page)
