-- uses: degrees, edges
WITH RECURSIVE
    moves AS (SELECT 0 AS parity, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
    scores (half_step, page, score) AS (
        SELECT 0, page, 1::DOUBLE FROM degrees
        UNION ALL
        SELECT half_step + 1, dst, sum(score) / sum(sum(score)) OVER ()
        FROM scores
        JOIN moves ON src = page AND parity = half_step % 2
        WHERE half_step < 20
        GROUP BY half_step, dst
    )
SELECT
    page,
    coalesce(max(score) FILTER (half_step = 20), 0) AS hub,
    coalesce(max(score) FILTER (half_step = 19), 0) AS authority
FROM scores
GROUP BY page
