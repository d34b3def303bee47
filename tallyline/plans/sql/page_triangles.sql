-- uses: degrees, neighbours
WITH
    up AS (SELECT * FROM neighbours WHERE src < dst),
    corners AS (
        SELECT unnest([a.src, a.dst, b.dst]) AS corner
        FROM up AS a
        JOIN up AS b ON b.src = a.dst
        WHERE (a.src, b.dst) IN (SELECT (src, dst) FROM up)
    )
SELECT *, CASE WHEN neighbours < 2 THEN 0 ELSE triangles / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM (
    SELECT
        page,
        (SELECT count(*) FROM neighbours WHERE src = page) AS neighbours,
        (SELECT count(*) FROM corners WHERE corner = page) AS triangles
    FROM degrees
)
