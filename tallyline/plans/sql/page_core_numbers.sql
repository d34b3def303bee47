-- uses: degrees, neighbours
WITH RECURSIVE peeled (src, dst, k, gone) AS (
    SELECT src, dst, 0::BIGINT, false FROM neighbours
    UNION ALL
    SELECT src, dst, greatest(k, min(fewest) OVER ()), fewest <= greatest(k, min(fewest) OVER ())
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY src), count(*) OVER (PARTITION BY dst)) AS fewest
        FROM peeled
        WHERE NOT gone
    )
)
SELECT page, count(dst) AS neighbours, coalesce(max(k), 0) AS core_number
FROM degrees LEFT JOIN (SELECT * FROM peeled WHERE gone) ON src = page
GROUP BY page
