-- uses: trips
WITH days AS (SELECT vendor, dropoff_ts::DATE AS day, count(*) AS n, sum(tip)::DOUBLE AS tips FROM trips GROUP BY ALL)
SELECT
    d.vendor,
    d.day AS dropoff_date,
    d.n AS trips,
    d.tips / d.n AS avg_tip,
    sum(e.tips) FILTER (d.day - e.day < 7) / sum(e.n) FILTER (d.day - e.day < 7) AS avg_tip_7_days,
    max(e.tips / e.n) FILTER (d.day - e.day = 7) AS avg_tip_week_before
FROM days AS d
JOIN days AS e ON d.vendor IS NOT DISTINCT FROM e.vendor AND d.day - e.day BETWEEN 0 AND 7
GROUP BY d.vendor, d.day, d.n, d.tips
