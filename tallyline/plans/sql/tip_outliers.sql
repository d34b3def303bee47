-- uses: trips
SELECT line_id, weekday, hour, tip::DOUBLE AS tip, (q3 + 3 * (q3 - q1))::DOUBLE AS fence
FROM trips AS t
JOIN (
    SELECT weekday, hour, tips[(len(tips) + 3) // 4] AS q1, tips[(3 * len(tips) + 3) // 4] AS q3
    FROM (SELECT weekday, hour, list(tip ORDER BY tip) AS tips FROM trips WHERE tip > 0 GROUP BY ALL)
) USING (weekday, hour)
WHERE t.tip > q3 + 3 * (q3 - q1)
