-- uses: visits
WITH RECURSIVE
    calls AS (SELECT DISTINCT visitor, host, appointment_ts FROM visits WHERE appointment_ts IS NOT NULL),
    everyone AS (SELECT count(DISTINCT visitor) AS n FROM calls),
    completed (visitor, route, reached) AS (
        SELECT visitor, [host], appointment_ts FROM calls
        UNION ALL
        SELECT visitor, list_append(route, host), appointment_ts
        FROM completed JOIN calls USING (visitor)
        WHERE appointment_ts > reached AND appointment_ts <= reached + INTERVAL 90 DAY
            AND NOT list_contains(route, host)
        GROUP BY visitor, route, host, appointment_ts
        QUALIFY count(DISTINCT visitor) OVER (PARTITION BY route, host) >= (SELECT greatest(5, n / 2000) FROM everyone)
    )
SELECT
    route,
    len(route)::INTEGER AS stops,
    count(DISTINCT visitor) AS visitors,
    count(DISTINCT visitor) / (SELECT n FROM everyone) AS share
FROM completed
WHERE len(route) > 1
GROUP BY route
