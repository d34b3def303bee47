-- uses: visits
WITH RECURSIVE
    calls AS (SELECT DISTINCT visitor, host, appointment_ts FROM visits WHERE appointment_ts IS NOT NULL),
    everyone AS (SELECT count(DISTINCT visitor) AS n FROM calls),
    followed (visitor, route, reached) AS (
        SELECT visitor, [host], min(appointment_ts) FROM calls GROUP BY visitor, host
        UNION ALL
        SELECT visitor, list_append(route, host), min(appointment_ts)
        FROM followed JOIN calls USING (visitor)
        WHERE appointment_ts > reached AND NOT list_contains(route, host)
        GROUP BY visitor, route, host
        QUALIFY count(*) OVER (PARTITION BY route, host) >= (SELECT greatest(5, n / 2000) FROM everyone)
    )
SELECT route, len(route)::INTEGER AS stops, count(*) AS visitors, count(*) / (SELECT n FROM everyone) AS share
FROM followed
WHERE len(route) > 1
GROUP BY route
