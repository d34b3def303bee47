-- uses: visits
WITH
    booked AS (SELECT * FROM visits WHERE appointment_ts IS NOT NULL),
    audiences (kind, name, visitors) AS (
        SELECT 'month', strftime(appointment_ts, '%Y-%m'), list(DISTINCT visitor) FROM booked GROUP BY ALL
        UNION ALL
        (
            SELECT 'host', host, list(DISTINCT visitor) FROM booked
            GROUP BY host ORDER BY count(*) DESC, host DESC LIMIT 20
        )
    )
SELECT
    a.kind,
    a.name AS group_a,
    b.name AS group_b,
    len(list_intersect(a.visitors, b.visitors)) AS shared,
    len(a.visitors) - shared AS only_a,
    len(b.visitors) - shared AS only_b
FROM audiences AS a JOIN audiences AS b ON a.kind = b.kind AND a.name < b.name
