-- uses: visits
SELECT * EXCLUDE (delays), delays[(timed + 1) // 2] AS median_delay, delays[(9 * timed + 9) // 10] AS p90_delay
FROM (
    SELECT
        host,
        date_trunc('month', appointment_ts)::DATE AS month_start,
        count(*) AS booked,
        count(*) FILTER (arrival_raw = '') AS no_shows,
        count(delay) AS timed,
        count(*) FILTER (delay > 0) AS late,
        list(delay ORDER BY delay NULLS LAST) AS delays
    FROM visits
    WHERE appointment_ts IS NOT NULL
    GROUP BY ALL
)
