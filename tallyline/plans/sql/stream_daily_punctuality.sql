-- uses: visits
SELECT
    date_trunc('hour', appointment_ts) AS hour_start,
    count(*) AS planned,
    count(*) FILTER (delay > 0) AS late,
    count(*) FILTER (delay < 0) AS early,
    avg(abs(delay)) AS mean_abs_error
FROM visits
WHERE delay IS NOT NULL
GROUP BY 1
