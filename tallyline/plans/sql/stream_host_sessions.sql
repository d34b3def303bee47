-- uses: visits
SELECT host, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival, count(*) AS arrivals
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY host ORDER BY arrival_ts) AS spell
    FROM (
        SELECT host, arrival_ts, arrival_ts - lag(arrival_ts) OVER (PARTITION BY host ORDER BY arrival_ts) AS pause
        FROM visits
        WHERE arrival_ts IS NOT NULL
    )
)
GROUP BY host, spell
