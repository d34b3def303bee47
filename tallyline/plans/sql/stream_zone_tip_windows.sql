-- uses: trips
SELECT
    pickup_zone,
    time_bucket(INTERVAL 30 MINUTE, dropoff_ts) - to_minutes(earlier) AS period_start,
    count(*) AS trips,
    avg(tip)::DOUBLE AS avg_tip
FROM trips, (VALUES (0), (30)) AS starts (earlier)
WHERE pickup_zone IS NOT NULL AND delivered_at BETWEEN dropoff_ts AND dropoff_ts + INTERVAL 48 HOUR
GROUP BY ALL
