-- uses: trips
SELECT
    dropoff_ts::DATE AS dropoff_date,
    hour,
    count(*) AS trips,
    sum(tip)::DOUBLE AS tip_sum,
    avg(tip)::DOUBLE AS avg_tip,
    count(*) FILTER (delivered_at > dropoff_ts + INTERVAL 48 HOUR) AS late_trips
FROM trips
GROUP BY ALL
