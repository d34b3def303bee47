-- uses: trips
WITH kept AS (SELECT * FROM trips WHERE pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL)
SELECT t.line_id, t.pickup_zone, count(r.line_id) AS recent_trips, avg(r.tip)::DOUBLE AS recent_avg_tip
FROM kept AS t
LEFT JOIN kept AS r
    ON r.pickup_zone = t.pickup_zone
    AND r.line_id <> t.line_id
    AND r.dropoff_ts BETWEEN t.pickup_ts - INTERVAL 3600 SECOND AND t.pickup_ts - INTERVAL 1 SECOND
GROUP BY t.line_id, t.pickup_zone
