-- uses: trips
SELECT
    zone,
    dayname(moment) AS weekday,
    hour(moment)::INTEGER AS hour,
    count(*) FILTER (leaving) AS pickups,
    count(*) FILTER (NOT leaving) AS dropoffs,
    dropoffs - pickups AS surplus
FROM (
    SELECT pickup_zone AS zone, pickup_ts AS moment, true AS leaving FROM trips
    UNION ALL
    SELECT dropoff_zone, dropoff_ts, false FROM trips
)
WHERE zone IS NOT NULL AND moment IS NOT NULL
GROUP BY 1, 2, 3
