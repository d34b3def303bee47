-- uses: trips
WITH flows AS (
    SELECT
        pickup_zone,
        dropoff_zone,
        count(*) AS trips,
        avg(tip)::DOUBLE AS avg_tip,
        count(*) FILTER (pickup_ts < dropoff_ts) AS timed,
        list_sort(list(date_diff('second', pickup_ts, dropoff_ts)) FILTER (pickup_ts < dropoff_ts)) AS seconds
    FROM trips
    WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
    GROUP BY ALL
)
SELECT
    there.pickup_zone,
    there.dropoff_zone,
    there.trips,
    coalesce(back.trips, 0) AS return_trips,
    there.avg_tip,
    there.timed,
    there.seconds[(there.timed + 1) // 2] AS median_seconds,
    there.seconds[(9 * there.timed + 9) // 10] AS p90_seconds
FROM flows AS there
LEFT JOIN flows AS back ON back.pickup_zone = there.dropoff_zone AND back.dropoff_zone = there.pickup_zone
