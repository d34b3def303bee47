-- uses: trips
SELECT *, row_number() OVER (PARTITION BY pickup_zone ORDER BY tip_rate DESC, hour DESC)::INTEGER AS position
FROM (
    SELECT
        pickup_zone, hour, count(*) AS trips, (sum(tip) * 1000000)::BIGINT / (sum(fare) * 1000000)::BIGINT AS tip_rate
    FROM trips
    WHERE payment_type = 1 AND pickup_zone IS NOT NULL AND fare > 0
    GROUP BY ALL
    HAVING count(*) >= 5
)
QUALIFY position <= 3
