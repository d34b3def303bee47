-- uses: trips
SELECT vendor, hour, weekday, avg(tip)::DOUBLE AS avg_tip
FROM trips
GROUP BY vendor, hour, weekday
QUALIFY row_number() OVER (
    PARTITION BY vendor, hour ORDER BY (sum(tip) * 1000000)::BIGINT / count(*) DESC, weekday DESC
) = 1
