-- uses: trips
SELECT hour, CASE WHEN sum(tip) > 0 THEN t.weekday ELSE '' END AS weekday, greatest(avg(tip), 0)::DOUBLE AS avg_tip
FROM trips AS t
GROUP BY hour, t.weekday
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY (sum(tip) * 1000000)::BIGINT / count(*) DESC, t.weekday DESC) = 1
