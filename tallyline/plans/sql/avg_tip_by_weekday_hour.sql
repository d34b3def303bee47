-- uses: trips
SELECT weekday, hour, avg(tip)::DOUBLE AS avg_tip, printf('%s %02d', upper(weekday), hour) AS report_key
FROM trips
GROUP BY weekday, hour
