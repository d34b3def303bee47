-- uses: trips
SELECT vendor, hour, weekday, avg(tip)::DOUBLE AS avg_tip FROM trips WHERE weekday = 'Friday' GROUP BY ALL
