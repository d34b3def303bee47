-- uses: trips
SELECT DISTINCT line, dropoff_ts, tip::DOUBLE AS tip FROM trips
