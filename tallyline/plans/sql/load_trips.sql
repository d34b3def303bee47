-- uses: trips
SELECT
    line_id, vendor, pickup_ts, dropoff_ts, miles::DOUBLE AS miles, pickup_zone, payment_type, fare::DOUBLE AS fare,
    tip::DOUBLE AS tip
FROM trips
