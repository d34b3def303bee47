-- uses: trips
SELECT
    concat_ws(
        ',',
        CASE WHEN grouping(vendor) = 0 THEN 'vendor' END,
        CASE WHEN grouping(weekday) = 0 THEN 'weekday' END,
        CASE WHEN grouping(hour) = 0 THEN 'hour' END
    ) AS grouped_by,
    vendor,
    weekday,
    hour,
    count(*) AS trips,
    count(*) FILTER (tip > 0) AS tipped,
    avg(tip)::DOUBLE AS avg_tip
FROM trips
GROUP BY CUBE (vendor, weekday, hour)
HAVING count(*) > 0
