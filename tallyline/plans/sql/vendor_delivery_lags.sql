-- uses: trips
SELECT
    vendor,
    trips,
    dated_ahead,
    lags[(len(lags) + 1) // 2] AS median_days,
    lags[(99 * len(lags) + 99) // 100] AS p99_days,
    lags[-1] AS max_days
FROM (
    SELECT
        vendor,
        count(*) AS trips,
        count(*) FILTER (days < 0) AS dated_ahead,
        list_sort(list(days) FILTER (days >= 0)) AS lags
    FROM (SELECT vendor, (delivered_at::DATE - dropoff_ts::DATE)::INTEGER AS days FROM trips)
    GROUP BY vendor
)
