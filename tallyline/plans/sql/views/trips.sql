SELECT
    line_id,
    delivered_at,
    vendor,
    line,
    times[1] AS pickup_ts,
    times[2] AS dropoff_ts,
    dayname(times[2]) AS weekday,
    hour(times[2])::INTEGER AS hour,
    codes[1] AS pickup_zone,
    codes[2] AS dropoff_zone,
    codes[3] AS payment_type,
    amounts[1] AS miles,
    amounts[2] AS fare,
    amounts[3] AS tip
FROM (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(x, '(19|[2-9]\d)\d\d-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
            THEN try_strptime(x, '%Y-%m-%d %H:%M:%S') END
            FOR x IN [f[2], f[3]]
        ] AS times,
        [
            CASE WHEN regexp_full_match(x, '[+-]?\d{1,18}') THEN TRY_CAST(x AS BIGINT) END
            FOR x IN [f[8], f[9], f[10]]
        ] AS codes,
        [
            CASE WHEN regexp_full_match(x, '[+-]?(\d{1,9}|\d{0,9}\.\d{1,6})') THEN TRY_CAST(x AS DECIMAL(15, 6)) END
            FOR x IN [f[5], f[11], f[14]]
        ] AS amounts
    FROM (SELECT *, string_split(line, ',') AS f FROM trip_lines)
)
WHERE times[2] IS NOT NULL AND amounts[3] IS NOT NULL
