SELECT
    line_id,
    line,
    f[1] AS last_name,
    f[2] AS first_name,
    f[3] AS mid_name,
    f[4] AS booking,
    f[7] AS arrival_raw,
    f[12] AS appointment_raw,
    f[20] AS host_last,
    f[21] AS host_first,
    coalesce(f[22], '') AS building,
    concat_ws(' ', f[1], f[2], f[3]) AS visitor,
    concat_ws(' ', f[20], f[21]) AS host,
    [
        CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/(19|[2-9]\d)\d\d \d\d?:\d\d?')
        THEN try_strptime(t, '%m/%d/%Y %H:%M') END
        FOR t IN [f[7], f[9], f[12]]
    ] AS times,
    times[1] AS arrival_ts,
    times[2] AS exit_ts,
    times[3] AS appointment_ts,
    date_diff('minute', appointment_ts, arrival_ts) AS minutes_off,
    CASE WHEN abs(minutes_off) <= 1440 THEN minutes_off END AS delay
FROM (SELECT *, string_split(line, ',') AS f FROM visit_lines)
WHERE len(f) >= 21
