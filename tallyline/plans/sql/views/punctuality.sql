-- uses: visits
SELECT
    *,
    hour || chr(9) || concat_ws(
        ' ',
        planned,
        late,
        round(avg_delay::DECIMAL(18, 11), 1),
        early,
        round(avg_early::DECIMAL(18, 11), 1),
        round(mean_abs_error::DECIMAL(18, 11), 1)
    ) AS report_line
FROM (
    SELECT
        hour(appointment_ts)::INTEGER AS hour,
        count(*) AS planned,
        count(*) FILTER (delay > 0) AS late,
        coalesce(avg(-delay) FILTER (delay > 0), 0) AS avg_delay,
        count(*) FILTER (delay < 0) AS early,
        coalesce(avg(-delay) FILTER (delay < 0), 0) AS avg_early,
        avg(abs(delay)) AS mean_abs_error
    FROM visits
    WHERE delay IS NOT NULL
    GROUP BY 1
)
