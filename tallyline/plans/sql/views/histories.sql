-- uses: visits
SELECT
    *,
    concat_ws(
        chr(9), visitor, strftime(first_ts, '%-m/%-d/%Y %-H:%-M'), strftime(last_ts, '%-m/%-d/%Y %-H:%-M'), visits
    ) AS report_line
FROM (
    SELECT visitor, min(appointment_ts) AS first_ts, max(appointment_ts) AS last_ts, count(*) AS visits
    FROM visits
    WHERE appointment_ts IS NOT NULL
    GROUP BY visitor
)
