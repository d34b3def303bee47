-- uses: visits
SELECT visitor, min(appointment_ts) AS first_ts, max(appointment_ts) AS last_ts, count(DISTINCT line) AS visits
FROM visits
WHERE appointment_ts IS NOT NULL
GROUP BY visitor
