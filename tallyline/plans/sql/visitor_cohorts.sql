-- uses: visits
WITH
    booked AS (SELECT visitor, date_trunc('month', appointment_ts)::DATE AS month FROM visits WHERE month IS NOT NULL),
    firsts AS (
        SELECT visitor, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS size
        FROM booked
        GROUP BY visitor
    )
SELECT
    cohort,
    date_diff('month', cohort, month)::INTEGER AS months_later,
    count(DISTINCT visitor) AS visitors,
    count(DISTINCT visitor) / size AS share
FROM booked
JOIN firsts USING (visitor)
GROUP BY cohort, month, size
