-- uses: visits
SELECT
    visitor,
    count(*) AS visit_days,
    min(gap)::INTEGER AS min_gap,
    max(gap)::INTEGER AS max_gap,
    avg(gap) AS avg_gap,
    max(streak)::INTEGER AS longest_streak
FROM (
    SELECT *, count(*) OVER (PARTITION BY visitor, island) AS streak
    FROM (
        SELECT visitor, day - lag(day) OVER w AS gap, day - (row_number() OVER w)::INTEGER AS island
        FROM (SELECT DISTINCT visitor, appointment_ts::DATE AS day FROM visits WHERE appointment_ts IS NOT NULL)
        WINDOW w AS (PARTITION BY visitor ORDER BY day)
    )
)
GROUP BY visitor
HAVING count(*) >= 2
