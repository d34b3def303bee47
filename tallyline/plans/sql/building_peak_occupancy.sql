-- uses: visits
SELECT building, moment::DATE AS visit_date, max(inside) AS peak, first(moment ORDER BY inside DESC, moment) AS peak_at
FROM (
    SELECT building, moment, count(*) AS inside
    FROM (
        SELECT building, unnest(range(arrival_ts, exit_ts, INTERVAL 1 MINUTE)) AS moment
        FROM (SELECT DISTINCT line, building, arrival_ts, exit_ts FROM visits)
        WHERE date_diff('minute', arrival_ts, exit_ts) BETWEEN 1 AND 1440
    )
    GROUP BY ALL
)
GROUP BY ALL
