-- uses: verdicts
SELECT
    source,
    delivered_at::DATE AS delivery_date,
    count(*) AS line_count,
    count(*) FILTER (verdict <> 'ok') AS malformed,
    count(*) FILTER (verdict = 'ok' AND sending > 1) AS resent
FROM (SELECT *, row_number() OVER (PARTITION BY source, line ORDER BY delivered_at, line_id) AS sending FROM verdicts)
GROUP BY ALL
