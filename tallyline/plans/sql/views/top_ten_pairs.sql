-- uses: visits
SELECT *, row_number() OVER (ORDER BY visits, pair)::INTEGER AS position
FROM (
    SELECT visitor || ';' || host AS pair, count(*) AS visits FROM visits GROUP BY 1 ORDER BY 2 DESC, 1 DESC LIMIT 10
)
