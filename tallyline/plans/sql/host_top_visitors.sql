-- uses: visits
SELECT
    host,
    visitor,
    count(*) AS visits,
    count(*) / sum(count(*)) OVER (PARTITION BY host) AS share,
    row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, visitor DESC)::INTEGER AS position
FROM visits
GROUP BY host, visitor
QUALIFY position <= 3
