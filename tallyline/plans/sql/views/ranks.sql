-- uses: degrees
WITH RECURSIVE
    census AS (SELECT count(*)::DOUBLE AS n FROM degrees WHERE declared),
    state (iteration, page, rank) AS (
        SELECT 0, page, declared::INTEGER / n FROM degrees, census
        UNION ALL
        SELECT iteration + 1, page, sum(amount)
        FROM (
            SELECT iteration, page, 0.2 / n AS amount FROM state, census
            UNION ALL
            SELECT iteration, dst, 0.8 * rank / out_degree FROM state JOIN degrees USING (page) JOIN links ON src = page
        )
        WHERE iteration < 10
        GROUP BY iteration, page
    )
SELECT page, rank FROM state WHERE iteration = 10
