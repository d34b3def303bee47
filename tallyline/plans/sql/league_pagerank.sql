-- uses: members
WITH RECURSIVE
    starts AS (
        SELECT *, CASE WHEN is_member THEN 1 / (SELECT count(*) FROM members) ELSE 0 END AS share
        FROM (SELECT *, page IN (SELECT page FROM members) AS is_member FROM degrees)
    ),
    state (iteration, page, rank) AS (
        SELECT 0, page, share FROM starts
        UNION ALL
        SELECT iteration + 1, page, sum(amount)
        FROM (
            SELECT iteration, page, 0.2 * share AS amount FROM state JOIN starts USING (page)
            UNION ALL
            SELECT iteration, dst, 0.8 * rank / out_degree FROM state JOIN starts USING (page) JOIN links ON src = page
        )
        WHERE iteration < 10
        GROUP BY iteration, page
    )
SELECT page, is_member, rank FROM state JOIN starts USING (page) WHERE iteration = 10
