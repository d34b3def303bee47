-- uses: link_lists
WITH RECURSIVE
    stages (stage, ends) AS (VALUES (1, TIMESTAMP '2023-05-01'), (2, '2023-06-01'), (3, 'infinity')),
    holding AS (
        SELECT stage, page, targets
        FROM link_lists JOIN stages ON delivered_at < ends
        QUALIFY row_number() OVER (PARTITION BY stage, page ORDER BY delivered_at DESC, line_id DESC) = 1
    ),
    shares AS (SELECT stage, page, unnest(targets) AS target, 0.8 / len(targets) AS share FROM holding),
    floors AS (
        SELECT stage, page, 0.2 / n AS rank
        FROM (SELECT stage, page FROM holding UNION SELECT stage, target FROM shares)
        JOIN (SELECT stage, count(*) AS n FROM holding GROUP BY stage) USING (stage)
    ),
    state (iteration, stage, page, rank) AS (
        SELECT 0, * FROM floors
        UNION ALL
        SELECT iteration + 1, stage, page, sum(rank)
        FROM (
            SELECT iteration, stage, page, floors.rank FROM state JOIN floors USING (stage, page)
            UNION ALL
            SELECT iteration, stage, target, rank * share FROM state JOIN shares USING (stage, page)
        )
        WHERE iteration < 120
        GROUP BY iteration, stage, page
    )
SELECT stage, page, rank FROM state WHERE iteration = 120
